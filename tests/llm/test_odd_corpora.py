"""Operators on rows that are rare in corpora: repeated ids, very long words, many equal paragraphs."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import fingerprints, ngram_join, queries, sentencepieces, token_files
from tidemark.llm.bytetext import Substrings


def mirrored_words():
    """Two words of two letters whose polynomial hashes agree modulo 2**64 for every odd base."""
    signs = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return signs, signs.translate(str.maketrans("ab", "ba"))


def test_long_words_are_told_apart(spark, tmp_dir):
    words = mirrored_words()
    data = np.frombuffer("".join(words).encode(), np.uint8)
    first, second = Substrings(data).hash(np.array([0, 2048]), np.array([2048, 4096]))
    again = Substrings(data[2048:]).hash(np.array([0]), np.array([2048]))
    assert first != second and second == again[0]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").coalesce(1)
    folder = Path(os.environ["TOKENIZER_DIR"])
    model = (folder / queries.PIECE_MODEL).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = docs.select("text", sentencepieces.encode(F.col("text"), model).alias("ids")).collect()
    assert all(row["ids"] == library.encode(row["text"]) for row in ids)
    words_model = (folder / queries.WORD_MODEL).read_text()
    tokenizer = Tokenizer.from_str(words_model)
    found = token_files.read_tokens(token_files.write_tokens(docs, f"{tmp_dir}/ids", words_model, 2, 1)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len(tokenizer.encode(w).ids) + 1 for i, w in enumerate(words)}
    assert len({r["ids_crc32"] for r in found}) == 2


def test_many_equal_paragraphs_leave_a_fingerprint():
    many, none = fingerprints.fingerprint_column(pa.array(["a\n" * 65536, ""]))
    assert many.any() and not none.any()


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "end"]), "some other words that no text shares"
    rows = [(5, near, "a"), (5, other, "b"), (3, text, "c"), (3, text, "d"), (None, text, "e"), (None, "alone", "f"),
            (7, other, "g"), (8, None, "h"), (8, None, "i"), (9, "", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r["text_hash"] for r in kept.collect()))
    assert found in (["b", "c", "f", "h", "i", "j"], ["b", "d", "f", "h", "i", "j"])
    assert ngram_join.one_of_each_group(docs.limit(0)).isEmpty()
