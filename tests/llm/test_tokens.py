"""Token ids against the libraries that define them, and files against what was written."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import sentencepieces, token_files

PARTS = [" ", "  ", "a", "The", "\n", "é", "é", "日本", "<s>", "12", "!", "word,", "▁", "　", "😀",
         "<|endoftext|>", "'s", "İ", "Σ", "\x85", "\x00", "$$"]


def odd_texts(n=300):
    """Texts made up for the test from characters that tokenizers treat specially."""
    rng = random.Random(4)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(n)] + [None, "", "x " * 40_000]


def model_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_sentencepiece_ids_and_decoded_texts_equal_the_library(spark):
    model = model_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "n long, text string")
    ids = docs.withColumn("ids", sentencepieces.encode(F.col("text"), model))
    for row in ids.withColumn("back", sentencepieces.decode(F.col("ids"), model)).collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == library.decode(row["ids"])


def test_token_files_hold_the_ids_of_the_library_in_order(spark, tmp_dir):
    model = model_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(model)
    rows = [(3 * i, text) for i, text in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    index = token_files.write_tokens(docs, f"{tmp_dir}/ids", model, 2, 4)
    start = 0
    found = token_files.read_tokens(index).orderBy("doc_id").collect()
    for (doc_id, text), row in zip(rows, found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 32])
def test_packed_blocks_allow_random_access(tmp_dir, bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1234, np.int64).astype(np.uint32)
    writer = token_files.TokenWriter(f"{tmp_dir}/x.bin", bits)
    for part in np.split(ids, [5, 300, 300, 999]):
        writer.append(part)
    writer.close()
    reader = token_files.TokenReader(f"{tmp_dir}/x.bin")
    for first, count in [(0, 1234), (99, 2), (1200, 34), (500, 0), (250, 333)]:
        assert (reader.read(first, count) == ids[first:first + count]).all()


def test_no_documents_give_no_tokens(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = token_files.write_tokens(docs, f"{tmp_dir}/none", model_file("word_bpe_49k.json").decode(), 2, 2)
    assert token_files.read_tokens(index).collect() == []
