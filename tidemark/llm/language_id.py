"""Language identification by compression.

A text compresses best with a dictionary of its own language.  One raw-content
zstandard dictionary is kept per language; each text is compressed with all of
them, block by block, and gets the language of the smallest result.  The margin between the two
smallest sizes tells how sure that is.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.bytetext import text_buffer

UNDETERMINED = "und"
#: ASCII characters that aren't letters say nothing of the language and count as spaces.
_SHOWN = np.array([i if i >= 128 or chr(i).isalpha() else 0x20 for i in range(256)], np.uint8)
#: Bytes that are compressed at a time: a dictionary helps each block alike, so long texts keep their margin.
BLOCK = 1 << 14
RESULT = "struct<lang:string,score:double,rejected:boolean>"


def _letters(data: np.ndarray) -> np.ndarray:
    return _SHOWN[data]


def language_samples(labelled: DataFrame, texts: int = 400, chars: int = 600) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (columns ``text`` and ``lang``).

    At most ``texts`` different excerpts of ``chars`` characters are taken per
    language, chosen by their hash, so the sample is the same on every run and
    its size never depends on the corpus.  Copies count once.  Rows without text
    or language are left out.
    """
    excerpts = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", F.lower(F.substring("text", 1, chars)).alias("text")).distinct())
    ranked = excerpts.withColumn("_n", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
    samples: dict[str, list[str]] = {}
    for row in ranked.where(F.col("_n") <= texts).orderBy("lang", "_n").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: _letters(np.frombuffer("\n".join(parts).encode(), np.uint8)).tobytes() for lang, parts in samples.items()}


def language_of(text: Column, samples: Mapping[str, bytes], margin: float = 0.002,
                level: int = 6) -> Column:
    """A struct of the predicted language, a score from 0 to 1 and whether it is rejected.

    The score grows from 0 (a tie of the two best languages) towards 1 with the
    relative gap of the two smallest compressed sizes.  A text whose gap is
    under ``margin`` is rejected, yet keeps its best guess; equal sizes go to the
    language that sorts first.  Null texts and texts without a letter are
    ``und`` with score 0, and rejected.  So is every text when ``samples`` is empty.
    """
    names = sorted(samples)
    if not names:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(True).alias("rejected"))
    contents = [samples[name] for name in names]

    def classify(column: pa.Array) -> pa.Array:
        compressors = [_compressor(content, level) for content in contents]
        data, offsets = text_buffer(column)
        view = memoryview(_letters(data))
        sizes = np.array([[sum(len(c.compress(view[i:min(i + BLOCK, b)])) for i in range(a, b, BLOCK))
                           for c in compressors]
                          for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                         np.float64).reshape(len(column), len(names))
        best = sizes.argmin(axis=1)
        rows = np.arange(len(column))
        least = sizes[rows, best]
        sizes[rows, best] = np.inf
        second = sizes.min(axis=1) if len(names) > 1 else least * 2
        gap = (second - least) / np.maximum(second, 1)
        return pa.StructArray.from_arrays(
            [pa.array(names).take(pa.array(best)), pa.array(gap / (gap + 0.02)), pa.array(gap < margin)],
            ["lang", "score", "rejected"])

    guess = F.arrow_udf(classify, RESULT)(F.lower(text))
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(known, guess).otherwise(F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")))


_compressors: dict[tuple[bytes, int], zstandard.ZstdCompressor] = {}


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """A compressor primed with ``content``; a worker prepares each dictionary once."""
    if (content, level) not in _compressors:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        _compressors[content, level] = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_content_size=False, write_checksum=False,
            write_dict_id=False)
    return _compressors[content, level]
