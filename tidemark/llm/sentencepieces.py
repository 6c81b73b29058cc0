"""SentencePiece encoding and decoding through a table of distinct chunks.

The library marks each space and merges pieces within the marked text.  When
no piece of the model holds a mark after another character, no piece spans the
start of a marked word, so each marked word is segmented on its own.  Every
distinct one is segmented once per worker and its ids are joined back by
position.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.bytetext import pieces, text_buffer
from tidemark.llm.chunks import ChunkTable

MARK = "▁"


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def splits_at_marks(model: bytes) -> bool:
    """Whether no piece of the model spans the start of a marked word.

    This also needs a model that adds a leading mark, keeps all white space and
    rewrites no other character.
    """
    processor = _processor(model)
    inner = any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size()))
    probe = " a  Åﬁ\t　b "
    return not inner and processor.normalize(probe) == MARK + probe.replace(" ", MARK)


@lru_cache(maxsize=2)
def _chunk_table(model: bytes) -> ChunkTable:
    processor = _processor(model)
    mark = processor.piece_to_id(MARK)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library marks the start of a text itself, but not of an empty one.
        found = [ids or [mark] for ids in processor.encode(words, num_threads=1)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    return ChunkTable(encode_words)


def marked_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every marked word, without its first mark.

    A marked word is a run of spaces with what follows up to the next space.
    The first one of a text has an added mark, so there nothing is left out.
    """
    space = data == 0x20
    first = space.copy()
    first[1:] &= ~space[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    shifted = starts + 1
    shifted[np.searchsorted(starts, heads)] -= 1
    return shifted, ends, np.searchsorted(offsets, starts, "right") - 1


def encode_column(column: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the number of ids of each text."""
    data, offsets = text_buffer(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
    if MARK.encode() in data.tobytes() or not splits_at_marks(model):
        found = _processor(model).encode([t or "" for t in column.to_pylist()], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths
    starts, ends, texts = marked_words(data, offsets)
    ids, per_word = _chunk_table(model).lookup(data, starts, ends)
    return ids, np.bincount(texts, per_word, len(column)).astype(np.int64)


def encode(text: Column, model: bytes) -> Column:
    """The ids of ``text`` as an integer array, without begin or end ids.

    ``model`` is the content of a SentencePiece model file.  Null and empty
    texts give an empty array.  Texts near one that holds the mark itself, and
    all texts where pieces can span marked words, go through the library whole.
    """

    def ids_of(column: pa.Array) -> pa.Array:
        found = [encode_column(column.slice(a, b - a), model) for a, b in pieces(column)]
        ids = np.concatenate([np.zeros(0, np.int32), *(x[0] for x in found)])
        offsets = np.cumsum(np.concatenate([[0], *(x[1] for x in found)]))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that the library decodes from an array of ids; null and empty arrays give ''."""

    def text_of(column: pa.Array) -> pa.Array:
        processor, texts = _processor(model), []
        for low in range(0, len(column), 500):
            found = [x or [] for x in column.slice(low, 500).to_pylist()]
            texts += processor.decode(found, num_threads=1) if found else []
        return pa.array(texts, pa.string())

    return F.arrow_udf(text_of, "string")(ids)
