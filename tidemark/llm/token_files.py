"""Token ids in bit-packed binary files with random access.

A file holds the ids of many documents end to end.  Every id takes the least
number of bits that the vocabulary needs.  Layout, all integers little-endian:

* blocks of ``BLOCK`` ids each (the last may be shorter), bits packed from the
  lowest up, each block padded to a whole byte;
* the byte offset of every block and of the end of the last, 8 bytes each;
* a trailer of three 8-byte integers: bits per id, number of ids, number of blocks.

A reader seeks to the blocks that hold the wanted ids and unpacks only those.
An index table lists for each document its file, its place there and its
number of ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.llm.bytetext import LOWER, pieces, text_buffer, word_bounds
from tidemark.llm.chunks import ChunkTable
from tidemark.llm.storage import open_store

BLOCK = 1 << 16
#: ASCII punctuation but the apostrophe, which can open a vocabulary word such as 's.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
_IS_PLAIN = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
INDEX = "doc_id long, part int, file string, first long, n_tokens long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return as_bytes[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(as_bytes, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, :bits // 8] = raw[:count * bits // 8].reshape(count, -1)
    else:
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        wide = np.packbits(wide, axis=1, bitorder="little")
    return wide.view("<u4").reshape(count)


class TokenWriter:
    """Appends ids to one file; the file is complete once closed."""

    def __init__(self, uri: str, bits: int):
        store, path = open_store(uri)
        self.out, self.bits = store.open_output_stream(path), bits
        self.rest, self.count, self.offsets = np.zeros(0, np.uint32), 0, [0]

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids.astype(np.uint32)])
        whole = len(ids) // BLOCK * BLOCK
        for low in range(0, whole, BLOCK):
            self._block(ids[low:low + BLOCK])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.offsets[-1] + self.out.write(pack(ids, self.bits)))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.out.write(np.array([*self.offsets, self.bits, self.count, len(self.offsets) - 1], "<u8").tobytes())
        self.out.close()


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        self.bits, self.count, blocks = map(int, np.frombuffer(self.file.read_at(24, size - 24), "<u8"))
        table = 8 * (blocks + 1)
        self.offsets = np.frombuffer(self.file.read_at(table, size - 24 - table), "<u8").astype(np.int64)

    def read(self, first: int, count: int) -> np.ndarray:
        """The ids from number ``first`` on."""
        if count <= 0:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, (first + count - 1) // BLOCK + 1
        data = self.file.read_at(int(self.offsets[high] - self.offsets[low]), int(self.offsets[low]))
        found = [unpack(data[self.offsets[b] - self.offsets[low]:self.offsets[b + 1] - self.offsets[low]],
                        self.bits, min(BLOCK, self.count - b * BLOCK)) for b in range(low, high)]
        return np.concatenate(found)[first - low * BLOCK:][:count]


@lru_cache(maxsize=2)
def _word_table(model: str) -> ChunkTable:
    """Ids of words between white space; tokens of this kind of model never span white space."""
    tokenizer = Tokenizer.from_str(model)

    merge, normalise = tokenizer.model.tokenize, tokenizer.normalizer.normalize_str
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    @lru_cache(maxsize=100_000)
    def stem(word: str) -> tuple[int, ...]:
        return tuple([token.id for token in merge(word)])

    def ids_of(word: str) -> tuple[int, ...] | None:
        """Letters are one vocabulary word and the marks after them another; None: the library must tell."""
        letters = word.rstrip(MARKS)
        if letters.isascii():
            if letters and not letters.isalpha():
                return None
            letters = letters.lower()
        else:
            letters = normalise(letters)
            if not letters.isalpha():
                return None
            letters = spell(letters)[0][0]
        marks = word[len(word.rstrip(MARKS)):]
        return (stem(letters) if letters else ()) + (stem(marks) if marks else ())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [ids_of(word) for word in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest],
                                                                add_special_tokens=False), strict=True):
            found[i] = tuple(encoded.ids)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    return ChunkTable(encode)


def _split_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the marks after their last letter or digit set apart, and the number of their word.

    Such marks are vocabulary words of their own, so "word", "word," and "word."
    need the ids of "word" only once.
    """
    places = np.where(_IS_MARK[data], 0, np.arange(1, len(data) + 1))
    cuts = np.maximum(np.maximum.accumulate(places)[ends - 1], starts)
    last, before = data[cuts - 1], data[np.maximum(cuts - 2, 0)]
    # ASCII letters and digits, or U+00C0 to U+00FF but the signs U+00D7 and U+00F7.
    known = _IS_PLAIN[last] | ((before == 0xC3) & (last != 0x97) & (last != 0xB7))
    split = (cuts > starts) & (cuts < ends) & known
    order = np.argsort(np.concatenate([starts, cuts[split]]), kind="stable")
    words = np.concatenate([np.arange(len(starts)), np.flatnonzero(split)])[order]
    return (np.concatenate([starts, cuts[split]])[order],
            np.concatenate([np.where(split, cuts, ends), ends[split]])[order], words)


def encode_column(column: pa.Array, model: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end with ``end_id`` after each text, and how many each has."""
    data, offsets = text_buffer(column)
    starts, ends, texts = word_bounds(data, offsets)
    if len(starts) and b"<|" not in data.tobytes():
        # Without special tokens, which are told apart by case.
        data = LOWER[data]
        starts, ends, words = _split_marks(data, starts, ends)
        texts = texts[words]
    ids, per_word = _word_table(model).lookup(data, starts, ends)
    lengths = np.bincount(texts, per_word, len(column)).astype(np.int64)
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write_tokens(docs: DataFrame, folder: str, model: str, end_id: int, partitions: int) -> DataFrame:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``) and return the index.

    ``model`` is the JSON content of a tokenizer that drops white space.  Ids
    lie in ascending ``doc_id`` order over the files in the order of ``part``;
    null ``doc_id`` first, equal ones in the order of a hash of their text.
    Null texts have the end id alone.  The index is a Parquet table inside
    ``folder``.  A task that runs again writes a file of its own, and the index
    names only those of the tasks that counted.
    """
    bits = max(1, int(max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id)).bit_length())
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, file = TaskContext.get().partitionId(), None, f"{folder}/ids-{uuid.uuid4().hex}.bin"
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                writer = writer or TokenWriter(file, bits)
                ids, lengths = encode_column(rows.column("text"), model, end_id)
                first = writer.count + np.cumsum(lengths) - lengths
                writer.append(ids)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([part] * len(rows), pa.int32()),
                     pa.array([file] * len(rows)), pa.array(first), pa.array(lengths)],
                    ["doc_id", "part", "file", "first", "n_tokens"])
        if writer:
            writer.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Per document of ``index``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.  The
    checksum covers the document's ids as 4-byte little-endian integers, read
    back from the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = "", None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")),
                                          strict=True):
                if file != name:
                    name, reader = file, _Ahead(TokenReader(file))
                sums.append(zlib.crc32(reader.read(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "first", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "part", "first", "n_tokens", "ids_crc32"])

    # One row per file: the ids in all files before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("_ids"))
             .select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")))
    found = index.mapInArrow(read, "doc_id long, part int, first long, n_tokens long, ids_crc32 long")
    return found.join(files, "part").select(
        "doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


class _Ahead:
    """Serves neighbouring documents from the blocks that were read last."""

    def __init__(self, reader: TokenReader):
        self.reader, self.first, self.ids = reader, 0, np.zeros(0, np.uint32)

    def read(self, first: int, count: int) -> np.ndarray:
        if not self.first <= first <= first + count <= self.first + len(self.ids):
            self.first = first
            self.ids = self.reader.read(first, min(max(count, 4 * BLOCK), self.reader.count - first))
        return self.ids[first - self.first:][:count]
