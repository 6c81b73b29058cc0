"""Token ids of repeated text chunks, looked up instead of tokenised again."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

from tidemark.llm.bytetext import Substrings, ranges


class ChunkTable:
    """Ids of every distinct chunk seen by a worker, each tokenised once.

    ``encode`` turns a list of distinct chunks into their ids end to end and the
    number of ids of each.  Chunks are told apart by a 64-bit hash.  The table
    starts afresh once it holds ``most`` chunks, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chunks ``data[start:end]`` end to end, and the number of ids of each chunk."""
        hashes, first, which = np.unique(Substrings(data).hash(starts, ends),
                                         return_index=True, return_inverse=True)
        if len(self.place) + len(hashes) > self.most:
            self.clear()
        rows = np.fromiter(map(self.place.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            ids, lengths = self.encode([raw[a:b].decode() for a, b in spans])
            rows[new] = np.arange(len(self.place), len(self.place) + len(new))
            self.place.update(zip(hashes[new].tolist(), rows[new].tolist(), strict=True))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        rows = rows[which]
        lengths = self.starts[rows + 1] - self.starts[rows]
        return self.ids[ranges(self.starts[rows], lengths)], lengths
