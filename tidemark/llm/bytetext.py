"""Vectorised access to the words and substrings of Arrow text columns.

A text column arrives in a task as one UTF-8 buffer with offsets.  The
helpers here work on that buffer with numpy, so no Python string is made per
word.  Words are maximal runs of bytes other than space, tab, newline,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd multiplier of the polynomial hash; odd numbers have an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
#: Some long strings of two letters agree modulo every power of two, whatever the base, so
#: strings from this length on are hashed modulo a prime as well.
_LONG, _PRIME, _FACTOR = 512, (1 << 31) - 1, 1_103_515_245
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of each text (one more than texts).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``most`` bytes together, or one row that holds more."""
    _, offsets = text_buffer(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _table(name: str, factor: int, length: int) -> np.ndarray:
    """Powers of ``factor`` modulo 2**64, kept for the next call of this worker."""
    if len(_powers.get(name, ())) < length:
        steps = np.full(length, factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name]


def _residues(name: str, factor: int, length: int) -> np.ndarray:
    """Powers of ``factor`` modulo ``_PRIME``, kept for the next call of this worker."""
    powers = _powers.get(name, np.ones(1, np.uint64))
    while len(powers) < length:
        powers = np.concatenate([powers, powers * np.uint64(pow(factor, len(powers), _PRIME)) % np.uint64(_PRIME)])
    _powers[name] = powers
    return powers


class Substrings:
    """64-bit hashes of any substrings of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.data, self.residue = data, None
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        grown = (data.astype(np.uint64) + np.uint64(1)) * _table("up", _BASE, len(data) + 1)[:len(data)]
        np.cumsum(grown, out=self.prefix[1:])
        self.down = _table("down", pow(_BASE, -1, 1 << 64), len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mix((self.prefix[ends] - self.prefix[starts]) * self.down[starts])
        long = np.flatnonzero(ends - starts >= _LONG)
        if len(long):
            hashes[long] ^= mix(self._modulo_prime(starts[long], ends[long]))
        return hashes

    def _modulo_prime(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prime, n = np.uint64(_PRIME), len(self.data) + 1
        if self.residue is None:
            self.residue = np.zeros(n, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * _residues("residue", _FACTOR, n)[:n - 1] % prime, out=self.residue[1:])
        down = _residues("residue down", pow(_FACTOR, -1, _PRIME), n)
        return (self.residue[ends] - self.residue[starts]) % prime * down[starts] % prime

    def hash_all(self, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes at every start."""
        n = len(self.prefix) - length
        return mix((self.prefix[length:] - self.prefix[:n]) * self.down[:n])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never run on into the next text."""
    inside = ~SPACE[data]
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers ``start .. start + length - 1`` of every pair, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
