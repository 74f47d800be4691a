"""Words of UTF-8 text as numpy arrays: where they lie, and hashes of words and windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

#: True for each byte that belongs to a word when words are what white space leaves.
SPACED = np.ones(256, dtype=bool)
SPACED[list(SPACES)] = False

#: True for each byte of a word of letters and digits; all bytes beyond ASCII count.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)

#: Values that are hashed at once, so that long texts take little more memory than themselves.
_BLOCK = 1 << 17


def _powers(factor: int) -> np.ndarray:
    """The first powers of an odd factor modulo 2^64."""
    steps = np.full(2 * _BLOCK + 1, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER, _INVERSE = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that any of their bits can choose a bucket."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def sums_of_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that doesn't depend on where it lies.

    ``starts`` must not fall. With ``keys``, ``values`` are places in that table.
    """
    def of(a: int, b: int) -> np.ndarray:
        return values[a:b] if keys is None else keys[values[a:b]]

    found, at = np.zeros(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(starts, low + _BLOCK)))
        long = np.flatnonzero(ends[at:stop] > low + 2 * _BLOCK)
        if len(long):  # a long run is taken alone
            stop = at + max(1, int(long[0]))
        high = int(ends[at:stop].max())
        if high - low > 2 * _BLOCK:
            sum_, step = 0, 1
            for a in range(low, high, _BLOCK):
                part = of(a, min(a + _BLOCK, high))
                sum_ += step * int((part * _POWER[:len(part)]).sum(dtype=np.uint64))
                step = step * pow(_FACTOR, _BLOCK, 1 << 64) % (1 << 64)
            found[at] = sum_ % (1 << 64)
        else:
            total = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(of(low, high) * _POWER[:high - low], out=total[1:])
            found[at:stop] = (total[ends[at:stop] - low] - total[starts[at:stop] - low]) * _INVERSE[starts[at:stop] - low]
        at = stop
    return mixed(found)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end at last."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of an array of texts without nulls.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are
    numbers ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = SPACED, fold_case: bool = False):
        self.data, self.offsets = utf8(texts)
        if fold_case:
            self.data = _LOWER[self.data]
        word = inside[self.data]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        heads = self.offsets[:-1][self.offsets[:-1] < len(word)]
        tails = self.offsets[1:][self.offsets[1:] > 0] - 1
        starts[heads] = word[heads]
        ends[tails] = word[tails]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return sums_of_runs(self.data, self.starts, self.ends, _BYTE_KEYS)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``width`` words within one text."""
        hashes = self.hashes() if hashes is None else hashes
        at = np.arange(max(0, len(self) - width + 1))
        last = np.repeat(self.first[1:], self.counts())[:len(at)]
        at = at[at + width <= last]
        return at, sums_of_runs(hashes, at, at + width)


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words at one of ``starts``."""
    steps = np.zeros(n + width + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:n] > 0
