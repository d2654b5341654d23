"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than white space (0x20 and 0x09-0x0D). All functions work on
one Arrow batch at a time without a Python loop over words, and treat a NULL text as an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that powers of it have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.empty(_BLOCK, dtype=np.uint64)
    out[0] = 1
    np.multiply.accumulate(np.full(_BLOCK - 1, base, dtype=np.uint64), out=out[1:])
    return out


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch: byte offsets into ``data``, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # words rows[i]:rows[i + 1] belong to row i

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``lower`` folds A-Z first."""
        out = np.zeros(len(self.starts), dtype=np.uint64)
        table = _LETTERS.copy()
        if lower:
            table[65:91] = table[97:123]
        # Running sums of letter * base**offset; blocks keep the tables of powers small.
        for first in range(0, len(self.data), _BLOCK // 2):
            a, b = np.searchsorted(self.starts, [first, first + _BLOCK // 2])
            if a == b:
                continue
            s, e = self.starts[a:b] - first, self.ends[a:b] - first
            short = e < _BLOCK
            top = int(e[short].max(initial=0))
            sums = np.zeros(top + 1, dtype=np.uint64)
            np.cumsum(table[self.data[first : first + top]] * _UP[:top], out=sums[1:])
            s_, e_ = s[short], e[short]
            out[a:b][short] = (sums[e_] - sums[s_]) * _DOWN[s_]
            for i in np.flatnonzero(~short):  # words longer than a block
                letters, value = table[self.data[first + s[i] : first + e[i]]], 0
                for at in range(0, len(letters), _BLOCK):
                    part = letters[at : at + _BLOCK]
                    value += int((part * _UP[: len(part)]).sum()) * pow(_BASE, at, 1 << 64)
                out[a + i] = np.uint64(value % (1 << 64))
        return mix(out)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def joined(self, chosen: np.ndarray) -> bytes:
        """The words at these ascending places, all of one row, joined by one space."""
        if not len(chosen):
            return b""
        first, last = self.starts[chosen[0]], self.ends[chosen[-1]]
        change = np.zeros(last - first + 1, np.int8)
        change[self.starts[chosen] - first] += 1
        change[self.ends[chosen[:-1]] - first + 1] -= 1  # with the white space behind each word but the last
        out = self.data[first:last][np.cumsum(change[:-1], dtype=np.int8) > 0]
        out[_SPACE[out]] = 0x20
        return out.tobytes()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row, NULL rows being empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    """Find every word of every row."""
    data, offsets = column_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begin = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # words that touch across the border of two rows
    begin[joined] = True
    end[joined] = True
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words of the batch, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    power, done, shift = hashes.copy(), 0, 1
    base = np.uint64(_BASE)
    # Doubling: a run of 2k words is two runs of k words.
    while True:
        if size & shift:
            out = out * pow_u64(base, shift) + power[done : done + n]
            done += shift
        if shift * 2 > size:
            return mix(out)
        power = power[: len(power) - shift] * pow_u64(base, shift) + power[shift:]
        shift *= 2


def pow_u64(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))
