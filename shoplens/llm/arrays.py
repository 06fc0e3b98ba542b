"""Numpy views of Arrow text columns, shared by the operators that work on words and lines.

A batch of texts is handled as one byte buffer. Words are runs of bytes other than space and
U+0009 to U+000D. These separators are single bytes in UTF-8, so no text needs decoding, and every
step is a vector operation over the whole batch.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # text handled at once; a longer single text forms a slice of its own
_PIECE = 1 << 20  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes with ASCII and Latin-1 capitals in lower case."""
    out = LOWER[data]
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    return out


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start[i] ... start[i] + length[i] - 1 of all i in a row."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def _powers(base: int) -> np.ndarray:
    out = np.full(_PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_long(values: np.ndarray) -> int:
    total, factor = 0, 1
    for at in range(0, len(values), _PIECE):
        part = values[at : at + _PIECE]
        total += factor * int((part * _POWER[: len(part)]).sum(dtype=np.uint64))
        factor = factor * pow(_BASE, len(part), 1 << 64) & _MASK
    return total & _MASK


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span. Spans are in order and don't overlap."""
    table = _BYTE_VALUE[LOWER] if lower else _BYTE_VALUE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        upto = max(int(np.searchsorted(ends, first + _PIECE, "right")), at + 1)
        part = table[data[first : int(ends[upto - 1])]]
        if len(part) > _PIECE:
            out[at] = _hash_long(part)
        else:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _POWER[: len(part)], dtype=np.uint64)])
            s, e = starts[at:upto] - first, ends[at:upto] - first
            out[at:upto] = (sums[e] - sums[s]) * _INVERSE[s]
        at = upto
    return mix(out + (ends - starts).astype(np.uint64))


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``rolling_hashes`` takes the hash of any span of these bytes, which are 1 MB at most."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * _POWER[: len(data)], dtype=np.uint64)])


def rolling_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans may overlap."""
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))


def rolling_windows(sums: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all spans of ``size`` bytes, by where they start."""
    n = max(len(sums) - size, 0)
    return mix((sums[size:] - sums[:n]) * _INVERSE[:n])


class Texts:
    """A slice of a text column: ``data`` holds the UTF-8 bytes, text i is data[at[i]:at[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string())
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        self.data = np.frombuffer(buffer, np.uint8)[at[0] : at[-1]] if buffer else np.zeros(0, np.uint8)
        self.at = at - at[0]
        self.size = len(column)

    def part(self, low: int, high: int, start: int, end: int) -> Texts:
        """Texts ``low`` to ``high`` (exclusive) between the bytes ``start`` and ``end``, which may cut the first and last."""
        out = copy.copy(self)
        out.data, out.size = self.data[start:end], high - low
        out.at = np.clip(self.at[low : high + 1], start, end) - start
        return out

    def spans(self, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of marked bytes; a run ends where its text ends, and before the bytes ``cuts``."""
        first = np.zeros(len(self.data) + 1, bool)
        if cuts is not None:
            first[:-1] = cuts
        first[self.at] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of each text's first word (one more at the end)."""
        starts, ends = self.spans(~IS_SPACE[self.data])
        return starts, ends, np.searchsorted(starts, self.at)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text; ``marked`` has one flag for every byte."""
        found = np.flatnonzero(marked)
        return np.diff(np.searchsorted(found, self.at))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into row ranges of bounded text size, nulls read as empty texts."""
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(int(np.searchsorted(at, at[low] + SLICE_BYTES, "right")) - 1, low + 1)
        yield batch.slice(low, high - low), Texts(texts.slice(low, high - low))
        low = high


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` lower-cased words.

    A text with fewer words has its whole sequence as the only run, a text without words none.
    """
    starts, ends, first = texts.words()
    words = hash_spans(texts.data, starts, ends, lower=True)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(runs)]
    runs = mix(runs)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= size:
            out.append(np.unique(runs[low : high - size + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            with np.errstate(over="ignore"):
                for word in words[low:high]:
                    whole = whole * np.uint64(0xD6E8FEB86659FD93) + word
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
