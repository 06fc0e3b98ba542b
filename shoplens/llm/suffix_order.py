"""The sorted suffixes of a collection of short texts, built column by column in sequential files.

The texts stand flush right. Each round puts one more symbol before every text, which adds one suffix for
each. What is kept for every suffix, in sorted order, is the symbol before it (the collection's Burrows-Wheeler
transform) and how many symbols it has in common with the suffix before it. A new suffix "c + old suffix" belongs
after all those whose first symbol is smaller and after as many that start with c as there are symbols c before
the old suffix's row. So one reading of the file from start to end finds the places of all new suffixes, and a
second one writes the next file with them put in. Only one chunk of the file is in memory at a time.
"""

from __future__ import annotations

import tempfile

import numpy as np

END = 0xFF  # stands before a whole text; no byte of UTF-8 text has this value
CHUNK = 1 << 20  # rows of the file handled at once, 2 ** 23 at most
ROW = np.dtype([("symbol", "u1"), ("common", "u1")])


def _lowest(common: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value in each range of ``common``; no range is empty or reaches its last value."""
    order = np.argsort(-starts, kind="stable")  # with falling starts, nothing between two ranges is read
    out = np.zeros(len(starts), np.int16)
    if len(starts):
        out[order] = np.minimum.reduceat(common, np.stack([starts[order], ends[order]], axis=1).ravel())[::2]
    return out


def _by_symbol(symbol: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows sorted by symbol, as numbers of 8 bits for the symbol, 23 for the row and 1 for a new suffix, and where each symbol starts."""
    packed = symbol.astype(np.uint32)
    packed <<= np.uint32(24)
    packed |= np.arange(0, 2 * len(symbol), 2, dtype=np.uint32)
    packed[new] |= np.uint32(1)
    packed.sort()
    return packed, np.searchsorted(packed, np.arange(256, dtype=np.uint32) << np.uint32(24))


def _row(packed: np.ndarray) -> np.ndarray:
    return (packed >> np.uint32(1) & np.uint32(0x7FFFFF)).astype(np.int64)


class SuffixOrder:
    """Built from ``texts`` and their ``lengths``: row i of the matrix ``texts`` ends with the text i.

    Common symbols are counted up to ``limit`` (at most 254).
    """

    def __init__(self, texts: np.ndarray, lengths: np.ndarray, limit: int, chunk: int = CHUNK):
        self.texts, self.lengths, self.limit, self.chunk = texts, lengths, limit, chunk
        self.size, self.row = len(texts), np.arange(len(texts))  # the empty suffixes come first
        self.counts = np.zeros(256, np.int64)
        rows = np.zeros(self.size, ROW)
        rows["symbol"] = END
        with tempfile.TemporaryDirectory() as folder:
            rows.tofile(f"{folder}/0")
            open(f"{folder}/1", "wb").close()  # both files only grow, so each is written over in place
            for column in range(1, int(lengths.max(initial=0)) + 1):
                self._insert(f"{folder}/{(column + 1) % 2}", f"{folder}/{column % 2}", column)
            self.rows = np.fromfile(f"{folder}/{int(lengths.max(initial=0)) % 2}", ROW)

    def _read(self, file, low: int, n: int, places: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next ``n`` rows, from ``low`` on, with the symbols of this round; and one spare row."""
        rows = np.zeros(n + 1, ROW)
        file.readinto(rows[:n])
        part = slice(*np.searchsorted(places, [low, low + n]))
        rows["symbol"][places[part] - low] = symbols[part]
        return rows

    def _insert(self, old: str, new: str, column: int) -> None:
        texts = np.flatnonzero(self.lengths >= column)
        texts = texts[np.argsort(self.row[texts])]
        places, symbols = self.row[texts], self.texts[texts, -column]
        self.counts += np.bincount(symbols, minlength=256)
        target, common, fresh = self._places(old, places, symbols)
        self.row[texts] = target[fresh][np.argsort(self._sources[fresh])]
        order = np.argsort(target)
        target, common, fresh = target[order], common[order], fresh[order]
        total, done = self.size + len(texts), 0
        with open(old, "rb") as source, open(new, "r+b") as out:
            for low in range(0, total, self.chunk):
                part = slice(*np.searchsorted(target, [low, low + self.chunk]))
                at, is_new = target[part] - low, fresh[part]
                rows = np.empty(min(self.chunk, total - low), ROW)
                moved = np.ones(len(rows), bool)
                moved[at[is_new]] = False
                n = len(rows) - int(np.count_nonzero(is_new))
                rows.view("<u2")[moved] = self._read(source, done, n, places, symbols)[:n].view("<u2")
                rows["symbol"][at[is_new]] = END
                rows["common"][at] = common[part]
                done += n
                rows.tofile(out)
        self.size = total

    def _places(self, old: str, places: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in the next file and common symbols of the new suffixes and of those right after them, and which are new."""
        bucket = len(self.texts) + np.cumsum(self.counts) - self.counts
        lowest = np.full(256, -1, np.int16)  # least common value since a symbol last stood in a row
        open_end = np.zeros(256, bool)  # whether that row's suffix was new
        found = []
        with open(old, "rb") as file:
            for low in range(0, self.size, self.chunk):
                spare = self._read(file, low, min(self.chunk, self.size - low), places, symbols)
                rows = spare[:-1]
                order, start = _by_symbol(rows["symbol"], places[slice(*np.searchsorted(places, [low, low + len(rows)]))] - low)
                n = np.diff(np.append(start, len(rows)))
                fresh = (order & np.uint32(1)).view(bool)[::4]
                wanted = fresh.copy()
                wanted[1:] |= fresh[:-1]
                some = np.flatnonzero(n[:END])
                wanted[start[some]] = fresh[start[some]] | open_end[some]
                at = np.flatnonzero(wanted[: start[END]])
                row = _row(order[at])
                mine = order[at] >> np.uint32(24)
                first = at == start[mine]
                common = _lowest(np.ascontiguousarray(spare["common"]), np.where(first, 0, _row(order[at - 1]) + 1), row + 1)
                common = np.where(first, np.minimum(common, lowest[mine]), common)
                found.append((bucket[mine] + at - start[mine], np.minimum(common + 1, self.limit), fresh[at], row + low))
                if low + len(rows) < self.size:
                    last = start[some] + n[some] - 1
                    tail = np.append(np.minimum.accumulate(rows["common"][::-1])[::-1], 255).astype(np.int16)
                    lowest = np.minimum(lowest, tail[0])
                    lowest[some], open_end[some] = tail[_row(order[last]) + 1], fresh[last]
                    bucket[:END] += n[:END]
        target, common, fresh, self._sources = (np.concatenate(x) for x in zip(*found, strict=True))
        return target, common, fresh

    def repeated(self) -> np.ndarray:
        """For each text (row) and position of its matrix row, whether ``limit`` symbols from there on stand elsewhere too."""
        again = self.rows["common"] >= self.limit
        again[:-1] |= again[1:]
        if len(self.rows) < 1 << 23:
            order = _row(_by_symbol(self.rows["symbol"], np.zeros(0, np.int64))[0])[: self.counts.sum()]
        else:
            order = np.argsort(self.rows["symbol"], kind="stable")[: self.counts.sum()]
        longer = np.zeros(len(self.rows), np.int64)  # the row of the suffix that is one symbol longer
        longer[order] = len(self.texts) + np.arange(len(order))
        out, row = np.zeros(self.texts.shape, bool), np.arange(len(self.texts))
        for column in range(1, int(self.lengths.max(initial=0)) + 1):
            texts = np.flatnonzero(self.lengths >= column)
            row[texts] = longer[row[texts]]
            out[texts, -column] = again[row[texts]]
        return out
