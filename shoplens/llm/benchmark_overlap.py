"""Find documents that contain benchmark items, with a BM25 index of the items as the filter.

The index runs the other way round from a search engine's: the items are indexed, and every passage
of every document is a query. Impacts are scaled so that an item scores 1 against a passage with all
of its words. Items are held in blocks with the highest impact of each word, as in block-max WAND:
a passage looks at the items of a block only where the block's highest impacts reach the threshold,
so no item above the threshold is missed. What is retrieved counts as a match when the passage also
holds the item's word runs, both of its question (the first three quarters) and of its answer.

Words are runs of letters and digits in lower case, so markup or punctuation between the words of a
copied item does not hide it. In scripts without spaces, such as Chinese or Thai, each character is a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import Texts, fold_case, hash_spans, mix, ranges, slices
from shoplens.session import data_path

THRESHOLD = 0.6  # of the item's own score
OVERLAP = 0.6  # part of the question's and of the answer's word runs that must be there
INDEX_ITEMS = 5_000  # items in one index; more items make more indexes, each run over all documents
ITEMS_IN_BLOCK = 8
RUN_WORDS = 3
K1, B = 1.2, 0.75
MATCH_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

# Thai and Lao, Myanmar, Khmer, Tai scripts, Balinese, Javanese, kana and Han with their extensions, Yi.
UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x19E0), (0x1A20, 0x1AB0), (0x1B00, 0x1B80), (0x2E80, 0x3130),
            (0x31A0, 0x3200), (0x3400, 0xA4D0), (0xA980, 0xAA00), (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1AFF0, 0x1B170),
            (0x20000, 0x40000))
_LETTER, _WORD = 1, 2  # part of a word, a word by itself
_KIND = np.zeros(0x110000, np.uint8)
_KIND[:0x40000] = [unicodedata.category(chr(c))[0] in "LMN" for c in range(0x40000)]  # no letters further on
for _low, _high in UNSPACED:
    _KIND[_low:_high] *= _WORD


def _kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of its character."""
    out = np.where(data < 0x80, _KIND[data], 0).astype(np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    at = [np.minimum(lead + k, len(data) - 1) for k in range(4)]
    char = data[lead] & (0x7F >> size)
    for k in range(1, 4):
        char = np.where(size > k, char << 6 | data[at[k]] & 0x3F, char)
    kind = _KIND[np.minimum(char, len(_KIND) - 1)]
    for k in range(4):
        out[at[k][size > k]] = kind[size > k]
    return out


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word."""
    kinds = _kinds(texts.data)
    alone = kinds == _WORD
    cuts = alone.copy()
    cuts[1:] |= alone[:-1]
    starts, ends = texts.spans(kinds > 0, cuts & (texts.data & 0xC0 != 0x80))
    return hash_spans(fold_case(texts.data), starts, ends), np.searchsorted(starts, texts.at)


def _runs(words: np.ndarray) -> np.ndarray:
    """Distinct runs of words; the whole sequence where there are fewer."""
    size = min(RUN_WORDS, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)])
    return np.unique(out)


class ItemIndex:
    """Postings by word: the items with their impacts, and the blocks with their highest impact."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        words, first = _words(Texts(pa.array(texts, pa.string())))
        full = np.flatnonzero(np.diff(first))  # items without words match nothing
        self.item_ids = np.array(item_ids, np.int64)[full]
        cut = [words[first[i] : first[i + 1]] for i in full]
        self.questions = [_runs(w[: max(len(w) * 3 // 4, 1)]) for w in cut]
        self.answers = [_runs(w[len(w) * 3 // 4 :]) for w in cut]
        size = np.array([len(w) for w in cut], np.int64)
        self.window = max(64, int(size.max(initial=0)))  # an item fits into one of two windows that overlap by half
        item = np.repeat(np.arange(len(cut)), size)
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *cut]), return_inverse=True)
        pair, times = np.unique(term * max(len(cut), 1) + item, return_counts=True)
        term, item = np.divmod(pair, max(len(cut), 1))
        idf = np.log1p((len(cut) - np.bincount(term, minlength=len(self.terms)) + 0.5) / (np.bincount(term, minlength=len(self.terms)) + 0.5))
        impact = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[item] / max(size.mean() if len(size) else 1, 1)))
        impact = impact / np.bincount(item, impact, minlength=len(cut))[item]
        self.items = self._postings(term, item, impact)
        block = item // ITEMS_IN_BLOCK
        self.n_blocks = (len(cut) + ITEMS_IN_BLOCK - 1) // ITEMS_IN_BLOCK
        pair, where = np.unique(term * max(self.n_blocks, 1) + block, return_inverse=True)
        highest = np.zeros(len(pair))
        np.maximum.at(highest, where, impact)
        self.blocks = self._postings(*np.divmod(pair, max(self.n_blocks, 1)), highest)

    def _postings(self, term, target, impact):
        start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        return start[:-1], np.diff(start), target, impact

    @staticmethod
    def _scores(postings, passage, term, n_targets):
        """Summed impacts by (passage, target), in a row-major array."""
        start, length, target, impact = postings
        at = ranges(start[term], length[term])
        cell = np.repeat(passage, length[term]) * n_targets + target[at]
        return np.bincount(cell, impact[at], minlength=(int(passage[-1]) + 1) * n_targets) if len(passage) else np.zeros(0)

    def search(self, words: np.ndarray, first: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, score, passage start, passage end) of every item at or above the threshold."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words)
        # Windows of two steps: step s of a text belongs to the windows s and s - 1. Texts get their own windows.
        n_steps = np.diff(first) // self.window + 2
        base = np.cumsum(n_steps) - n_steps
        text = np.searchsorted(first, hit, "right") - 1
        step = base[text] + (hit - first[text]) // self.window + 1
        pair = np.unique(np.concatenate([step, step - 1]) * len(self.terms) + np.concatenate([at[hit], at[hit]]))
        passage, term = np.divmod(pair, len(self.terms))
        for low in range(0, int(n_steps.sum()), 2_000):
            rows = slice(*np.searchsorted(passage, [low, low + 2_000]))
            near, words_in = passage[rows] - low, term[rows]
            bound = self._scores(self.blocks, near, words_in, self.n_blocks)
            open_blocks = np.flatnonzero(bound >= threshold - 1e-9)
            if not len(open_blocks):
                continue
            chosen, again = np.unique(open_blocks // self.n_blocks, return_inverse=True)
            within = np.isin(near, chosen)
            score = self._scores(self.items, np.searchsorted(chosen, near[within]), words_in[within], len(self.item_ids))
            items = (open_blocks % self.n_blocks * ITEMS_IN_BLOCK)[:, None] + np.arange(ITEMS_IN_BLOCK)
            cells = (again[:, None] * len(self.item_ids) + items)[items < len(self.item_ids)]
            for cell in cells[score[cells] >= threshold - 1e-9].tolist():
                row, item = divmod(cell, len(self.item_ids))
                window = int(chosen[row]) + low
                owner = int(np.searchsorted(base, window, "right")) - 1
                start = int(first[owner]) + (window - int(base[owner]) - 1) * self.window
                yield (owner, item, float(score[cell]), max(start, int(first[owner])),
                       min(start + 2 * self.window, int(first[owner + 1])))


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
                         index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row for each document and item that it contains, with the best passage's figures.

    Null and empty texts on either side match nothing. Repeated items and repeated documents each
    get their rows. Items are indexed ``index_items`` at a time, which bounds what a task holds.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    parts = max(1, -(-items.count() // index_items))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [_matches(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), threshold, overlap)
             for part in range(parts)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _matches(docs: DataFrame, items: DataFrame, threshold: float, overlap: float) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r.item_id if r.item_id is not None else -1 for r in rows], [r.text for r in rows]))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), *((c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                words, first = _words(texts)
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                if len(words) and len(index.value.terms):
                    for text, item, score, start, end in index.value.search(words, first, threshold):
                        there = _runs(words[start:end])
                        parts = [float(np.isin(x[item], there).mean()) for x in (index.value.questions, index.value.answers)]
                        if min(parts) >= overlap:
                            best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *parts))
                if best:
                    doc_ids = rows.column(0)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array([t for t, _ in best])), pa.array(index.value.item_ids[[i for _, i in best]]),
                         *(pa.array(x) for x in zip(*best.values(), strict=True))], schema=schema)

    return docs.mapInArrow(search, MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with their columns as they are.

    A document without an id can't be matched back and is kept.
    """
    found = find_benchmark_items(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents and items."""
    return find_benchmark_items(spark.read.parquet(data_path(data_dir, "documents")), spark.read.parquet(data_path(data_dir, "benchmark")))
