"""Rank all documents for many search items at once, adding up what the items share only once.

A document's score for an item is a sum over the item's terms, so items with terms in common share partial sums.
The plan for a group of items is a graph: its leaves are single terms, and each further node is the sum of two
nodes that several items need. Pairs of nodes are mined level by level: the pair found in most items comes first,
and what it stands for is then a node like any other, which can be part of larger shared sets. For each slice of
documents every node is worked out once, for all of them together; an item adds up its few remaining nodes.

Two passes over the documents do the work: one counts them and their terms, one scores them. Each task keeps
the best documents of every item so far and returns no more than these.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrays import Texts, hash_spans, slices
from shoplens.session import data_path

TOP = 20
PASS_BYTES = 16 << 20  # item texts searched in one pass over the documents
GROUP_ITEMS = 500  # items that share one plan
MINED_NODES = 64  # nodes of an item among which shared pairs are looked for at once
CELLS = 1 << 20  # partial sums held at once
WAITING = 200_000  # candidates held before the best are picked
NO_ID = -(1 << 63)
HIT_SCHEMA = "item int, doc_id long, score long"

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, a run of letters, digits and signs outside ASCII with A-Z in lower case, and each text's first."""
    starts, ends = texts.spans(_IN_TERM[texts.data])
    return hash_spans(texts.data, starts, ends, lower=True), np.searchsorted(starts, texts.at)


def _in_segments(nodes: list[int], used_by: Counter) -> Iterator[list[int]]:
    """The nodes in segments of bounded length, those of most items together."""
    ranked = sorted(nodes, key=lambda node: (-used_by[node], node))
    return (sorted(ranked[k : k + MINED_NODES]) for k in range(0, len(ranked), MINED_NODES))


def share_sums(items: list[list[int]], n_terms: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """Levels of shared nodes, each an array of (left, right) nodes, and the nodes left to add up for every item.

    Nodes below ``n_terms`` are terms; those of the levels follow in order. A pair becomes a node only if two items use it.
    """
    left, levels, n_nodes = [sorted(set(item)) for item in items], [], n_terms
    while True:
        used_by = Counter(itertools.chain.from_iterable(left))
        segments = [list(_in_segments([n for n in nodes if used_by[n] > 1], used_by)) for nodes in left]
        shared = Counter(pair for parts in segments for part in parts for pair in itertools.combinations(part, 2))
        chosen = []
        for parts in segments:
            taken, pairs = set(), []
            for part in parts:
                for pair in sorted((p for p in itertools.combinations(part, 2) if shared[p] > 1), key=lambda p: (-shared[p], p)):
                    if taken.isdisjoint(pair):
                        taken.update(pair)
                        pairs.append(pair)
            chosen.append(pairs)
        uses = Counter(itertools.chain.from_iterable(chosen))
        number = {pair: n_nodes + i for i, pair in enumerate(sorted(p for p, n in uses.items() if n > 1))}
        if not number:
            break
        for i, pairs in enumerate(chosen):
            pairs = [p for p in pairs if p in number]
            left[i] = sorted(set(left[i]).difference(*pairs) | {number[p] for p in pairs})
        levels.append(np.array(list(number), np.int64))
        n_nodes += len(number)
    repeats = [list((Counter(item) - Counter(set(item))).elements()) for item in items]
    return levels, [nodes + more for nodes, more in zip(left, repeats, strict=True)]


class SharedPlan:
    """The graph of a group of items, with the numbers ``items`` and the distinct terms ``terms`` of the whole search."""

    def __init__(self, items: list[int], terms: list[np.ndarray], n_terms: int):
        self.items = np.array(items, np.int32)
        self.terms = np.unique(np.concatenate(terms))
        self.local = np.full(n_terms, -1, np.int32)
        self.local[self.terms] = np.arange(len(self.terms))
        self.levels, nodes = share_sums([self.local[t].tolist() for t in terms], len(self.terms))
        self.size = len(self.terms) + sum(map(len, self.levels))
        self.nodes = np.array(list(itertools.chain.from_iterable(nodes)), np.int64)
        self.first = np.cumsum([0, *map(len, nodes)])[:-1]

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores of all items (rows) and documents, from what each term of a document is worth."""
        sums = np.zeros((self.size, n_docs), np.int64)
        known = self.local[term]
        sums[known[known >= 0], doc[known >= 0]] = value[known >= 0]
        at = len(self.terms)
        for level in self.levels:
            np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[at : at + len(level)])
            at += len(level)
        return np.add.reduceat(sums[self.nodes], self.first, axis=0)


class ItemSearch:
    """Items of one pass: the sorted hashes of their terms and the plans of their groups."""

    def __init__(self, texts: list[str]):
        hashes, first = _terms(Texts(pa.array(texts, pa.string())))
        self.vocabulary, number = np.unique(hashes, return_inverse=True)
        full = np.flatnonzero(np.diff(first)).tolist()  # items without terms find nothing
        self.plans = [SharedPlan(part, [number[first[i] : first[i + 1]] for i in part], len(self.vocabulary))
                      for part in (full[k : k + GROUP_ITEMS] for k in range(0, len(full), GROUP_ITEMS))]

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, occurrences) of all searched terms in the texts, and each text's number of terms."""
        hashes, first = _terms(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[at] == hashes)
        doc = np.searchsorted(first, hit, "right") - 1
        pair, times = np.unique(doc * len(self.vocabulary) + at[hit], return_counts=True)
        return *np.divmod(pair, len(self.vocabulary)), times, np.diff(first)


class BestHits:
    """The ``top`` highest scores of each item so far, equal ones by ascending document id."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.kept, self.waiting, self.n_waiting = np.zeros((3, 0), np.int64), [], 0

    def add(self, items: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        row, doc = np.nonzero(scores >= self.least[items][:, None])
        self.waiting.append(np.stack([items[row], doc_ids[doc], scores[row, doc]]))
        self.n_waiting += len(row)
        if self.n_waiting > WAITING:
            self.pick()

    def pick(self) -> np.ndarray:
        rows = np.concatenate([self.kept, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.kept, self.waiting, self.n_waiting = rows[:, place < self.top], [], 0
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[2]
        return self.kept


def _search(docs: DataFrame, ids: list[int | None], texts: list[str], top: int) -> DataFrame:
    spark = docs.sparkSession
    search = ItemSearch(texts)
    if not search.plans:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    shared = spark.sparkContext.broadcast(search)
    n_terms = len(search.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                _, term, _, sizes = shared.value.count(texts)
                total += np.append(np.bincount(term, minlength=n_terms), [np.count_nonzero(sizes), sizes.sum()])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    counts = np.zeros(n_terms + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    n_docs, all_terms = int(counts[-2]), max(int(counts[-1]), 1)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counts[:-2].tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestHits(len(ids), top)
        for batch in batches:
            for rows, texts in slices(batch):
                doc, term, times, sizes = shared.value.count(texts)
                doc_ids = rows.column(0).fill_null(NO_ID).to_numpy()
                length = 100 - 25 + 25 * sizes * n_docs // all_terms
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                for plan in shared.value.plans:
                    step = max(CELLS // (plan.size + len(plan.nodes)), 1)
                    for low in range(0, len(doc_ids), step):
                        part = slice(*np.searchsorted(doc, [low, low + step]))
                        n = min(step, len(doc_ids) - low)
                        best.add(plan.items, doc_ids[low : low + n], plan.scores(doc[part] - low, term[part], value[part], n))
        items, found, scores = best.pick()
        yield pa.RecordBatch.from_arrays([pa.array(items.astype(np.int32)), pa.array(found), pa.array(scores)], names=["item", "doc_id", "score"])

    names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return docs.mapInArrow(score, HIT_SCHEMA).join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item, numbered from 1, equal scores by ascending ``doc_id``.

    Scores are a BM25 in whole numbers: the sum, over the item's terms with repeats, of a weight for rare terms times
    a measure of the term's share in the document. Only scores above 0 count, so an item whose terms occur nowhere or in
    every document has no rows; neither have null and empty texts on either side. Item rows with the same id are one item
    with the terms of all its different texts. Repeated documents are all ranked; one without an id comes first among equals.
    Other columns are ignored. ``PASS_BYTES`` of item texts are searched in each pass over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = (items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).groupBy("item_id")
             .agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    hits = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        found = _search(docs, [r.item_id for r in rows], [r.text for r in rows], top)
        hits = found if hits is None else hits.unionAll(found)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (hits.withColumn("rank", place).where(F.col("rank") <= top)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item, over all documents."""
    return rank_documents(spark.read.parquet(data_path(data_dir, "documents")), spark.read.parquet(data_path(data_dir, "benchmark")))
