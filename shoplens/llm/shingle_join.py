"""Join near-duplicate documents exactly: all pairs whose sets of word runs have a Jaccard index of 0.75 or more.

The Jaccard distance is a metric, so documents can be divided by their distances to pivots. Pivots are texts that
many others resemble. Each spans the region of the documents nearest to it, and by the triangle inequality
a document needs to be copied only to regions whose pivot is at most ``REACH`` farther than its own.
Most texts resemble no pivot; their region is that of the empty set.

Within the region of pivot p, document x is its difference D(x) from p, in the empty set's region x itself. As
D(x) and D(y) differ exactly where x and y do, a region is joined like the whole, on much smaller sets:

- documents linked with the pivot need no links among each other to end in one component;
- any other linked pair has differences in common, by count at least (|D(x)| + |D(y)| - (|x| + |y|) / 7) / 2.
  With the differences in one global order, rare ones first, two documents must then meet within a
  prefix of each, and only prefixes are joined.

Candidate pairs are first checked on small bitmaps, which bound from below how much two sets differ, and what
is left on the whole sets. Equal sets are one node throughout. Pivots and the order come from
a sample of documents; they decide how much work the join is, never what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrays import mix, shingle_sets, slices
from shoplens.llm.components import connected_components
from shoplens.session import cut_lineage, data_path, fresh_path

SAMPLE_DOCS = 5_000
HOT_RUNS = 200_000  # word runs known to be frequent
PIVOTS = 64
PIVOT_RUNS = 10_000  # longer texts don't become pivots
NEAR, REACH = 0.5, 0.25  # greatest distance to an own pivot; greatest distance of a linked pair
REGION_SCHEMA = "doc_id long, n long, fingerprint long, home boolean, pivot long, size long, linked boolean, bitmap binary, keys array<long>"


def fingerprint(runs: np.ndarray) -> int:
    """One number for a set."""
    return int((mix(runs).sum(dtype=np.uint64) + np.uint64(len(runs))).view(np.int64))


def linked(common: int, a: int, b: int) -> bool:
    return 100 * common >= 75 * (a + b - common)


def parity_bitmap(runs: np.ndarray) -> bytes:
    """At least a bit for each run: bit i tells whether an odd number of runs falls on i."""
    size = 1 << max(len(runs) - 1, 63).bit_length()
    odd = np.bincount((runs & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_link(x: bytes, y: bytes, n_x: int, n_y: int) -> bool:
    """False only if the bitmaps differ in more places than linked sets can."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return 7 * int(np.bitwise_count(x ^ y).sum()) <= n_x + n_y


class Guide(NamedTuple):
    """Frequent word runs (sorted) with their counts in the sample, and the pivots' sets."""

    runs: np.ndarray
    counts: np.ndarray
    pivots: list[np.ndarray]

    def counts_of(self, runs: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return np.zeros(len(runs), np.int64)
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, self.counts[at], 0)


def _choose_pivots(sets: list[np.ndarray], guide: Guide, at_least: int = 5) -> list[np.ndarray]:
    """Texts that resemble ``at_least`` others of the sample and no other pivot, most typical first."""
    sets = sorted(sets, key=lambda s: (-guide.counts_of(s).mean(), fingerprint(s)))
    pivots = []
    while sets and len(pivots) < PIVOTS:
        pivot, rest = sets[0], []
        for other in sets[1:]:
            common = len(np.intersect1d(pivot, other, assume_unique=True))
            if common < NEAR * (len(pivot) + len(other) - common):
                rest.append(other)
        if len(sets) - len(rest) >= at_least:
            pivots.append(pivot)
        sets = rest
    return pivots


def learn_guide(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Guide:
    """Frequent runs and pivots from about ``sample_docs`` documents."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch):
                found = [s for s in shingle_sets(texts) if len(s)]
                yield pa.RecordBatch.from_pydict({"runs": pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))})

    share = min(1.0, sample_docs / max(docs.count(), 1))
    sample = cut_lineage(docs.select("text").sample(share, seed=1).mapInArrow(sets, "runs array<long>").distinct())
    hot = (sample.select(F.explode("runs").alias("run")).groupBy("run").count().where("count >= 3")
           .orderBy(F.desc("count"), "run").limit(HOT_RUNS).toArrow())
    runs = np.array(hot.column(0)).view(np.uint64)
    order = np.argsort(runs)
    guide = Guide(runs[order], np.array(hot.column(1))[order], [])
    shared = docs.sparkSession.sparkContext.broadcast(guide)

    def typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [len(x) <= PIVOT_RUNS and bool((shared.value.counts_of(np.array(x.values).view(np.uint64)) > 0).mean() > NEAR) for x in batch.column(0)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    found = sample.mapInArrow(typical, "runs array<long>").toArrow().column(0)  # of a bounded sample
    return guide._replace(pivots=_choose_pivots([np.array(x.values).view(np.uint64) for x in found], guide))


class Region(NamedTuple):
    """A document's part in one region: ``pivot`` is set where the two are linked."""

    pivot: int | None
    size: int
    linked: bool
    keys: np.ndarray


def regions_of(runs: np.ndarray, counts: np.ndarray, guide: Guide, common: np.ndarray) -> list[Region]:
    """The regions that a document takes part in. ``common`` has its overlap with each pivot."""
    n, out = len(runs), []
    sizes = np.array([len(p) for p in guide.pivots])
    far = 1 - common / (n + sizes - common) if len(sizes) else np.zeros(0)
    own = far.min(initial=1.0)
    for k in np.flatnonzero(far <= min(own, NEAR) + REACH + 1e-9).tolist():
        pivot = guide.pivots[k]
        new = ~np.isin(runs, pivot, assume_unique=True)
        added = runs[new][np.argsort(counts[new], kind="stable")]
        gone = np.setdiff1d(pivot, runs, assume_unique=True)
        size, close = len(added) + len(gone), linked(int(common[k]), n, len(pivot))
        # The fewest differences that a pair still to be found can have in common.
        least = int((size + (len(pivot) - n) / 7) / 2) + 1 if close else max(int(np.ceil(size - n / 3)), 1)
        keys = np.concatenate([added, gone])[: max(size - max(least, 1) + 1, 0)]
        out.append(Region(fingerprint(pivot) if close else None, size, close, mix(keys + np.uint64(k + 1))))
    if own > NEAR:
        keys = runs if not counts.any() else runs[np.argsort(counts, kind="stable")]
        out.append(Region(None, n, False, keys[: n // 4 + 1]))
    return out


def write_regions(docs: DataFrame, guide: Guide, path: str) -> None:
    """One row per document and region, with the prefix to join on; ``home`` marks each document's first."""
    shared = docs.sparkSession.sparkContext.broadcast(guide)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guide = shared.value
        of_pivot = np.concatenate([np.zeros(0, np.int64), *(np.full(len(p), k) for k, p in enumerate(guide.pivots))])
        in_pivots = np.concatenate([np.zeros(0, np.uint64), *guide.pivots])
        order = np.argsort(in_pivots, kind="stable")
        in_pivots, of_pivot = in_pivots[order], of_pivot[order]
        for batch in batches:
            for rows, texts in slices(batch):
                sets = shingle_sets(texts)
                flat = np.concatenate(sets)
                counts = guide.counts_of(flat)
                low, high = np.searchsorted(in_pivots, flat), np.searchsorted(in_pivots, flat, "right")
                at, out, keys = 0, [], []
                for doc_id, runs in zip(rows.column(0).to_pylist(), sets, strict=True):
                    upto = at + len(runs)
                    common = np.zeros(len(guide.pivots), np.int64)
                    for i in np.flatnonzero(high[at:upto] > low[at:upto]).tolist():
                        common[of_pivot[low[at + i] : high[at + i]]] += 1
                    found = regions_of(runs, counts[at:upto], guide, common) if len(runs) else [Region(None, 0, False, runs)]
                    for k, region in enumerate(found):
                        out.append((doc_id, len(runs), fingerprint(runs), k == 0, *region[:3], parity_bitmap(runs) if k == 0 else None))
                        keys.append(region.keys)
                    at = upto
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [c.split()[0] for c in REGION_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
     .mapInArrow(divide, REGION_SCHEMA).write.parquet(path))


def candidate_pairs(regions: DataFrame) -> DataFrame:
    """Pairs of nodes ``a`` < ``b`` that meet in their prefixes and can have enough in common."""
    rows = regions.select(F.posexplode("keys").alias("at", "key"), F.col("doc_id").alias("node"), F.col("n").cast("int"),
                          (F.col("size") - F.col("at")).cast("int").alias("left"), F.col("size").cast("int"), "linked")
    rows = rows.drop("at")
    met = Window.partitionBy("key").orderBy("node")
    rows = cut_lineage(rows.withColumn("met", F.lag("node").over(met).isNotNull() | F.lead("node").over(met).isNotNull())
                       .where("met").drop("met"))
    a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, F.expr("a.key = b.key AND a.node < b.node AND NOT (a.linked AND b.linked)"
                             " AND 4 * least(a.n, b.n) >= 3 * greatest(a.n, b.n)"
                             " AND 14 * least(a.left, b.left) >= 7 * (a.size + b.size) - (a.n + b.n)"))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def plausible(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The pairs that may be linked by the ``bitmap`` and size ``n`` of each ``doc_id``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_link(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda node: bitmaps.select(F.col("doc_id").alias(node), F.col("bitmap").alias(f"{node}_bitmap"), F.col("n").alias(f"{node}_n"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_bitmap", "b_bitmap", "a_n", "b_n")
            .mapInArrow(check, "a long, b long"))


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are linked, by their documents' whole sets."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())], names=["doc_id", "runs"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep.append(linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    runs = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(nodes, "doc_id", "left_semi")
                       .mapInArrow(sets, "doc_id long, runs binary"))
    return (pairs.join(runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("x")), "a")
            .join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def near_duplicates(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the smallest id reachable by links.

    A set holds the distinct runs of five lower-cased words of the whole text; a shorter text is one run. Null
    texts and those without words have no set and are linked with nothing. Rows without an id are left out; rows
    that share an id count as linked.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").cast("long").isNotNull())
    path = fresh_path(docs.sparkSession, "shingle-regions")
    write_regions(docs, learn_guide(docs, sample_docs), path)
    regions = docs.sparkSession.read.schema(REGION_SCHEMA).parquet(path)
    members = regions.where("home").select("doc_id", "n", "fingerprint")
    nodes = cut_lineage(members.where("n > 0").groupBy("fingerprint", "n").agg(F.min("doc_id").alias("node")))
    own = regions.where("n > 0").join(nodes.select(F.col("node").alias("doc_id"), "fingerprint", "n"), ["doc_id", "fingerprint", "n"], "left_semi")
    pairs = cut_lineage(plausible(candidate_pairs(own), regions.where("home").select("doc_id", "bitmap", "n")))
    pivots = nodes.select(F.col("fingerprint").alias("pivot"), F.col("node").alias("b"))
    links = verified(docs, pairs).unionByName(own.where("pivot IS NOT NULL").select(F.col("doc_id").alias("a"), "pivot").join(pivots, "pivot").select("a", "b"))
    components = connected_components(links)
    return (members.join(nodes, ["fingerprint", "n"], "left")
            .join(components, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; rows without an id stay.

    Of rows that share this id, one stays.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    found = cut_lineage(found.where("component_id <> doc_id OR n > 1"))  # few documents beside all
    repeated = docs.join(found.where("component_id = doc_id"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns).unionByName(repeated)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(data_path(data_dir, "documents")))
