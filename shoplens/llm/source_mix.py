"""Interleave the documents of several sources so that every stretch follows target weights.

The text of each source is laid out in a hashed order and cut into blocks of equal length. Time runs
in slots of one block. A source with weight w releases block k at slot k / w, and the block is due by
slot (k + 1) / w; a mix that meets all of these windows follows the weights (Pfair scheduling).

The sources are the leaves of a binary tree in which each branch shares its slots between its two sides.
Of two sides the one due first takes each slot, so the slot of every block has a closed form: that of the
k-th block of a side with share a is the one where k + 1/2 blocks are due, (k + 1/2) / a. Each document
works out its own slot along the path from its source to the root, and nobody ever builds the schedule.
A branch is at most half a block off its share. Along a path these errors can add up to a little more than a
block; a block that would so leave its window moves to the nearest slot inside, beside the one that is there.
At no slot, therefore, is a source a whole block ahead of or behind its weight.

When a source runs out, its slots stay empty, and the others share its part in proportion. All documents
are used, and each exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import data_path

BLOCK_CHARS = 65_536
UNITS = 1 << 32  # weights are rounded to this many parts
BUCKET_ROWS = 4_096


def _size() -> Column:
    """Characters of a text; an empty or null one takes up one."""
    return F.greatest(F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)), F.lit(1)).cast("long")


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def balanced_weights(docs: DataFrame) -> DataFrame:
    """Weights by the square root of each source's text, which lifts small sources and damps large ones."""
    return docs.groupBy(_source().alias("source")).agg(F.sqrt(F.sum(_size())).alias("weight"))


def share_paths(sources: DataFrame) -> DataFrame:
    """Each ``source`` with its part ``units`` of ``total`` and its ``path``, the branches up to the root, by ``weight``.

    A branch holds the ``part`` of the source's side, the ``whole`` of both sides, and whether the side comes
    ``first``. A source without a positive weight gets the smallest one. The table has one row for each source.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    everything = Window.partitionBy()
    sources = (sources.select("source", F.coalesce(weight, F.min(weight).over(everything), F.lit(1.0)).alias("weight"))
               .select("source", F.greatest(F.round(F.col("weight") / F.sum("weight").over(everything) * UNITS), F.lit(1)).cast("long").alias("units"))
               .withColumn("total", F.sum("units").over(everything))
               .withColumn("upto", F.sum("units").over(Window.orderBy(F.desc("units"), "source"))))
    # Side by side, the sources fill a line. Halving it again and again tells their middles apart.
    nodes = (sources.withColumn("middle", (F.col("upto") - F.col("units") / 2) / F.col("total"))
             .select("source", "units", "total", "middle", F.explode(F.expr("sequence(0, int(ceil(log2(total / units))) + 1)")).alias("level"))
             .withColumn("node", F.floor(F.col("middle") * F.pow(F.lit(2.0), "level"))))
    parts = nodes.groupBy("level", "node").agg(F.sum("units").alias("part"))
    wholes = parts.select((F.col("level") + 1).alias("level"), F.col("node").alias("above"), F.col("part").alias("whole"))
    branches = (nodes.join(parts, ["level", "node"]).withColumn("above", F.expr("node div 2")).join(wholes, ["level", "above"], "left")
                .select("source", "units", "total", F.when(F.col("part") < F.col("whole"), F.struct(
                    (-F.col("level")).alias("height"), "part", "whole", (F.col("node") % 2 == 0).alias("first"))).alias("branch")))
    return branches.groupBy("source", "units", "total").agg(F.array_sort(F.collect_list("branch")).alias("path"))


def with_slots(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``slot`` of each row's ``block`` of its ``source``, by the sources' ``weight``.

    Slots of blocks that a source does not have stay empty, and now and then two blocks share a slot.
    """
    long = lambda x: f"CAST({x} AS DECIMAL(20, 0))"  # products need more than 64 bits
    slot = (f"aggregate(path, block, (k, side) -> ({long('2 * k + 1')} * CAST(side.whole AS DECIMAL(12, 0)) - int(side.first))"
            " div CAST(2 * side.part AS DECIMAL(12, 0)))")
    whole, part = "CAST(total AS DECIMAL(12, 0))", "CAST(units AS DECIMAL(12, 0))"
    window = f"{long('block')} * {whole} div {part}", f"({long('block + 1')} * {whole} - 1) div {part}"
    return (rows.join(share_paths(sources), "source")
            .select(*rows.columns, F.expr(f"greatest({window[0]}, least({slot}, {window[1]}))").alias("slot")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, keep: list[str] | None = None,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The columns ``keep`` (default: all) of every document with its place in the mix.

    Ordering by ``slot`` and ``offset`` gives the mix; ``block`` numbers the source's blocks. A document
    belongs to the block that it begins in, and a long one takes the room of several. ``weights`` has
    ``source`` and ``weight``; without it ``balanced_weights`` holds. A source that it leaves out gets
    the smallest weight. A null source counts as the empty name. Columns of ``docs`` named like the added
    ones are replaced. An empty table gives an empty result.
    """
    keep = [c for c in keep or docs.columns if c not in ("block", "slot", "offset")]
    bits = max(docs.count() // BUCKET_ROWS, 1).bit_length() - 1
    place = F.xxhash64(F.col("doc_id"), F.col("text"))
    bucket = F.shiftrightunsigned(place, 64 - bits) if bits else F.lit(0).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), _source().alias("source"), _size().alias("size"),
                       place.alias("place"), bucket.alias("bucket"))
    # A hot source is spread over its buckets: sums run within each bucket, then over the buckets' totals.
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = totals.select("source", "bucket", (F.sum("total").over(Window.partitionBy("source").orderBy("bucket")) - F.col("total")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    laid_out = (rows.withColumn("upto", within).join(before, ["source", "bucket"])
                .select("row", "source", (F.col("before") + F.col("upto") - F.col("size")).alias("at")))
    weights = balanced_weights(docs) if weights is None else weights
    shares = weights.groupBy(_source().alias("source")).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources = totals.select("source").distinct().join(shares, "source", "left")
    return (with_slots(laid_out.withColumn("block", F.expr(f"at div {block_chars}")), sources)
            .select("row.*", "block", "slot", (F.col("at") % block_chars).alias("offset")))


def mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents with their columns as they are, sorted into the mix."""
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("_doc"), "doc_id", "text", "source")
    return (mix_sources(rows, weights, keep=["_doc"]).repartitionByRange("slot", "offset")
            .sortWithinPartitions("slot", "offset").select("_doc.*"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of its sources by balanced weights."""
    return mix_sources(spark.read.parquet(data_path(data_dir, "documents")), keep=["doc_id", "source"])
