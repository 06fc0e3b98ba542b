"""Delete runs of lines that occurred before, in the same document or an earlier one.

All documents, in order of ``doc_id``, form one long sequence of lines. As in the building of a suffix
array, its suffixes are grouped by their first 1, 2, 3, ... lines: two suffixes agree on n + 1 lines if
they agree on n lines, and do so again one line further on. A group is named by the place where its run
of lines occurs first. Suffixes that share their first ``run_lines`` lines form an interval of the suffix
array; its first member keeps these lines, all others lose them. So do those that share fewer lines, if
these hold over ``run_words`` words together. Where a run overlaps its own first place, as in many equal lines
on end, the lines of the first place stay.

Lines without words are no part of the sequence, so a heading between blank lines is a single line. Those
inside a deleted run go with it.

A longer repeated run is the union of such intervals, each shifted by a line, so every maximal run goes
as a whole although the grouping stops there. Lines that occur once drop out before the first step.
Long lines are deleted on their own, also in scripts without spaces between words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage, data_path

RUN_LINES = 3
RUN_WORDS = 50  # a shorter run goes if it has more words
LONG_LINE_CHARS = 200
PLACE = ["doc", "text_hash", "line"]


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("text_hash"))


def _grouped(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """The suffixes that agree with another on the columns ``by``, named by the first place of their group."""
    groups = suffixes.groupBy(*by).agg(F.min(F.struct(*PLACE, "until")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return suffixes.join(groups, by).select(*PLACE, "nth", "until", "chars", "line_words", "words", F.col("first").alias("name"))


def _copied(runs: DataFrame) -> DataFrame:
    """The lines of the ``runs`` that had their first place before, without those that belong to this place."""
    here = F.expr("name.doc = doc AND name.text_hash = text_hash")
    return (runs.where(~here | (F.col("name.line") < F.col("line")))
            .withColumn("since", F.when(here, F.greatest("line", F.col("name.until") + 1)).otherwise(F.col("line"))).where("since <= until")
            .select("doc", "text_hash", F.explode(F.sequence("since", "until")).alias("line")))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_chars: int = LONG_LINE_CHARS, run_words: int = RUN_WORDS) -> DataFrame:
    """One row per document (``doc``, ``text_hash``) with copied lines: the numbers of the ``lines`` to delete."""
    lines = (_keyed(docs).select("doc", "text_hash", F.expr(r"""filter(transform(split(text, '\n'), (x, i) -> named_struct(
                 'line', i, 'id', xxhash64(x), 'chars', length(x), 'line_words', regexp_count(x, r'\S+'))), x -> x.line_words > 0)""").alias("all"))
             .select("doc", "text_hash", F.posexplode("all").alias("nth", "found"))
             .select("doc", "text_hash", "nth", "found.*", F.col("found.line").alias("until"), F.col("found.line_words").alias("words")))
    ahead = Window.partitionBy("doc", "text_hash").orderBy("nth").rangeBetween(1, 1)
    suffixes = cut_lineage(_grouped(cut_lineage(lines), ["id"]))
    copied = _copied(suffixes.where(F.col("chars") >= long_line_chars))
    for size in range(1, run_lines + 1):
        if size > 1:
            further = suffixes.withColumn("next", F.first(F.struct("name", "words", "until")).over(ahead)).where("next IS NOT NULL")
            suffixes = _grouped(further.selectExpr(*PLACE, "nth", "next.until AS until", "chars", "line_words", "line_words + next.words AS words",
                                                   "name", "next.name AS next"), ["name", "next"])
            suffixes = cut_lineage(suffixes) if size < run_lines else suffixes
        copied = copied.unionByName(_copied(suffixes if size == run_lines else suffixes.where(F.col("words") > run_words)))
    return copied.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_chars: int = LONG_LINE_CHARS,
                        run_words: int = RUN_WORDS) -> DataFrame:
    """All documents and columns, with ``text`` cleaned and ``n_lines`` and ``n_deleted`` added.

    Runs of ``run_lines`` lines or more, shorter ones of more than ``run_words`` words, and single lines of
    ``long_line_chars`` characters or more are kept where they occur first, in order of ``doc_id`` (null first) and line. Rows equal in id and text
    count as one document. A null text stays null and has no lines; a text whose lines all go is empty.
    Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("n_lines", "n_deleted")
    left = F.filter("all_lines", lambda _, i: ~F.coalesce(F.array_contains("lines", i), F.lit(False)))
    return (_keyed(docs).join(repeated_lines(docs, run_lines, long_line_chars, run_words), ["doc", "text_hash"], "left")
            .withColumn("all_lines", F.split("text", "\n"))
            .select("row.*", F.array_join(left, "\n").alias("_clean"), F.coalesce(F.size("all_lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_deleted"))
            .withColumn("text", F.col("_clean")).drop("_clean")
            .withColumns({c: F.greatest(F.col(c), F.lit(0)) for c in ("n_lines", "n_deleted")}))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that earlier text has already had."""
    return drop_repeated_lines(spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text"))
