"""Score the quality of documents with a kernel classifier over statistics of their text.

Each text is reduced to a few statistics. Random Fourier features turn these into a vector whose
inner products approximate a Gaussian kernel, so ridge regression on the vectors fits a smooth
nonlinear score. Every partition sums its own part of the normal equations, and Spark adds these up:
what reaches the driver is one square matrix, however many labelled documents there are. Isotonic
regression then maps the raw score to the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import slices
from shoplens.llm.language_id import held_out
from shoplens.llm.quality_rules import Signals
from shoplens.session import data_path, fresh_path

FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3  # penalty, as a share of the number of labelled documents
GOOD_FROM = 0.3


def statistics(texts: Signals) -> np.ndarray:
    """One row of figures for each text; an empty text has zeros."""
    data, words = texts.data, np.maximum(texts.n_words, 1)
    size = np.maximum(np.diff(texts.at), 1)
    share = lambda marked: texts.count(marked) / size
    return np.stack([
        np.log1p(texts.n_words), np.log1p(texts.word_chars / words), np.log1p(texts.n_lines),
        np.log1p(texts.n_words / np.maximum(texts.n_lines, 1)), np.minimum(texts.n_symbols / words, 3),
        texts.n_dup_lines / np.maximum(texts.n_lines, 1), texts.n_repeat_words / words,
        texts.n_capitals / np.maximum(texts.n_capitals + texts.n_small, 1), share((data >= 48) & (data <= 57)),
        share((data == 33) | (data == 63)), share((data == 44) | (data == 46)), share(data >= 0x80),
    ], 1)


N_STATISTICS = 12


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text, a null text read as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch):
                found = statistics(Signals(rows.column(1).fill_null("")))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, stats array<double>")


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps_at: np.ndarray  # raw scores, ascending
    steps: np.ndarray  # share of good documents there

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.Generator(np.random.PCG64(11))
        turn, shift = draw.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES - 1)), draw.uniform(0, 2 * np.pi, FEATURES - 1)
        waves = np.cos((stats - self.mean) / self.spread @ turn + shift) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The calibrated share; a hundredth of the result follows the raw score, to order equal shares."""
        raw = self.raw(stats)
        return np.clip(0.99 * np.interp(raw, self.steps_at, self.steps) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column(0).flatten()).reshape(-1, N_STATISTICS)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on the columns ``stats`` and ``quality`` (0 or 1); other labels are left out.

    Without any labelled row, every document scores one half.
    """
    labelled = labelled.where("quality IN (0, 1)").select("stats", F.col("quality").cast("double"))
    found = (labelled.groupBy(F.lit(0).alias("all"))  # no row where nothing is labelled
             .agg(Summarizer.metrics("count", "mean", "std").summary(array_to_vector("stats")).alias("sums")).first())
    if not found:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES), np.zeros(1), np.full(1, 0.5))
    sums = found.sums
    spread = np.nan_to_num(sums["std"].toArray())
    model = QualityModel(sums["mean"].toArray(), np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                z = model.features(_matrix(part))
                total += z.T @ np.hstack([z, np.array(part.column(1))[:, None]])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    summed = (labelled.mapInArrow(equations, "row int, sums array<double>")
              .groupBy("row").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("row").collect())
    total = np.array([r.sums.toArray() for r in summed])
    penalty = RIDGE * sums["count"] * np.diag([*[1.0] * (FEATURES - 1), 0.0])
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + penalty + 1e-9 * np.eye(FEATURES), total[:, -1]))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.clip(np.round(model.raw(_matrix(batch)), 3), -1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["raw", "quality"])

    points = (labelled.mapInArrow(bins, "raw double, quality double").groupBy("raw")
              .agg(F.avg("quality").alias("quality"), F.count("*").cast("double").alias("weight")))  # at most 3,001 rows
    curve = IsotonicRegression(featuresCol="raw", labelCol="quality", weightCol="weight").fit(points.coalesce(1))
    return model._replace(steps_at=curve.boundaries.toArray(), steps=curve.predictions.toArray())


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the score of every row of ``text_statistics``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(model.score(_matrix(batch)))], names=["doc_id", "score"])

    return stats.select("stats", "doc_id").mapInArrow(score, "doc_id long, score double")


def quality_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    path = fresh_path(spark, "text-statistics")
    text_statistics(spark.read.parquet(data_path(data_dir, "documents"))).write.parquet(path)
    stats = spark.read.parquet(path)
    labels = spark.read.parquet(data_path(data_dir, "labels")).select("doc_id", "quality")
    model = fit_quality(stats.where(~held_out(5, 0)).join(labels, "doc_id"))
    return (score_quality(stats, model)
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
