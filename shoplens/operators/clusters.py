"""Customer groups found by k-means on recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

AXES = ["recency", "frequency", "monetary"]


def _scaled_points(metrics: DataFrame) -> DataFrame:
    """``metrics`` plus x0, x1, x2: each metric's ln(1 + value), scaled to mean 0 and deviation 1."""
    logs = [F.log1p(F.greatest(F.col(axis).cast("double"), F.lit(0.0))).alias(f"l{i}") for i, axis in enumerate(AXES)]
    logged = metrics.select("*", *logs)
    stats = logged.agg(*[f(f"l{i}").alias(f"{name}{i}") for i in range(len(AXES))
                         for name, f in (("mean", F.mean), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))])
    scaled = [F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.lit(0.0))
              .otherwise((F.col(f"l{i}") - F.col(f"mean{i}")) / F.col(f"dev{i}")).alias(f"x{i}") for i in range(len(AXES))]
    return logged.crossJoin(F.broadcast(stats)).select(*metrics.columns, *scaled)  # stats is one row


def customer_clusters(metrics: DataFrame, k: int = 5, max_iter: int = 300, starts: int = 10) -> DataFrame:
    """RFM metrics plus ``cluster`` (0 to k-1), by k-means run until its centres rest.

    Equal points are merged and weighted before clustering, which shrinks the data that every
    iteration reads and lets a start draw k different points. A start that ends with an empty cluster
    is followed by another, up to ``starts``. With fewer than k different points each is a cluster.
    """
    points = cut_lineage(_scaled_points(metrics))
    coords = [f"x{i}" for i in range(len(AXES))]
    distinct = points.groupBy(*coords).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    features = cut_lineage(VectorAssembler(inputCols=coords, outputCol="features").transform(distinct))
    wanted = min(k, features.count())
    if wanted < 2:
        return points.select("customer_id", *AXES, F.lit(0).alias("cluster"))
    for seed in range(starts):
        model = KMeans(k=wanted, initMode="random", seed=seed, maxIter=max_iter, tol=1e-6, weightCol="weight").fit(features)
        labels = cut_lineage(model.transform(features).select(*coords, F.col("prediction").alias("cluster")))
        if labels.select("cluster").distinct().count() == wanted:
            break
    return points.join(labels, coords).select("customer_id", *AXES, "cluster")
