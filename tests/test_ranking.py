import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators.ranking import add_scores, global_rank, ntile_score, quantile_cut_score


def brute_quantile(r, n):
    return 1 if n == 1 else max(1, (4 * (r - 1) + n - 2) // (n - 1))


def brute_ntile(r, n, tiles=4):
    size, extra = divmod(n, tiles)
    bounds, start = [], 0
    for t in range(tiles):
        length = size + (1 if t < extra else 0)
        bounds.extend([t + 1] * length)
        start += length
    return bounds[r - 1]


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    # Few distinct metric values, so ties must be broken by the key everywhere.
    rows = [(f"K{i:05d}", rng.randint(0, 5), rng.choice([1.5, 2.25, None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, metric int, other double").repartition(13)
    ranked = global_rank(df, [F.desc("metric"), F.asc("key")], "rank", total_col="n").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["key"] for r in got] == [r[0] for r in expected]
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert {r["n"] for r in got} == {3000}


def test_scores_match_brute_force(spark):
    pairs = [(r, n) for n in range(1, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(pairs, "r long, n long")
    got = df.select("r", "n", quantile_cut_score(F.col("r"), F.col("n")).alias("q"),
                    ntile_score(F.col("r"), F.col("n")).alias("t")).collect()
    for row in got:
        assert row["q"] == brute_quantile(row["r"], row["n"])
        assert row["t"] == brute_ntile(row["r"], row["n"])


def test_six_ranks_quantile_cut_versus_tiles(spark):
    df = spark.createDataFrame([(r, 6) for r in range(1, 7)], "r long, n long")
    got = df.orderBy("r").select(quantile_cut_score(F.col("r"), F.col("n")), ntile_score(F.col("r"), F.col("n"))).collect()
    assert [r[0] for r in got] == [1, 1, 2, 3, 4, 4]
    assert [r[1] for r in got] == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 997])
def test_scores_of_two_metrics_follow_rank_with_ties(spark, n):
    rng = random.Random(n)
    rows = [(f"K{i:04d}", rng.randint(0, 3), rng.randint(0, 9999) / 100) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, visits int, spend double").repartition(5)
    for score, brute in ((quantile_cut_score, brute_quantile), (ntile_score, brute_ntile)):
        got = {r.id: (r.v, r.s) for r in add_scores(df, {"v": -F.col("visits"), "s": F.col("spend")}, "id", score).collect()}
        by_visits = {r[0]: k for k, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
        by_spend = {r[0]: k for k, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])), 1)}
        assert got == {i: (brute(by_visits[i], n), brute(by_spend[i], n)) for i in by_visits}
