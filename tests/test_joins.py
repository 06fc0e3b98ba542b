from pyspark.sql import functions as F

from shoplens.operators.joins import hot_keys, lookup_join


def skewed_tables(spark):
    # Made-up facts: key K0 holds a third of all rows, K1 a tenth, some keys are null or unknown.
    fact = spark.range(0, 30000).select(
        F.col("id").alias("row_ord"),
        F.when(F.col("id") % 3 == 0, F.lit("K0"))
        .when(F.col("id") % 10 == 1, F.lit("K1"))
        .when(F.col("id") % 97 == 5, F.lit(None))
        .otherwise(F.format_string("K%d", F.col("id") % 500)).alias("key"))
    lookup = spark.range(0, 450).select(F.format_string("K%d", F.col("id")).alias("key"),
                                        (F.col("id") * 10).alias("attr"))
    return fact, lookup


def test_hot_keys_are_split(spark):
    fact, _ = skewed_tables(spark)
    hot = {r["key"]: r["_splits"] for r in hot_keys(fact, "key", hot_rows=1000).collect()}
    # one salt for each 1000 rows begun
    assert hot == {"K0": 11, "K1": 2}


def test_salted_lookup_equals_plain_join(spark):
    fact, lookup = skewed_tables(spark)
    for how in ("inner", "left", "left_semi"):
        got = lookup_join(fact, lookup, "key", how, spread=["row_ord"], hot_rows=1000)
        plain = fact.join(lookup, "key", how)
        assert sorted(map(repr, got.select(*plain.columns).collect())) == sorted(map(repr, plain.collect()))


def test_hot_key_rows_spread_over_tasks(spark):
    fact, lookup = skewed_tables(spark)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = lookup_join(fact, lookup, "key", spread=["row_ord"], hot_rows=1000)
        tasks = got.filter(F.col("key") == "K0").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
        assert "Generate" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
