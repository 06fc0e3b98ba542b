"""Customers registered under several ids, and their orders under one.

Two registrations can be the same person's if they joined on the same day under names that differ in one
letter at most (changed, added or left out), case and spaces aside. Such names are found by equal keys, not by
comparing pairs: a name has one key for each place where a letter may differ, and one for each letter left out.

Namesakes can join on the same day by chance, the likelier the more common the name and the busier the day. So
links are judged in classes of about equally common names and busy days: a class counts only if chance explains
at most ``max_chance`` of its links. In a large shop, common names alone therefore never merge customers.

Ids that differ only in case or surrounding spaces are the same customer's in any event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import strip_ws
from shoplens.operators.joins import hot_keys, lookup_join
from shoplens.session import cut_lineage

MAX_CHANCE = 0.05

# Keys of a name. Names meet in a key only if one of them is ``whole``: two that each leave out a letter may differ in two.
NAME_KEYS = """
concat(
  transform(sequence(1, length(name)), i -> named_struct(
    'key', xxhash64('changed', i, left(name, i - 1), substr(name, i + 1)), 'whole', true)),
  transform(array_distinct(transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substr(name, i + 1)))), rest -> named_struct(
    'key', xxhash64('left out', rest), 'whole', false)),
  array(named_struct('key', xxhash64('left out', name), 'whole', true)))
"""


def plain_id(customer_id: Column) -> Column:
    """A customer id without surrounding spaces, in capitals."""
    return F.upper(strip_ws(customer_id))


def _groups(keys: DataFrame, *by: str) -> DataFrame:
    """Customers that meet in the same key: how many there are, and the smallest id."""
    return (keys.groupBy(*by).agg(F.count("*").alias("n"), F.bool_or("whole").alias("whole"), F.min("customer_id").alias("first"))
            .where("whole AND n > 1").drop("whole"))


def similar_names(customers: DataFrame, max_chance: float = MAX_CHANCE) -> DataFrame:
    """``customer_id`` and ``first``, the smallest id of a group that the customer shares a name and a day with."""
    names = (customers.select("customer_id", "join_date", F.regexp_replace(F.lower(strip_ws(F.col("name"))), r"\s+", " ").alias("name"))
             .where("join_date IS NOT NULL AND name <> ''"))
    keys = cut_lineage(names.select("customer_id", "join_date", F.inline(F.expr(NAME_KEYS))))
    pairs, band = F.sum(F.expr("double(n) * (n - 1) / 2")), lambda x: F.floor(F.log2(x)).cast("int")
    total = names.agg(F.count("*").alias("total"))
    days = (names.groupBy("join_date").agg(F.count("*").alias("joined")).crossJoin(F.broadcast(total))  # one row
            .select("join_date", band("joined").alias("busy"), (F.col("joined") / F.col("total")).alias("share")))
    common = _groups(keys, "key").withColumn("common", band("n"))
    met = cut_lineage(_groups(keys, "key", "join_date").join(common.select("key", "common"), "key").join(days.drop("share"), "join_date"))
    # At most a few hundred classes: both bands are powers of two.
    trusted = (met.groupBy("common", "busy").agg(pairs.alias("found"))
               .join(common.groupBy("common").agg(pairs.alias("namesakes")), "common")
               .join(days.groupBy("busy").agg(F.sum(F.col("share") * F.col("share")).alias("same_day")), "busy")
               .where(F.col("namesakes") * F.col("same_day") <= F.lit(float(max_chance)) * F.col("found")).select("common", "busy"))
    return keys.join(met.join(trusted, ["common", "busy"]).select("key", "join_date", "first"), ["key", "join_date"]).select("customer_id", "first")


def same_customers(customers: DataFrame, max_chance: float = MAX_CHANCE) -> DataFrame:
    """``customer_id`` of each cleaned customer and ``person``, the smallest id that the same person has.

    Customers without a name or a join date keep their own id, unless another id is spelled alike.
    """
    same_id = Window.partitionBy(plain_id(F.col("customer_id")))
    alike = customers.select("customer_id", F.min("customer_id").over(same_id).alias("first")).where("customer_id <> first")
    alike = alike.unionByName(alike.select(F.col("first").alias("customer_id"), "first"))
    links = cut_lineage(similar_names(customers, max_chance).unionByName(alike).distinct())
    # A customer in several groups joins them: all take the smallest id among them, until each customer is in one.
    while not links.groupBy("customer_id").count().where("count > 1").isEmpty():
        least = links.groupBy("customer_id").agg(F.min("first").alias("least"))
        joined = links.join(least, "customer_id").groupBy("first").agg(F.min("least").alias("least"))
        links = cut_lineage(links.join(joined, "first").select("customer_id", F.col("least").alias("first")).distinct())
    return customers.select("customer_id").join(links, "customer_id", "left").select("customer_id", F.coalesce("first", "customer_id").alias("person"))


def merge_customer_ids(orders: DataFrame, customers: DataFrame, max_chance: float = MAX_CHANCE, raw_orders: DataFrame | None = None) -> DataFrame:
    """The orders of known customers, each under its person's smallest id; ``given_id`` is the one on the order.

    Hot ids are counted on ``raw_orders``, which the orders were cleaned from, if it is given.
    """
    people = (same_customers(customers, max_chance).groupBy(plain_id(F.col("customer_id")).alias("plain_id"))
              .agg(F.min("person").alias("person")))
    known = lookup_join(orders.withColumn("plain_id", plain_id(F.col("customer_id"))), people, "plain_id", spread=["order_id"],
                        hot=hot_keys((orders if raw_orders is None else raw_orders).select(plain_id(F.col("customer_id")).alias("plain_id")), "plain_id"))
    return known.select("order_id", F.col("person").alias("customer_id"), F.col("customer_id").alias("given_id"),
                        *[c for c in orders.columns if c not in ("order_id", "customer_id")])
