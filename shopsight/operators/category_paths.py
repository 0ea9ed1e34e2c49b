"""Category sequences that many customers follow from one order to the next.

Sequences grow one step at a time from the frequent ones found before.  For every customer who follows
a sequence only the earliest order that completes it is kept: whatever can still follow it can follow
that order.  So a customer holds one row per frequent sequence, however many orders they placed.

The next order with a category is looked up among the customer's orders.  Customers with many are split
by hour: the lookup then takes the orders of the same hour and, of all later ones, the first that has the
category, which is worked out once for each hour.  So a sequence meets few orders, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.sequences import hour_bucket
from shopsight.functions.sizing import broadcast_if_small, materialize

#: Customers with more categories in their orders than this are split by hour.  Each of their sequences would meet them all.
BUSY_ROWS = 1_000


def category_orders(items: DataFrame) -> DataFrame:
    """``(email, place, category)``: the distinct categories of each order, and the order's place in its customer's sequence."""
    orders = items.groupBy("email", "order_id").agg(F.min("created_at").alias("created_at"), F.collect_set("product_category").alias("categories"))
    return orders.select("email", F.struct("created_at", "order_id").alias("place"), F.explode("categories").alias("category"))


def first_of_later_hours(orders: DataFrame) -> DataFrame:
    """For each customer, hour (``part``) and category: the first order with the category in any later hour."""
    grid = orders.select("email", "part").distinct().join(orders.select("email", "category").distinct(), "email")
    firsts = orders.groupBy("email", "part", "category").agg(F.min("place").alias("place"))
    later = Window.partitionBy("email", "category").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    found = grid.join(firsts, ["email", "part", "category"], "left").withColumn("place", F.min("place").over(later))
    return found.where("place IS NOT NULL").withColumn("then", hour_bucket(F.col("place.created_at")))


def category_sequences(items: DataFrame, min_percent: float = 2, hot_group_rows: int = BUSY_ROWS) -> DataFrame:
    """All category sequences that at least ``min_percent`` of the customers in ``items`` follow.

    ``items`` are valid items with ``email``, ``order_id``, ``created_at`` and ``product_category``.  Each
    step of a sequence lies in a later order than the one before, and other orders may lie between.
    Returns ``categories``, ``customers`` (each counted once) and ``share``, their part of all customers.
    """
    everyone = items.select("email").distinct().count()

    def frequent(reached: DataFrame) -> DataFrame:
        counts = reached.groupBy("categories").agg(F.count(F.lit(1)).alias("customers"))
        return materialize(counts.where(F.col("customers") * 100 >= F.lit(min_percent) * everyone))

    orders = materialize(category_orders(items))
    found = frequent(orders.select("email", F.array("category").alias("categories")).distinct())
    usual = broadcast_if_small(found.select(F.col("categories")[0].alias("category")))
    busy = orders.groupBy("email").agg((F.count(F.lit(1)) > hot_group_rows).alias("split")).where("split")
    orders = orders.join(usual, "category", "left_semi").join(broadcast_if_small(busy), "email", "left")
    orders = materialize(orders.withColumn("part", F.when(F.col("split"), hour_bucket(F.col("place.created_at"))).otherwise(F.lit(0))))
    later_hours = materialize(first_of_later_hours(orders.where("split")))

    place = F.min(F.struct("place", "part")).alias("at")
    reached = materialize(orders.groupBy("email", F.array("category").alias("categories")).agg(place))
    results = found
    while not found.isEmpty():
        here = reached.join(broadcast_if_small(found), "categories", "left_semi").select(
            "email", "categories", F.col("at.place").alias("done"), F.col("at.part").alias("part"))
        grown = F.concat("categories", F.array("category")).alias("categories")
        near = here.join(orders.select("email", "part", "category", "place"), ["email", "part"]).where("place > done").select("email", grown, "place", "part")
        far = here.join(later_hours, ["email", "part"]).select("email", grown, "place", F.col("then").alias("part"))
        reached = materialize(near.unionByName(far).groupBy("email", "categories").agg(place))
        found = frequent(reached)
        results = results.unionByName(found)
    return results.select("categories", "customers", (F.col("customers") / F.lit(everyone)).alias("share"))
