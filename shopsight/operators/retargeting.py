"""Lists for winning customers back: carts left behind, and offers for churned customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.sizing import broadcast_if_small, materialize
from shopsight.operators import churn, customers

#: The path of a product page; the digits are the product's id.
PRODUCT_PAGE = r"\A/product/(0|[1-9][0-9]*)\z"


def next_order_after(carts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``next_order_at`` to ``carts``: the customer's first order at or after ``cart_at``, or NULL.

    Carts and orders meet in windows of one customer and one day.  Where that day
    has no later order, the next day with an order supplies it, so a customer with
    very many visits is spread over as many tasks as days.
    """
    keys = ["session_id", "user_id", "email", "cart_at"]
    orders = totals.select("email", F.col("created_at").alias("at"), F.col("created_at").alias("ordered"))
    points = carts.select(*keys, F.col("cart_at").alias("at")).unionByName(orders, allowMissingColumns=True).withColumn(
        "day", F.col("at").cast("date"))
    # Ordered backwards in time, the frame up to a row's peers holds everything at or after it.
    same_day = F.min("ordered").over(Window.partitionBy("email", "day").orderBy(F.desc("at")))
    near = points.select(*keys, "day", same_day.alias("same_day")).where("cart_at IS NOT NULL")
    later = Window.partitionBy("email").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("email", "day").agg(F.min("ordered").alias("first")).select(
        "email", "day", F.min("first").over(later).alias("later_day"))
    return near.join(days, ["email", "day"]).select(*keys, F.coalesce("same_day", "later_day").alias("next_order_at"))


def abandoned_carts(events: DataFrame, users: DataFrame, products: DataFrame, totals: DataFrame) -> DataFrame:
    """Signed-in visits with a cart and no purchase: products viewed and the customer's next order.

    A visit is a session of one account.  Redelivered events change none of its
    aggregates, so they need no separate removal.
    """
    page = F.regexp_extract(F.substring_index("uri", "?", 1), PRODUCT_PAGE, 1).try_cast("bigint")
    visits = events.where("session_id IS NOT NULL AND user_id IS NOT NULL").groupBy("session_id", "user_id").agg(
        F.max(F.when(F.col("event_type") == "cart", F.col("created_at"))).alias("cart_at"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.collect_set(page).alias("pages"))
    accounts = users.select(F.col("id").cast("decimal(20,1)").alias("user_id"), F.col("id").alias("account"), "email")
    left = materialize(visits.where("cart_at IS NOT NULL AND purchases = 0").join(accounts, "user_id").select(
        "session_id", F.col("account").alias("user_id"), "email", "cart_at", "pages"))
    known = left.select("session_id", "user_id", F.explode("pages").alias("id")).join(products.select("id"), "id")
    viewed = known.groupBy("session_id", "user_id").agg(F.sort_array(F.collect_set("id")).alias("products"))
    return next_order_after(left, totals).join(viewed, ["session_id", "user_id"], "left").select(
        "session_id", "user_id", "email", "cart_at",
        F.coalesce("products", F.array().cast("array<bigint>")).alias("products"), "next_order_at")


def unbought_bestsellers(targets: DataFrame, bought: DataFrame, ranking: DataFrame, offers: int) -> DataFrame:
    """The ``offers`` best places of each customer's category that the customer has not bought.

    ``targets`` is (email, category), ``bought`` (email, product_id) and ``ranking``
    (category, place, product_id, sold) with places from 1.  Each of the best free
    places lies at most ``offers`` behind a bought one, or behind the start, so only
    those places are looked at and the work grows with the purchases.
    """
    ranking = broadcast_if_small(ranking)
    taken = bought.join(ranking.select("product_id", "category", "place"), "product_id").join(targets, ["email", "category"])
    starts = taken.select("email", "category", "place").unionByName(targets.select("email", "category", F.lit(0).alias("place")))
    step = F.explode(F.sequence(F.lit(0), F.lit(offers)))
    free = starts.select("email", "category", "place", step.alias("step")).groupBy(
        "email", "category", (F.col("place") + F.col("step")).alias("place")).agg(F.min("step").alias("step")).where("step > 0")
    # Places past the end of a category find no product and drop out.
    rank = F.row_number().over(Window.partitionBy("email").orderBy("place"))
    best = free.select("email", "category", "place", rank.alias("rank")).where(F.col("rank") <= offers)
    return best.join(ranking, ["category", "place"]).select("email", "rank", "product_id", "sold")


def retargeting_offers(
    users: DataFrame, order_items: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame,
    products: DataFrame, offers: int = 5,
) -> DataFrame:
    """For each churned customer, the best-selling products of their favourite category they never bought."""
    stocked = customers.stocked_customer_items(order_items, users, inventory_items, distribution_centers)
    items = materialize(stocked.select("product_id", *customers.MART_ITEM_COLUMNS))
    stats = materialize(customers.order_stats(customers.with_order_gaps(customers.order_totals(items))))
    churned = churn.flag_churn(stats).where(F.col("lifetime_status") == churn.CHURNED).select("email")
    favourites = customers.category_stats(customers.category_totals(items), stats).select("email", F.col("fav_category").alias("category"))
    targets = materialize(favourites.where("category IS NOT NULL").join(churned, "email"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("sold"), "product_id"))
    ranking = materialize(products.where("category IS NOT NULL").select(F.col("id").alias("product_id"), "category").join(
        sold, "product_id").select("category", place.alias("place"), "product_id", "sold"))
    return unbought_bestsellers(targets, items.select("email", "product_id").distinct(), ranking, offers)
