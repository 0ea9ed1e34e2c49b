"""The customer mart: one row per e-mail address with identity, rhythm, basket and category features.

A customer is an e-mail address, compared exactly; accounts that share one are
merged.  Only valid items count as purchases: distinct item rows whose status
is present and neither 'Cancelled' nor 'Returned'.

Every per-customer statistic is a partial (map-side) aggregate, so a customer
holding a large share of all items costs one combined row per map task in the
shuffle.  The only per-customer sequence operation, the gap between consecutive
orders, uses ``with_previous``, which splits oversized customers by time.  The
nested purchase history is the one column whose size is a whole customer's
item list; it is optional (``include_history``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.sizing import attach_scalars, materialize
from shopsight.functions.expressions import (
    days_truncated,
    is_valid_status,
    normalize_country,
    round_half_away,
)
from shopsight.functions.sequences import DEFAULT_HOT_GROUP_ROWS, hour_bucket, with_previous
from shopsight.operators.enrichment import distinct_items, with_stock
from shopsight.sources.tables import HISTORY_ITEM

# Item columns the customer mart reads.
MART_ITEM_COLUMNS = [
    "email",
    "id",
    "order_id",
    "created_at",
    "sale_price",
    "product_category",
    "product_department",
    "product_brand",
    "product_name",
]

ORDER_STATS_COLUMNS = [
    "n_orders",
    "avg_order_items",
    "max_order_items",
    "avg_order_value",
    "max_order_value",
    "avg_item_value",
    "max_item_value",
    "first_order_timestamp",
    "last_order_timestamp",
    "avg_days_to_order",
    "std_days_to_order",
]

CATEGORY_STATS_COLUMNS = [
    "n_categories",
    "fav_category",
    "fav_cat_purchases",
    "fav_cat_avg_item_value",
    "fav_cat_freq_strength",
    "fav_cat_spending_strength",
]

FEATURE_COLUMNS = [
    "id",
    "age",
    "gender",
    "country",
    "city",
    "traffic_source",
    "created_at",
    "first_order_timestamp",
    "last_order_timestamp",
    "days_to_activation",
    "active_days",
    "inactive_days",
    "avg_days_to_order",
    "std_days_to_order",
    "n_orders",
    "avg_order_items",
    "max_order_items",
    "avg_item_value",
    "max_item_value",
    "avg_order_value",
    "max_order_value",
    "n_categories",
    "fav_category",
    "fav_cat_purchases",
    "fav_cat_avg_item_value",
    "fav_cat_freq_strength",
    "fav_cat_spending_strength",
    "order_items",
]


# ---------------------------------------------------------------- identity


def customer_identity(users: DataFrame) -> DataFrame:
    """One row per e-mail: the latest account's attributes and the earliest sign-up.

    The surviving account has the latest ``created_at``, ties broken by the
    highest id.  ``max`` over a struct led by (created_at, id) picks it in one
    partial aggregate, with no window over a possibly huge placeholder address.
    """
    survivor = F.max(
        F.struct(
            F.col("created_at").alias("signup"),
            "id",
            "age",
            "gender",
            "country",
            "city",
            "traffic_source",
        )
    )
    merged = users.groupBy("email").agg(survivor.alias("s"), F.min("created_at").alias("created_at"))
    return merged.select(
        "email",
        F.col("s.id").alias("id"),
        F.col("s.age").alias("age"),
        F.col("s.gender").alias("gender"),
        normalize_country(F.col("s.country")).alias("country"),
        F.col("s.city").alias("city"),
        F.col("s.traffic_source").alias("traffic_source"),
        "created_at",
    )


# ---------------------------------------------------------------- valid items


def valid_items(order_items: DataFrame) -> DataFrame:
    """Distinct item rows that count as purchases.  The status filter runs before the dedup shuffle."""
    return distinct_items(order_items.where(is_valid_status("status")))


def with_email(items: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the account's e-mail; items whose account does not exist are dropped."""
    return items.join(users.select(F.col("id").alias("user_id"), "email"), "user_id", "inner")


def customer_items(order_items: DataFrame, users: DataFrame) -> DataFrame:
    """Valid items with their customer's e-mail."""
    return with_email(valid_items(order_items), users)


# ---------------------------------------------------------------- orders and gaps


def order_totals(items: DataFrame) -> DataFrame:
    """Per (email, order): time of the earliest valid item, item count and value.

    Money stays decimal here (``order_value_dec``, ``price_sum``) so later means
    divide exact sums; ``price_count`` and ``price_max`` let item statistics be
    derived from this table without another pass over items.
    """
    return items.groupBy("email", "order_id").agg(
        F.min("created_at").alias("created_at"),
        F.count(F.lit(1)).alias("n_order_items"),
        F.sum("sale_price").alias("order_value_dec"),
        F.count("sale_price").alias("price_count"),
        F.max("sale_price").alias("price_max"),
    )


def customer_order_totals(order_items: DataFrame, users: DataFrame) -> DataFrame:
    totals = order_totals(customer_items(order_items, users))
    return totals.select(
        "email",
        "order_id",
        "created_at",
        "n_order_items",
        F.col("order_value_dec").cast("double").alias("order_value"),
    )


def with_order_gaps(totals: DataFrame, hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS) -> DataFrame:
    """Add ``days_to_order``: whole days since the customer's previous order (time, then order id)."""
    prev = with_previous(
        materialize(totals),  # read twice: once to find oversized customers
        keys=["email"],
        order_cols=["created_at", "order_id"],
        carry=["created_at"],
        bucket=hour_bucket("created_at"),
        hot_group_rows=hot_group_rows,
    )
    return prev.withColumn("days_to_order", days_truncated("prev_created_at", "created_at")).drop(
        "prev_created_at"
    )


def order_gaps(
    order_items: DataFrame, users: DataFrame, hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS
) -> DataFrame:
    gaps = with_order_gaps(order_totals(customer_items(order_items, users)), hot_group_rows)
    return gaps.select("email", "order_id", "created_at", "days_to_order")


def order_stats(gaps: DataFrame) -> DataFrame:
    """Per e-mail statistics over orders (with gaps), plus the sums the category shares need."""
    agg = gaps.groupBy("email").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.avg("n_order_items").alias("_avg_items"),
        F.max("n_order_items").alias("_max_items"),
        F.sum("n_order_items").alias("total_items"),
        F.sum("order_value_dec").alias("_value_sum"),
        F.count("order_value_dec").alias("_value_count"),
        F.max("order_value_dec").alias("_value_max"),
        F.sum("price_count").alias("_price_count"),
        F.max("price_max").alias("_price_max"),
        F.min("created_at").alias("first_order_timestamp"),
        F.max("created_at").alias("last_order_timestamp"),
        F.avg("days_to_order").alias("_avg_gap"),
        F.stddev_samp("days_to_order").alias("_std_gap"),
    )
    value_sum = F.col("_value_sum").cast("double")
    return agg.select(
        "email",
        F.col("_orders").cast("int").alias("n_orders"),
        round_half_away("_avg_items").alias("avg_order_items"),
        F.col("_max_items").cast("int").alias("max_order_items"),
        F.try_divide(value_sum, F.col("_value_count")).alias("avg_order_value"),
        F.col("_value_max").cast("double").alias("max_order_value"),
        F.try_divide(value_sum, F.col("_price_count")).alias("avg_item_value"),
        F.col("_price_max").cast("double").alias("max_item_value"),
        "first_order_timestamp",
        "last_order_timestamp",
        round_half_away("_avg_gap").alias("avg_days_to_order"),
        F.coalesce(round_half_away("_std_gap"), F.lit(0)).alias("std_days_to_order"),
        # Kept for the category shares: all valid items, and n_orders x mean order value.
        "total_items",
        (F.col("_orders") * F.try_divide(value_sum, F.col("_value_count"))).alias("_spend_base"),
    )


def customer_order_stats(
    order_items: DataFrame, users: DataFrame, hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS
) -> DataFrame:
    gaps = with_order_gaps(order_totals(customer_items(order_items, users)), hot_group_rows)
    return order_stats(gaps).select("email", *ORDER_STATS_COLUMNS)


# ---------------------------------------------------------------- categories


def _favourite_key(spend: Column, category: Column) -> Column:
    """Sort key whose minimum is the favourite: highest spend, NULL spend first, then category A-Z, NULL last."""
    return F.struct(
        spend.isNotNull().alias("k1"),
        (-spend).alias("k2"),
        category.isNull().alias("k3"),
        category.alias("k4"),
    )


def category_totals(items: DataFrame) -> DataFrame:
    """Per (email, category) counts and price sums; a NULL category is its own group."""
    return items.groupBy("email", "product_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("sale_price").alias("spend_dec"),
        F.count("sale_price").alias("priced"),
    )


def category_stats(categories: DataFrame, stats: DataFrame) -> DataFrame:
    """Favourite category by spend and the concentration of items and spend on it.

    ``stats`` supplies ``total_items`` and ``_spend_base`` (n_orders x mean order value).
    The category share baseline is 1 integer-divided by the number of categories.
    """
    spend = F.col("spend_dec").cast("double")
    fav = F.min(
        F.struct(
            _favourite_key(F.col("spend_dec"), F.col("product_category")).alias("key"),
            F.col("product_category").alias("category"),
            F.col("items").alias("items"),
            spend.alias("spend"),
            F.try_divide(spend, F.col("priced")).alias("avg_price"),
        )
    )
    per_email = categories.groupBy("email").agg(
        F.count("product_category").alias("_n_categories"), fav.alias("fav")
    )
    # 1 div n_categories: 1 for a single category, 0 for several, NULL for none.
    q = F.when(F.col("_n_categories") > 0, F.try_divide(F.lit(1), F.col("_n_categories")).cast("long"))
    joined = per_email.join(stats.select("email", "total_items", "_spend_base"), "email", "left")
    return joined.select(
        "email",
        F.col("_n_categories").cast("int").alias("n_categories"),
        F.col("fav.category").alias("fav_category"),
        F.col("fav.items").cast("double").alias("fav_cat_purchases"),
        F.col("fav.avg_price").alias("fav_cat_avg_item_value"),
        (F.try_divide(F.col("fav.items").cast("double"), F.col("total_items").cast("double")) - q).alias(
            "fav_cat_freq_strength"
        ),
        (F.try_divide(F.col("fav.spend"), F.col("_spend_base")) - q).alias("fav_cat_spending_strength"),
    )


def stocked_customer_items(
    order_items: DataFrame, users: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame
) -> DataFrame:
    """Valid items with e-mail and the stock attributes the item mart gives them."""
    return with_stock(customer_items(order_items, users), inventory_items, distribution_centers)


def customer_category_stats(
    order_items: DataFrame,
    users: DataFrame,
    inventory_items: DataFrame,
    distribution_centers: DataFrame,
    hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    items = stocked_customer_items(order_items, users, inventory_items, distribution_centers)
    stats = order_stats(with_order_gaps(order_totals(items), hot_group_rows))
    return category_stats(category_totals(items), stats).select("email", *CATEGORY_STATS_COLUMNS)


# ---------------------------------------------------------------- history


def purchase_history(items: DataFrame) -> DataFrame:
    """Per e-mail, every valid item as a struct, sorted by item time then item id."""
    entry = F.struct(
        F.col("created_at").alias("_t"),
        F.col("id").alias("_id"),
        F.col("order_id").alias("order_id"),
        F.col("product_name").alias("product_name"),
        F.col("product_department").alias("department"),
        F.col("product_category").alias("category"),
        F.col("product_brand").alias("brand"),
        F.col("sale_price").cast("double").alias("sale_price"),
        F.col("created_at").alias("created_at"),
    )
    fields = [f.name for f in HISTORY_ITEM.fields]
    history = F.transform(
        F.array_sort(F.collect_list(entry)),
        lambda e: F.struct(*[e.getField(n).alias(n) for n in fields]),
    )
    return items.groupBy("email").agg(history.alias("order_items"))


# ---------------------------------------------------------------- the mart


def order_rhythm(users: DataFrame, order_items: DataFrame, hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS) -> DataFrame:
    """``id`` and order statistics of every customer: the mart's columns that churn rules and cohorts read.

    Neither stock nor catalogue is needed for them.
    """
    stats = customer_order_stats(order_items, users, hot_group_rows)
    joined = customer_identity(users).select("email", "id").join(stats, "email", "left")
    return joined.withColumn("n_orders", F.coalesce("n_orders", F.lit(0))).drop("email")


def resolve_clock(as_of) -> Column:
    """The reference time for inactivity: a given timestamp, or the wall clock when None."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp_ntz")


def customer_features(
    users: DataFrame,
    order_items: DataFrame,
    inventory_items: DataFrame,
    distribution_centers: DataFrame,
    as_of=None,
    latest_order_clock: bool = False,
    include_history: bool = True,
    hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS,
    keep_email: bool = False,
) -> DataFrame:
    """Build the customer mart, one row per distinct e-mail, keyed by the surviving account id.

    ``keep_email`` adds the e-mail as a leading column, for merging by customer.

    ``inactive_days`` counts whole days from the last order to ``as_of`` (wall
    clock when None).  With ``latest_order_clock`` the clock is the latest order
    time over all customers, attached as a one-row broadcast.
    """
    # The valid, stocked items feed three aggregates (orders, categories, history);
    # storing them once keeps the dedup and join shuffles from running three times.
    items = materialize(
        stocked_customer_items(order_items, users, inventory_items, distribution_centers).select(*MART_ITEM_COLUMNS)
    )
    stats = materialize(order_stats(with_order_gaps(order_totals(items), hot_group_rows)))
    cats = category_stats(category_totals(items), stats)
    mart = (
        customer_identity(users)
        .join(stats, "email", "left")
        .join(cats, "email", "left")
    )
    if include_history:
        mart = mart.join(purchase_history(items), "email", "left")
    else:
        mart = mart.withColumn("order_items", F.lit(None).cast(
            "array<struct<order_id:bigint,product_name:string,department:string,category:string,"
            "brand:string,sale_price:double,created_at:timestamp_ntz>>"))

    if latest_order_clock:
        clock = stats.agg(F.max("last_order_timestamp").alias("_clock"))
        mart = attach_scalars(mart, clock)
        clock_col = F.col("_clock")
    else:
        clock_col = resolve_clock(as_of)

    mart = mart.select(
        *[c for c in mart.columns],
        days_truncated("created_at", "first_order_timestamp").alias("days_to_activation"),
        days_truncated("first_order_timestamp", "last_order_timestamp").alias("active_days"),
        days_truncated("last_order_timestamp", clock_col).alias("inactive_days"),
    )
    return mart.select(
        *(["email"] if keep_email else []),
        *[
            F.coalesce(F.col("n_orders"), F.lit(0)).alias("n_orders") if c == "n_orders" else F.col(c)
            for c in FEATURE_COLUMNS
        ],
    )
