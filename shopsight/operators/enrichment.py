"""The sold-item mart: each order item with its stock unit, centre and account attributes.

Join plan: the distribution-centre table is fixed and tiny, so it is broadcast
after a size check; stock units and accounts grow with the data and are joined
by shuffle.  A load-test account or a NULL stock reference can make one join
key very hot; adaptive execution splits such skewed partitions of the item side
(``spark.sql.adaptive.skewJoin.enabled``, see ``shopsight.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.expressions import (
    filled_brand,
    filled_product_name,
    normalize_country,
)
from shopsight.functions.sizing import broadcast_if_small

# Stock attributes attached to an item, in mart order.
STOCK_COLUMNS = [
    "cost",
    "product_category",
    "product_department",
    "product_brand",
    "product_name",
    "distribution_center",
]
USER_COLUMNS = ["user_age", "user_gender", "user_country", "user_city", "user_traffic_source"]
ITEM_COLUMNS = [
    "id",
    "order_id",
    "user_id",
    "product_id",
    "inventory_item_id",
    "status",
    "created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "sale_price",
]
MART_COLUMNS = ITEM_COLUMNS + STOCK_COLUMNS + USER_COLUMNS


def fill_product_attributes(inventory_items: DataFrame) -> DataFrame:
    """Stock units with brand and name filled, and flags telling whether a fill happened."""
    brand = filled_brand("product_brand")
    return inventory_items.select(
        "id",
        brand.alias("product_brand"),
        filled_product_name("product_name", brand, "product_department", "product_category").alias(
            "product_name"
        ),
        F.col("product_brand").isNull().alias("brand_filled"),
        F.col("product_name").isNull().alias("name_filled"),
    )


def stock_lookup(inventory_items: DataFrame, distribution_centers: DataFrame) -> DataFrame:
    """One row per stock unit that names a known centre, keyed by ``inventory_item_id``."""
    brand = filled_brand("product_brand")
    units = inventory_items.select(
        F.col("id").alias("inventory_item_id"),
        F.col("cost").cast("double").alias("cost"),
        "product_category",
        "product_department",
        brand.alias("product_brand"),
        filled_product_name("product_name", brand, "product_department", "product_category").alias(
            "product_name"
        ),
        F.col("product_distribution_center_id").alias("_dc_id"),
    )
    centres = broadcast_if_small(
        distribution_centers.select(F.col("id").alias("_dc_id"), F.col("name").alias("distribution_center"))
    )
    return units.join(centres, "_dc_id", "inner").drop("_dc_id")


def account_lookup(users: DataFrame) -> DataFrame:
    """Account attributes carried onto each item, keyed by ``user_id``."""
    return users.select(
        F.col("id").alias("user_id"),
        F.col("age").alias("user_age"),
        F.col("gender").alias("user_gender"),
        normalize_country("country").alias("user_country"),
        F.col("city").alias("user_city"),
        F.col("traffic_source").alias("user_traffic_source"),
    )


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Drop redelivered item rows.  Rows sharing an id are full copies, so the id decides."""
    return order_items.dropDuplicates(["id"])


def with_stock(items: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame) -> DataFrame:
    """Attach stock columns by ``inventory_item_id``; unmatched items keep NULLs (left join)."""
    return items.join(stock_lookup(inventory_items, distribution_centers), "inventory_item_id", "left")


def enrich_order_items(
    order_items: DataFrame,
    inventory_items: DataFrame,
    distribution_centers: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Build the item mart: one row per distinct sold item with stock and account attributes."""
    items = distinct_items(order_items).select(
        *[F.col(c).cast("double").alias(c) if c == "sale_price" else F.col(c) for c in ITEM_COLUMNS]
    )
    enriched = with_stock(items, inventory_items, distribution_centers).join(
        account_lookup(users), "user_id", "left"
    )
    return enriched.select(*MART_COLUMNS)
