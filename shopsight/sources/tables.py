"""Schemas of the shop's source tables and of the two marts, and their readers.

Every table is read with an explicit schema so that a file with drifting types
fails at the scan instead of silently changing the meaning of a column.
A source table lives at ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


DISTRIBUTION_CENTERS = _schema(
    ("id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("latitude", T.DoubleType(), False),
    ("longitude", T.DoubleType(), False),
)

PRODUCTS = _schema(
    ("id", T.LongType(), False),
    ("cost", MONEY, False),
    ("category", T.StringType(), True),
    ("name", T.StringType(), True),
    ("brand", T.StringType(), True),
    ("retail_price", MONEY, True),
    ("department", T.StringType(), True),
    ("sku", T.StringType(), True),
    ("distribution_center_id", T.LongType(), False),
)

INVENTORY_ITEMS = _schema(
    ("id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("created_at", TS, False),
    ("sold_at", TS, True),
    ("cost", MONEY, False),
    ("product_category", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("product_brand", T.StringType(), True),
    ("product_retail_price", MONEY, True),
    ("product_department", T.StringType(), True),
    ("product_sku", T.StringType(), True),
    ("product_distribution_center_id", T.LongType(), False),
)

USERS = _schema(
    ("id", T.LongType(), False),
    ("first_name", T.StringType(), True),
    ("last_name", T.StringType(), True),
    ("email", T.StringType(), False),
    ("age", T.IntegerType(), True),
    ("gender", T.StringType(), True),
    ("state", T.StringType(), True),
    ("street_address", T.StringType(), True),
    ("postal_code", T.StringType(), True),
    ("city", T.StringType(), True),
    ("country", T.StringType(), True),
    ("latitude", T.DoubleType(), True),
    ("longitude", T.DoubleType(), True),
    ("traffic_source", T.StringType(), True),
    ("created_at", TS, False),
)

ORDERS = _schema(
    ("order_id", T.LongType(), False),
    ("user_id", T.LongType(), False),
    ("status", T.StringType(), True),
    ("gender", T.StringType(), True),
    ("created_at", TS, False),
    ("returned_at", TS, True),
    ("shipped_at", TS, True),
    ("delivered_at", TS, True),
    ("num_of_item", T.IntegerType(), False),
)

ORDER_ITEMS = _schema(
    ("id", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("user_id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("inventory_item_id", T.LongType(), True),
    ("status", T.StringType(), True),
    ("created_at", TS, False),
    ("shipped_at", TS, True),
    ("delivered_at", TS, True),
    ("returned_at", TS, True),
    ("sale_price", MONEY, True),
)

EVENTS = _schema(
    ("id", T.LongType(), False),
    ("user_id", T.DecimalType(20, 1), True),
    ("sequence_number", T.IntegerType(), False),
    ("session_id", T.StringType(), True),
    ("created_at", TS, False),
    ("ip_address", T.StringType(), True),
    ("city", T.StringType(), True),
    ("state", T.StringType(), True),
    ("postal_code", T.StringType(), True),
    ("browser", T.StringType(), True),
    ("traffic_source", T.StringType(), True),
    ("uri", T.StringType(), True),
    ("event_type", T.StringType(), True),
)

CSV_LINES = _schema(
    ("line_id", T.LongType(), False),
    ("file_name", T.StringType(), False),
    ("line_number", T.IntegerType(), False),
    ("line", T.StringType(), False),
)

# Bad lines of delivered files, and the outcome of each file: ``refused`` marks one without bad
# lines that brought an id its table already held.
QUARANTINED_LINES = _schema(
    ("file_name", T.StringType(), True),
    ("line_number", T.IntegerType(), True),
    ("line", T.StringType(), True),
    ("reason", T.StringType(), True),
)
DELIVERED_FILES = _schema(
    ("file_name", T.StringType(), True),
    ("contents", T.DecimalType(38, 0), True),
    ("kind", T.StringType(), True),
    ("data_lines", T.LongType(), True),
    ("bad_lines", T.LongType(), True),
    ("refused", T.BooleanType(), True),
    ("loaded", T.BooleanType(), True),
)

# The seven source tables of the shop database, in load order, and the raw CSV lines.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_distribution_centers": DISTRIBUTION_CENTERS,
    "shop_products": PRODUCTS,
    "shop_inventory_items": INVENTORY_ITEMS,
    "shop_users": USERS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "shop_events": EVENTS,
}
ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, "shop_csv_lines": CSV_LINES}

# One purchased item inside the customer's nested purchase history.
HISTORY_ITEM = _schema(
    ("order_id", T.LongType(), True),
    ("product_name", T.StringType(), True),
    ("department", T.StringType(), True),
    ("category", T.StringType(), True),
    ("brand", T.StringType(), True),
    ("sale_price", T.DoubleType(), True),
    ("created_at", TS, True),
)
HISTORY = T.ArrayType(HISTORY_ITEM, True)

ORDER_ITEMS_ENRICHED = _schema(
    ("id", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("user_id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("inventory_item_id", T.LongType(), True),
    ("status", T.StringType(), True),
    ("created_at", TS, True),
    ("shipped_at", TS, True),
    ("delivered_at", TS, True),
    ("returned_at", TS, True),
    ("sale_price", T.DoubleType(), True),
    ("cost", T.DoubleType(), True),
    ("product_category", T.StringType(), True),
    ("product_department", T.StringType(), True),
    ("product_brand", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("distribution_center", T.StringType(), True),
    ("user_age", T.IntegerType(), True),
    ("user_gender", T.StringType(), True),
    ("user_country", T.StringType(), True),
    ("user_city", T.StringType(), True),
    ("user_traffic_source", T.StringType(), True),
)

CUSTOMER_FEATURES = _schema(
    ("id", T.LongType(), False),
    ("age", T.IntegerType(), True),
    ("gender", T.StringType(), True),
    ("country", T.StringType(), True),
    ("city", T.StringType(), True),
    ("traffic_source", T.StringType(), True),
    ("created_at", TS, True),
    ("first_order_timestamp", TS, True),
    ("last_order_timestamp", TS, True),
    ("days_to_activation", T.IntegerType(), True),
    ("active_days", T.IntegerType(), True),
    ("inactive_days", T.IntegerType(), True),
    ("avg_days_to_order", T.IntegerType(), True),
    ("std_days_to_order", T.IntegerType(), True),
    ("n_orders", T.IntegerType(), True),
    ("avg_order_items", T.IntegerType(), True),
    ("max_order_items", T.IntegerType(), True),
    ("avg_item_value", T.DoubleType(), True),
    ("max_item_value", T.DoubleType(), True),
    ("avg_order_value", T.DoubleType(), True),
    ("max_order_value", T.DoubleType(), True),
    ("n_categories", T.IntegerType(), True),
    ("fav_category", T.StringType(), True),
    ("fav_cat_purchases", T.DoubleType(), True),
    ("fav_cat_avg_item_value", T.DoubleType(), True),
    ("fav_cat_freq_strength", T.DoubleType(), True),
    ("fav_cat_spending_strength", T.DoubleType(), True),
    ("order_items", HISTORY, True),
)

USERS_ENRICHED = T.StructType(
    CUSTOMER_FEATURES.fields
    + [
        T.StructField("loyalty_segment", T.StringType(), True),
        T.StructField("order_value_segment", T.StringType(), True),
        T.StructField("category_choice_segment", T.StringType(), True),
        T.StructField("lifetime_status", T.StringType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass
class ShopTables:
    """Lazy access to the shop tables under one folder.

    Each attribute is read on first use and kept, so a job that touches a table
    twice builds both branches on the same scan (Spark reuses the exchange).
    """

    spark: SparkSession
    tables_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def distribution_centers(self) -> DataFrame:
        return self.get("shop_distribution_centers")

    @property
    def products(self) -> DataFrame:
        return self.get("shop_products")

    @property
    def inventory_items(self) -> DataFrame:
        return self.get("shop_inventory_items")

    @property
    def users(self) -> DataFrame:
        return self.get("shop_users")

    @property
    def orders(self) -> DataFrame:
        return self.get("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.get("shop_order_items")

    @property
    def events(self) -> DataFrame:
        return self.get("shop_events")

    @property
    def csv_lines(self) -> DataFrame:
        return self.get("shop_csv_lines")

    def register_views(self, names: list[str] | None = None) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names or list(ALL_SCHEMAS):
            self.get(name).createOrReplaceTempView(name)
