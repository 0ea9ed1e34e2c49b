"""Reports over the customer mart: feature summaries, histograms, correlations and segment tables.

These replace the notebooks' tables and plots with DataFrames.  Every report
aggregates the mart (one row per customer) without collecting it; plot-style
reports return bin counts rather than pictures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import stats
from shopsight.functions.expressions import is_valid_status
from shopsight.functions.sizing import attach_scalars, materialize

# Numeric exploration features of repeat buyers.
EXPLORATION_FEATURES = [
    "n_orders",
    "avg_days_to_order",
    "avg_order_items",
    "max_order_items",
    "avg_item_value",
    "max_item_value",
    "n_categories",
    "fav_cat_purchases",
    "fav_cat_freq_strength",
    "fav_cat_spending_strength",
]
HISTOGRAM_FEATURES = EXPLORATION_FEATURES + ["active_days", "inactive_days", "std_days_to_order"]
RHYTHM_COLUMNS = ["active_days", "inactive_days", "n_orders", "avg_days_to_order", "std_days_to_order"]
RHYTHM_THRESHOLDS = (2, 3, 5)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("id",)) -> list[str]:
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def repeat_buyers(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("n_orders") > 1)


def describe_features(mart: DataFrame, exact: bool = True) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric feature (id excluded)."""
    return stats.describe(mart, numeric_columns(mart), exact=exact)


def feature_correlation(mart: DataFrame, features: Sequence[str] = EXPLORATION_FEATURES) -> DataFrame:
    return stats.correlation_matrix(repeat_buyers(mart), features)


def feature_histograms(mart: DataFrame, bins: int = 50, features: Sequence[str] = HISTOGRAM_FEATURES) -> DataFrame:
    long = stats.to_long(repeat_buyers(mart), features)
    return stats.histogram(long, ["column_name"], bins)


def feature_density_2d(
    mart: DataFrame,
    x: str = "avg_days_to_order",
    y: str = "std_days_to_order",
    bins: int = 20,
    hue: str | None = "lifetime_status",
) -> DataFrame:
    """Counts on a bins x bins grid of two features over repeat buyers with both present, split by ``hue``."""
    rows = repeat_buyers(mart).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rows = rows.select(
        (F.col(hue) if hue else F.lit(None).cast("string")).alias("_hue"),
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
    )
    ranges = rows.agg(
        F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"), F.min("_y").alias("_ymin"), F.max("_y").alias("_ymax")
    )

    def span(lo: str, hi: str):
        const = F.col(lo) == F.col(hi)
        return (F.when(const, F.col(lo) - 0.5).otherwise(F.col(lo)),
                F.when(const, F.col(hi) + 0.5).otherwise(F.col(hi)))

    xlo, xhi = span("_xmin", "_xmax")
    ylo, yhi = span("_ymin", "_ymax")
    ranges = ranges.select(xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    binned = attach_scalars(rows, ranges).select(
        "_hue", "_xlo", "_xhi", "_ylo", "_yhi",
        stats.bin_index(F.col("_x"), F.col("_xlo"), F.col("_xhi"), bins).alias("x_bin"),
        stats.bin_index(F.col("_y"), F.col("_ylo"), F.col("_yhi"), bins).alias("y_bin"),
    )
    counted = binned.groupBy("_hue", "x_bin", "y_bin", "_xlo", "_xhi", "_ylo", "_yhi").agg(
        F.count(F.lit(1)).alias("count")
    )
    xw = (F.col("_xhi") - F.col("_xlo")) / F.lit(bins)
    yw = (F.col("_yhi") - F.col("_ylo")) / F.lit(bins)

    def upper(b: str, lo, hi, w):
        return F.when(F.col(b) == bins, F.col(hi)).otherwise(F.col(lo) + F.col(b).cast("double") * w)

    return counted.select(
        F.col("_hue").alias(hue or "lifetime_status"),
        "x_bin",
        "y_bin",
        (F.col("_xlo") + (F.col("x_bin") - 1).cast("double") * xw).alias("x_lower"),
        upper("x_bin", "_xlo", "_xhi", xw).alias("x_upper"),
        (F.col("_ylo") + (F.col("y_bin") - 1).cast("double") * yw).alias("y_lower"),
        upper("y_bin", "_ylo", "_yhi", yw).alias("y_upper"),
        "count",
    )


def category_count_cumulative(mart: DataFrame) -> DataFrame:
    """Running counts and shares of repeat buyers by favourite-category purchases and by category count."""
    long = stats.to_long(repeat_buyers(mart), ["fav_cat_purchases", "n_categories"])
    counts = long.groupBy(F.col("column_name").alias("measure"), "value").agg(F.count(F.lit(1)).alias("customers"))
    # One row per distinct value of a measure: a short table, ordered within each measure.
    running = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("measure")
    return counts.select(
        "measure",
        "value",
        "customers",
        F.sum("customers").over(running).alias("cumulative_count"),
        (F.sum("customers").over(running) / F.sum("customers").over(total)).alias("cumulative_share"),
    )


def buyer_rhythm_by_threshold(
    mart: DataFrame, thresholds: Sequence[int] = RHYTHM_THRESHOLDS, columns: Sequence[str] = RHYTHM_COLUMNS
) -> DataFrame:
    """Describe rhythm columns for buyers with at least 2, 3 and 5 orders."""
    spark = mart.sparkSession
    levels = spark.createDataFrame([(t,) for t in thresholds], "min_orders int")
    long = stats.to_long(mart, list(columns), keep=["n_orders"]).withColumnRenamed("n_orders", "_orders")
    # Each customer row is repeated once per threshold it meets (at most len(thresholds) times).
    # ``levels`` has one row per threshold, so broadcasting it is bounded by the parameter.
    tagged = long.join(F.broadcast(levels), F.col("_orders") >= F.col("min_orders"), "inner").drop("_orders")
    tagged = materialize(tagged)
    groups = levels.select("min_orders", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return stats.describe_long(tagged, ["min_orders", "column_name"], all_groups=groups)


def favourite_mismatch(categories: DataFrame) -> DataFrame:
    """E-mails whose most-bought category differs from their most-spent one (NULL-safe).

    ``categories`` is the per (email, product_category) table with ``items`` and ``spend_dec``.
    """
    spend = F.col("spend_dec")
    cat = F.col("product_category")
    most_spent = F.min(F.struct(spend.isNotNull().alias("a"), (-spend).alias("b"), cat.isNull().alias("c"),
                                cat.alias("d")))
    most_bought = F.min(F.struct((-F.col("items")).alias("a"), spend.isNotNull().alias("b"), (-spend).alias("c"),
                                 cat.isNull().alias("d"), cat.alias("e")))
    per_email = categories.groupBy("email").agg(most_bought.alias("mb"), most_spent.alias("ms"))
    out = per_email.select("email", F.col("mb.e").alias("most_bought"), F.col("ms.d").alias("most_spent"))
    return out.where(~F.col("most_bought").eqNullSafe(F.col("most_spent")))


# ---------------------------------------------------------------- segments

SEGMENT_DIMENSIONS = ["loyalty_segment", "order_value_segment", "lifetime_status"]
CLUSTER_PROFILE_COLUMNS = ["n_orders", "avg_days_to_order", "std_days_to_order"]


def segment_sizes(customers: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Customers per value of each segment column (NULL is its own segment), in one grouped count."""
    pairs = customers.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                            for d in dimensions])).alias("p")
    ).select("p.*")
    return pairs.groupBy("dimension", "segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_spend(segmented: DataFrame) -> DataFrame:
    """Describe total spend (n_orders x avg_order_value) of repeat buyers per segment pair."""
    keys = ["loyalty_segment", "order_value_segment"]
    buyers = repeat_buyers(segmented).select(
        *keys, (F.col("n_orders") * F.col("avg_order_value")).alias("value")
    )
    groups = buyers.select(*keys).distinct()
    long = materialize(buyers.where(F.col("value").isNotNull()))
    return stats.describe_long(long, keys, all_groups=groups)


def established_segment_spend(spend: DataFrame) -> DataFrame:
    """Segment pairs whose loyalty segment does not start with 'New' (NULL segments dropped)."""
    return spend.where(~F.col("loyalty_segment").startswith("New"))


def top_segment_pairs(spend: DataFrame, k: int = 10) -> DataFrame:
    """The k largest segment pairs by buyer count, then mean spend (the table has one row per pair)."""
    order = [
        F.col("count").desc(),
        F.col("mean").desc_nulls_last(),
        F.col("loyalty_segment").asc_nulls_last(),
        F.col("order_value_segment").asc_nulls_last(),
    ]
    top = spend.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "loyalty_segment",
        "order_value_segment",
        "count",
        "mean",
    )


def churn_by_segment(customers: DataFrame) -> DataFrame:
    """Customers per (loyalty segment, lifetime status) and their share of the loyalty segment."""
    pairs = customers.groupBy("loyalty_segment", "lifetime_status").agg(F.count(F.lit(1)).alias("customers"))
    # One row per pair: a handful of segments times three statuses.
    per_segment = Window.partitionBy("loyalty_segment")
    return pairs.select(
        "loyalty_segment",
        "lifetime_status",
        "customers",
        (F.col("customers") / F.sum("customers").over(per_segment)).alias("churn_share"),
    )


def cluster_profile(points: DataFrame, columns: Sequence[str] = CLUSTER_PROFILE_COLUMNS) -> DataFrame:
    """Describe order count, average gap and gap spread within each cluster of ``points``."""
    long = materialize(stats.to_long(points, list(columns), keep=["cluster"]))
    groups = points.select("cluster").distinct().select(
        "cluster", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    )
    return stats.describe_long(long, ["cluster", "column_name"], all_groups=groups)


def cluster_histograms(points: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Per (cluster, feature) histogram over the cluster's own range, with cluster and overall statistics."""
    long = materialize(stats.to_long(points, list(columns), keep=["cluster"]))
    hist = stats.histogram(long, ["cluster", "column_name"], bins)
    per_cluster = long.groupBy("cluster", "column_name").agg(F.avg("value").alias("cluster_mean"))
    overall = long.groupBy("column_name").agg(
        F.avg("value").alias("overall_mean"), F.min("value").alias("overall_min"), F.max("value").alias("overall_max")
    )
    return (
        hist.join(per_cluster, ["cluster", "column_name"], "left")
        # One row per feature column.
        .join(F.broadcast(overall), ["column_name"], "left")
        .select("cluster", "column_name", "bin", "lower", "upper", "count", "cluster_mean", "overall_mean",
                "overall_min", "overall_max")
    )


def monthly_sales_margin(stocked: DataFrame) -> DataFrame:
    """Sales, margin, cancellations and returns per month, distribution centre and category.

    ``stocked`` holds distinct items with their stock columns.  Items without a
    status count in none of the figures, but their row appears.  Money is summed
    as decimals, so the result does not depend on the order of rows.
    """
    status, price = F.col("status"), F.col("sale_price").cast("decimal(10,2)")
    sold = is_valid_status(status)
    margin = price - F.col("cost").cast("decimal(10,2)")
    return stocked.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "distribution_center", "product_category").agg(
        F.count_if(sold).alias("sold_items"),
        F.count_if(status == "Cancelled").alias("cancelled_items"),
        F.count_if(status == "Returned").alias("returned_items"),
        F.sum(F.when(sold, price)).cast("double").alias("revenue"),
        F.sum(F.when(sold, margin)).cast("double").alias("margin"))
