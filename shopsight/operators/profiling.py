"""Profiling of the source tables: sizes, NULLs, per-column aggregates, enum frequencies and audits.

Each report is one aggregate per table (one scan), reshaped to long form with
``unpivot``/``explode`` on the one-row result, so the width of a table never
multiplies its rows.  Frequency tables unpivot the inspected columns to
(column, value) pairs first and count them in a single grouped aggregate with
map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.sizing import attach_scalars


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long(one_row: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows: ``entries`` are structs built from its columns."""
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# ---------------------------------------------------------------- sizes and NULLs


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
         for n, df in tables.items()]
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column, one aggregate (one scan) per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        entries = [
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_values"))
            for c in df.columns
        ]
        parts.append(_long(agg, entries))
    return union_all(parts)


def table_schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column with its position, Spark type, the table's rows and the column's non-NULL count."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(c) for c in df.columns])
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").alias("row_count"),
                F.col(f.name).alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(_long(agg, entries))
    return union_all(parts)


# ---------------------------------------------------------------- aggregate specs

def aggregate_expr(column: str, agg: str, dtype: T.DataType) -> Column:
    """One aggregate of a spec: count, count_distinct, min, max, avg or stddev (sample).

    Any other name is called as the Spark SQL aggregate function of that name.
    Money is averaged as an exact sum over a count.
    """
    c = F.col(column)
    agg = agg.lower()
    if agg == "count":
        return F.count(F.lit(1))
    if agg == "count_distinct":
        return F.count_distinct(c)
    if agg == "min":
        return F.min(c)
    if agg == "max":
        return F.max(c)
    if agg == "avg":
        if isinstance(dtype, T.DecimalType):
            return F.try_divide(F.sum(c).cast("double"), F.count(c))
        return F.avg(c.cast("double"))
    if agg == "stddev":
        return F.stddev_samp(c.cast("double"))
    return F.call_function(agg, c)


def metric_name(column: str, agg: str) -> str:
    return "count" if agg.lower() == "count" else f"{column}_{agg.lower()}"


def column_summary(df: DataFrame, table_name: str, spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows (table_name, metric, number, time_value) for a column-to-aggregates spec, in one scan.

    ``spec`` maps a column to aggregate names; the key ``'*'`` with ``['count']``
    gives the row count, reported under the metric ``count``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs, entries = [], []
    for column, aggs in spec.items():
        for agg in aggs:
            metric = metric_name(column, agg)
            dtype = types.get(column, T.LongType())
            exprs.append(aggregate_expr(column, agg, dtype).alias(metric))
            is_time = agg.lower() in ("min", "max") and isinstance(dtype, (T.TimestampNTZType, T.TimestampType))
            number = F.lit(None).cast("double") if is_time else F.col(metric).cast("double")
            time_value = F.col(metric).cast("timestamp_ntz") if is_time else F.lit(None).cast("timestamp_ntz")
            entries.append(
                F.struct(F.lit(table_name).alias("table_name"), F.lit(metric).alias("metric"),
                         number.alias("number"), time_value.alias("time_value"))
            )
    return _long(df.agg(*exprs), entries)


def group_aggregate(
    df: DataFrame,
    group_by: str | Sequence[str],
    spec: Mapping[str, Sequence[str]],
    where: str | Column | None = None,
    having: str | Column | None = None,
    order_by: Sequence[str | Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """The grouped form of a column-to-aggregates spec, with WHERE, HAVING, ORDER BY and LIMIT.

    Output columns are the grouping columns followed by ``{column}_{agg}``
    (``count`` for the row count).  ``having`` may refer to those names.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    types = {f.name: f.dataType for f in df.schema.fields}
    if where is not None:
        df = df.where(where)
    exprs = [
        aggregate_expr(c, a, types.get(c, T.LongType())).alias(metric_name(c, a))
        for c, aggs in spec.items()
        for a in aggs
    ]
    out = df.groupBy(*keys).agg(*exprs)
    if having is not None:
        out = out.where(having)
    if order_by:
        out = out.orderBy(*order_by)
    if limit:
        out = out.limit(limit)
    return out


# ---------------------------------------------------------------- value frequencies


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Frequency of each value (as text) of each column; NULL is its own value."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("p")
    ).select("p.*")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.lit(table_name).alias("table_name"), "column_name", "value", "count")


def duplicate_keys(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Values of ``key`` held by at least ``min_count`` rows, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= min_count)


def duplicate_email_accounts(users: DataFrame) -> DataFrame:
    """Every account whose e-mail is held by two or more accounts, with that number."""
    dups = duplicate_keys(users, "email")
    return users.join(dups, "email", "inner").select("id", "email", "created_at", "accounts")


def missing_product_attributes(inventory_items: DataFrame) -> DataFrame:
    missing = F.col("product_name").isNull() | F.col("product_brand").isNull()
    return inventory_items.where(missing).select(
        "id",
        "product_id",
        F.col("product_name").isNull().alias("name_missing"),
        F.col("product_brand").isNull().alias("brand_missing"),
    )


def _sketch_input(df: DataFrame, column: str) -> Column:
    """Integers and strings are sketched as they are; other types by their exact text form."""
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    return c if dtype in ("int", "bigint", "string", "binary") else c.cast("string")


def approx_distinct(df: DataFrame, table_name: str, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates for many columns in one scan, without expanding the rows.

    Uses Spark's DataSketches HLL aggregate: ``lg_config_k`` = 14 keeps 2^14
    buckets per column (relative standard error about 0.8%), and partial
    sketches are merged across tasks, so memory does not grow with the data.
    """
    def estimate(c: str) -> Column:
        sketched = F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_config_k))
        if dict(df.dtypes)[c] != "string":
            return sketched
        return sketched + F.coalesce(F.max((F.col(c) == "").cast("int")), F.lit(0))  # the sketch skips empty strings

    agg = df.agg(*[estimate(c).alias(c) for c in columns])
    entries = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("distinct_estimate"))
        for c in columns
    ]
    return _long(agg, entries)


# ---------------------------------------------------------------- statuses and orders


def status_metrics(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and share of rows per status value; NULL is its own status."""
    counts = df.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return attach_scalars(counts, total).select(
        F.lit(table_name).alias("table_name"),
        "status",
        "count",
        (F.col("count") / F.col("_total")).alias("share"),
    )


def max_categories_per_order(items: DataFrame) -> DataFrame:
    """The largest number of distinct non-NULL categories in one order, and how many orders reach it."""
    per_order = items.groupBy("order_id").agg(F.count_distinct("product_category").alias("n"))
    histogram = per_order.groupBy("n").agg(F.count(F.lit(1)).alias("orders"))
    return histogram.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_categories"),
        F.coalesce(F.max_by("orders", "n"), F.lit(0)).cast("long").alias("orders_at_max"),
    )


# ---------------------------------------------------------------- clickstream


def events_profile(events: DataFrame) -> DataFrame:
    """Per event type: volume, guest share, distinct users and sessions, time range, busiest user."""
    overall = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id").isNull()).alias("guest_events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("event_type", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("event_type")
        .agg(F.max("n").alias("max_events_per_user"))
        .withColumnRenamed("event_type", "_et")
    )
    joined = overall.join(per_user, overall["event_type"].eqNullSafe(per_user["_et"]), "left")
    return joined.select(
        "event_type",
        "events",
        "guest_events",
        "users",
        "sessions",
        "first_at",
        "last_at",
        "max_events_per_user",
    )


# Funnel stages of a web session, in order.
FUNNEL_STAGES = ["home", "department", "product", "cart", "purchase"]


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions per traffic source reaching each funnel stage, and the share that purchase.

    A session belongs to the traffic source of its first event (lowest sequence
    number, then time, then id).  Both steps are partial aggregates: first per
    session, then per traffic source, so a busy account or a long session never
    gathers in one task.
    """
    first = F.min(F.struct("sequence_number", "created_at", "id", "traffic_source")).getField("traffic_source")
    reached = [F.max(F.when(F.col("event_type") == F.lit(s), 1).otherwise(0)).alias(s) for s in FUNNEL_STAGES]
    sessions = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        first.alias("traffic_source"), *reached
    )
    per_source = sessions.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(s).alias(f"{s}_sessions") for s in FUNNEL_STAGES]
    )
    return per_source.select(
        "traffic_source",
        "sessions",
        *[F.col(f"{s}_sessions").cast("long").alias(f"{s}_sessions") for s in FUNNEL_STAGES],
        (F.col("purchase_sessions") / F.col("sessions")).alias("purchase_rate"),
    )
