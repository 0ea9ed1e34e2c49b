"""Previous-row lookup within groups that stays balanced when one group is huge.

A plain ``lag().over(Window.partitionBy(key).orderBy(t))`` sends every row of a
key to one task.  A placeholder e-mail or a load-test account can hold a large
share of all orders, and that task then sorts all of them alone.

``with_previous`` splits only the oversized groups.  It counts rows per group
(a partial aggregate, so the counting shuffle carries one row per group and
map task); when no group exceeds ``hot_group_rows`` it uses the plain window.
Otherwise, for groups above ``hot_group_rows`` it adds a time bucket to the
window's partition key.  The first row of each bucket then takes its
predecessor from the last row of the previous non-empty bucket.  That lookup
table has one row per (hot group, bucket), so its size is bounded by the
number of hot groups times the number of buckets in the time range.  Ordinary
groups keep a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.sizing import broadcast_if_small

DEFAULT_HOT_GROUP_ROWS = 200_000
_COLD = -(1 << 62)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_bucket(ts: str | Column) -> Column:
    """Whole hours since 1970 of a timestamp without time zone, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (col - F.expr(_EPOCH_NTZ)).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(3600)).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    hot_group_rows: int = DEFAULT_HOT_GROUP_ROWS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the previous row of the group.

    Rows are ordered by ``order_cols`` within each group of ``keys``; the order
    must be total within a group.  ``bucket`` is an integer expression that must
    be non-decreasing along that order, for example ``hour_bucket('created_at')``
    when ``created_at`` leads ``order_cols``.  The first row of a group gets NULLs.
    """
    keys, order_cols, carry = list(keys), list(order_cols), list(carry)
    sizes = df.groupBy(*keys).count()
    hot = sizes.where(F.col("count") > F.lit(hot_group_rows)).select(*keys, F.lit(True).alias("_hot"))
    if hot.limit(1).count() == 0:
        # No oversized group: one window partition per group is balanced enough.
        plain = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select(*df.columns, *[F.lag(c).over(plain).alias(f"{prefix}{c}") for c in carry])
    # At most (rows / hot_group_rows) groups can be hot; broadcast them only when that is few.
    marked = (
        df.join(broadcast_if_small(hot), keys, "left")
        .withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
        # Ordinary groups share one constant bucket, so their join key is never NULL
        # and they stay spread by key instead of landing in the NULL-key partition.
        .withColumn("_bucket", F.when(F.col("_hot"), bucket.cast("long")).otherwise(F.lit(_COLD)))
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    within = marked.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    for c in carry:
        within = within.withColumn(f"_lag_{c}", F.lag(c).over(w))

    ordered_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                              *[F.col(c).alias(c) for c in carry])
    last_per_bucket = (
        within.where(F.col("_hot"))
        .groupBy(*keys, "_bucket")
        .agg(F.max(ordered_struct).alias("_last"))
    )
    w2 = Window.partitionBy(*keys).orderBy("_bucket")
    prev_bucket = last_per_bucket.select(
        *keys, "_bucket", F.lag("_last").over(w2).alias("_prev_last")
    )
    joined = within.join(prev_bucket, [*keys, "_bucket"], "left")
    out_cols = [c for c in df.columns]
    prev_cols = [
        F.when(F.col("_first"), F.col("_prev_last").getField(c))
        .otherwise(F.col(f"_lag_{c}"))
        .alias(f"{prefix}{c}")
        for c in carry
    ]
    return joined.select(*out_cols, *prev_cols)
