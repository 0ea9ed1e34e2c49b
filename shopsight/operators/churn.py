"""Churn flags: each customer against their own ordering rhythm and a one-year limit.

A customer with no valid order is 'Inactive'.  Otherwise the customer is
'Churned' when the days since their last order are strictly above 365, or
strictly above their personal limit ``avg_days_to_order + 2 * std_days_to_order``
(the stored, rounded integers) when that limit exists; else 'Active'.  With a
single order the average gap is NULL, so only the 365-day rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.sizing import attach_scalars
from shopsight.functions.expressions import days_floored

GLOBAL_CHURN_LIMIT_DAYS = 365
ACTIVE, CHURNED, INACTIVE = "Active", "Churned", "Inactive"


def personal_limit(avg: str | Column = "avg_days_to_order", std: str | Column = "std_days_to_order") -> Column:
    avg = F.col(avg) if isinstance(avg, str) else avg
    std = F.col(std) if isinstance(std, str) else std
    return avg + F.lit(2) * std


def lifetime_status(
    n_orders: Column, inactive_days: Column, limit: Column, global_limit: int = GLOBAL_CHURN_LIMIT_DAYS
) -> Column:
    """Three-valued-logic-safe status: NULL comparisons count as 'not above'."""
    above = F.coalesce(inactive_days > F.lit(global_limit), F.lit(False)) | F.coalesce(
        inactive_days > limit, F.lit(False)
    )
    return (
        F.when(F.coalesce(n_orders, F.lit(0)) == 0, F.lit(INACTIVE))
        .when(above, F.lit(CHURNED))
        .otherwise(F.lit(ACTIVE))
    )


def latest_order_clock(customers: DataFrame) -> DataFrame:
    """One row holding the latest order time over all customers (the 'pseudo' clock)."""
    return customers.agg(F.max("last_order_timestamp").alias("_clock"))


def flag_churn(
    customers: DataFrame,
    as_of=None,
    global_limit: int = GLOBAL_CHURN_LIMIT_DAYS,
) -> DataFrame:
    """Recompute ``inactive_days`` against the clock and set ``lifetime_status``.

    ``as_of``: None for the latest order time in ``customers``, ``'now'`` for the
    wall clock, or a timestamp.  Days are floored (-36 hours is -2).
    """
    if as_of is None:
        frame = attach_scalars(customers, latest_order_clock(customers))
        clock = F.col("_clock")
    else:
        frame = customers
        clock = F.localtimestamp() if as_of == "now" else F.lit(as_of).cast("timestamp_ntz")
    inactive = days_floored("last_order_timestamp", clock)
    cols = [c for c in customers.columns if c not in ("inactive_days", "lifetime_status")]
    out = frame.select(*cols, inactive.alias("inactive_days"))
    out = out.withColumn(
        "lifetime_status",
        lifetime_status(F.col("n_orders"), F.col("inactive_days"), personal_limit(), global_limit),
    )
    ordered = [c for c in customers.columns if c != "lifetime_status"] + ["lifetime_status"]
    if "inactive_days" not in customers.columns:
        ordered.insert(len(ordered) - 1, "inactive_days")
    return out.select(*ordered)


def status_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("lifetime_status").agg(F.count(F.lit(1)).alias("customers"))


def personal_limit_frequencies(customers: DataFrame) -> DataFrame:
    """How many repeat buyers share each personal churn limit."""
    limit = personal_limit().alias("churn_limit")
    return (
        customers.where(F.col("n_orders") > 1)
        .select(limit)
        .where(F.col("churn_limit").isNotNull())
        .groupBy("churn_limit")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def population_churn_limit(customers: DataFrame, min_orders: int = 5) -> DataFrame:
    """Mean plus two sample standard deviations of the average gap among frequent buyers."""
    frequent = customers.where(F.col("n_orders") >= min_orders)
    agg = frequent.agg(
        F.count("avg_days_to_order").alias("customers"),
        F.avg("avg_days_to_order").alias("mean_gap"),
        F.stddev_samp("avg_days_to_order").alias("std_gap"),
    )
    return agg.select(
        "customers",
        "mean_gap",
        "std_gap",
        (F.col("mean_gap") + F.lit(2) * F.col("std_gap")).alias("population_limit"),
    )


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Never-ordered, one-off and repeat cohorts, and the share of repeat buyers with 3+ and 5+ orders."""
    n = F.col("n_orders")
    agg = customers.agg(
        F.count_if(n == 0).alias("never_ordered"),
        F.count_if(n == 1).alias("one_off"),
        F.count_if(n > 1).alias("repeat"),
        F.count_if(n >= 3).alias("_three"),
        F.count_if(n >= 5).alias("_five"),
    )
    def pct(c: str) -> Column:
        return F.round(F.try_divide(F.col(c) * F.lit(100.0), F.col("repeat")), 2)

    return agg.select(
        "never_ordered", "one_off", "repeat", pct("_three").alias("pct_3_plus"), pct("_five").alias("pct_5_plus")
    )
