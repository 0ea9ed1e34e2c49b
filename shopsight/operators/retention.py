"""When customers come back: cohort retention, time to the second order and a replay of the churn rule.

All reports start from one row per order (``email``, ``order_id``, ``created_at``,
``order_value_dec``) and shrink it to one row per customer and calendar month
before any window runs.  A window then holds one row per month of a customer,
however many orders that customer placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.expressions import days_floored, days_truncated, round_half_away
from shopsight.functions.sizing import attach_scalars, materialize
from shopsight.operators import churn, customers


def month_of(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp without time zone."""
    return F.trunc((F.col(ts) if isinstance(ts, str) else ts).cast("date"), "month")


def cohort_retention(totals: DataFrame) -> DataFrame:
    """Per first-order month and months since: customers who ordered, their orders and spend."""
    monthly = totals.groupBy("email", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value_dec").alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("email")).alias("cohort_month")
    active = monthly.select("month", "orders", "spend", cohort)
    since = F.months_between("month", "cohort_month").cast("int")
    cells = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "orders",
        F.col("spend").cast("double").alias("spend"))


def repeat_purchase_latency(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Customers by sign-up month and whole days from first to second order, with running shares.

    One-time buyers have NULL days and no share, but count in their cohort's size.
    """
    place = F.row_number().over(Window.partitionBy("email").orderBy("created_at", "order_id"))
    # Spark drops all but a customer's first two orders before the shuffle.
    early = totals.select("email", "created_at", place.alias("place")).where("place <= 2")
    days = F.when(F.count(F.lit(1)) == 2, days_truncated(F.min("created_at"), F.max("created_at")))
    waits = early.groupBy("email").agg(days.alias("days_to_second_order"))
    signups = users.groupBy("email").agg(month_of(F.min("created_at")).alias("cohort_month"))
    counts = waits.join(signups, "email").groupBy("cohort_month", "days_to_second_order").agg(
        F.count(F.lit(1)).alias("customers"))
    cohort = Window.partitionBy("cohort_month")
    within = F.sum("customers").over(cohort.orderBy(F.col("days_to_second_order").asc_nulls_last()))
    share = within / F.sum("customers").over(cohort)
    return counts.select(
        "cohort_month", "days_to_second_order", "customers",
        F.when(F.col("days_to_second_order").isNotNull(), share).alias("cumulative_share"))


def churn_rule_backtest(totals: DataFrame, return_days: int = 365) -> DataFrame:
    """Replay the churn rule at the end of every month: buyers per status, and how many came back.

    A snapshot knows the orders before it.  A customer's statistics only change in
    months with an order, so they are summed once per such month and carried over
    the months up to the next one.  ``came_back`` is NULL where the ``return_days``
    after a snapshot are not over yet at the latest order.
    """
    gap = F.col("days_to_order").cast("bigint")
    monthly = materialize(customers.with_order_gaps(totals).groupBy("email", month_of("created_at").alias("month")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.count(gap).alias("gaps"), F.coalesce(F.sum(gap), F.lit(0)).alias("days"), F.coalesce(F.sum(gap * gap), F.lit(0)).alias("squares")))
    by_month = Window.partitionBy("email").orderBy("month")
    known = monthly.select(
        "month", "last", *[F.sum(c).over(by_month).cast("double").alias(c) for c in ("gaps", "days", "squares")],
        F.lead("first").over(by_month).alias("next_order"), F.lead("month").over(by_month).alias("next_month"))
    known = attach_scalars(known, monthly.agg(F.max("last").alias("newest")))

    final = F.coalesce(F.add_months("next_month", -1), month_of("newest"))
    months = F.explode(F.sequence("month", final, F.expr("INTERVAL 1 MONTH")))
    seen = known.select("*", months.alias("seen_month")).withColumn(
        "snapshot_at", F.add_months("seen_month", 1).cast("timestamp_ntz"))
    n, days = F.col("gaps"), F.col("days")
    variance = F.when(n > 1, (n * F.col("squares") - days * days) / (n * (n - 1)))
    limit = churn.personal_limit(round_half_away(F.try_divide(days, n)), F.coalesce(round_half_away(F.sqrt(variance)), F.lit(0)))
    status = churn.lifetime_status(F.lit(1), days_floored("last", "snapshot_at"), limit)
    until = F.col("snapshot_at") + F.make_dt_interval(F.lit(return_days))
    return seen.groupBy("snapshot_at", status.alias("lifetime_status")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("next_order") < until).alias("returned"), F.max("newest").alias("newest"),
    ).select("snapshot_at", "lifetime_status", "buyers", F.when(until <= F.col("newest"), F.col("returned")).alias("came_back"))
