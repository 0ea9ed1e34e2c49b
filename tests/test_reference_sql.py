"""Each report against a plain SQL statement of its result, run by DuckDB over the same files."""

import pytest

from shopsight.plans import reference_sql as R
from shopsight.plans import runs
from tests.compare import assert_same, tables_dir

CHECKED = {
    "enrich_order_items": R.ENRICH_ORDER_ITEMS,
    "fill_product_attributes": R.FILL_PRODUCT_ATTRIBUTES,
    "customer_identity": R.CUSTOMER_IDENTITY,
    "customer_order_totals": R.CUSTOMER_ORDER_TOTALS,
    "order_gaps": R.ORDER_GAPS,
    "customer_order_stats": R.CUSTOMER_ORDER_STATS,
    "customer_category_stats": R.CUSTOMER_CATEGORY_STATS,
    "flag_churn": R.FLAG_CHURN,
    "flag_churn_as_of": R.FLAG_CHURN_AS_OF,
    "lifetime_status_counts": R.LIFETIME_STATUS_COUNTS,
    "personal_limit_frequencies": R.PERSONAL_LIMIT_FREQUENCIES,
    "population_churn_limit": R.POPULATION_CHURN_LIMIT,
    "cohort_sizes": R.COHORT_SIZES,
    "cohort_retention": R.COHORT_RETENTION,
    "repeat_purchase_latency": R.REPEAT_PURCHASE_LATENCY,
    "churn_rule_backtest": R.CHURN_RULE_BACKTEST,
    "abandoned_carts": R.ABANDONED_CARTS,
    "retargeting_offers": R.RETARGETING_OFFERS,
    "monthly_sales_margin": R.MONTHLY_SALES_MARGIN,
    "row_counts": R.ROW_COUNTS,
    "null_counts": R.NULL_COUNTS,
    "audit_constraints": R.AUDIT_CONSTRAINTS,
    "column_summary": R.COLUMN_SUMMARY,
    "value_counts": R.VALUE_COUNTS,
    "duplicate_email_accounts": R.DUPLICATE_EMAIL_ACCOUNTS,
    "missing_product_attributes": R.MISSING_PRODUCT_ATTRIBUTES,
    "events_profile": R.EVENTS_PROFILE,
    "session_funnel": R.SESSION_FUNNEL,
    "status_metrics": R.STATUS_METRICS,
    "max_categories_per_order": R.MAX_CATEGORIES_PER_ORDER,
    "describe_features": R.DESCRIBE_FEATURES,
    "feature_correlation": R.FEATURE_CORRELATION,
    "category_count_cumulative": R.CATEGORY_COUNT_CUMULATIVE,
    "buyer_rhythm_by_threshold": R.BUYER_RHYTHM_BY_THRESHOLD,
    "favourite_mismatch": R.FAVOURITE_MISMATCH,
}

FULL_MART = ("customer_features", R.CUSTOMER_FEATURES_WITHOUT_HISTORY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_sql(spark, name, folder):
    d = tables_dir(folder)
    assert_same(getattr(runs, name)(spark, d), CHECKED[name], d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_mart_matches_sql(spark, folder):
    d = tables_dir(folder)
    mart = runs.customer_mart(spark, d).drop("order_items")
    assert_same(mart, FULL_MART[1], d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_lengths_sum_to_valid_items(spark, folder):
    from pyspark.sql import functions as F

    d = tables_dir(folder)
    mart = runs.customer_mart(spark, d)
    total = mart.agg(F.sum(F.size("order_items"))).collect()[0][0]
    stats = runs.customer_order_stats(spark, d)
    # customer_order_stats does not carry item counts, so count valid items through the totals.
    items = runs.customer_order_totals(spark, d).agg(F.sum("n_order_items")).collect()[0][0]
    assert total == items
    assert mart.count() == mart.select("id").distinct().count() == runs.customer_identity(spark, d).count()
    assert stats.count() == mart.where(F.col("n_orders") > 0).count()
