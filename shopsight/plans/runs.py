"""Ready-to-run reports: each function takes a session and a folder of shop tables.

Every function reads the tables it needs from ``tables_dir`` (files named
``<table>.parquet``) and returns a lazy DataFrame; nothing is collected.  Jobs
that write (mart refresh, scoring, export, streaming) live in
``shopsight.plans.jobs`` and ``shopsight.streaming`` and are wrapped here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import audit, category_paths, churn, customers, enrichment, kmodes, profiling, reports, retargeting, retention
from shopsight.operators import clusterer_sweep as sweeps
from shopsight.operators import segmentation as seg
from shopsight.operators import silhouette as sil
from shopsight.session import scratch_path
from shopsight.plans import deliveries, jobs, publish
from shopsight.sources import csv_files, model_store
from shopsight.sources.tables import CUSTOMER_FEATURES, USERS_ENRICHED
from shopsight.streaming import jobs as streams
from shopsight.functions.sizing import materialize
from shopsight.sources.sql import run_sql
from shopsight.sources.tables import SOURCE_SCHEMAS, ShopTables, table_path


def _tables(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)


def customer_mart(spark: SparkSession, tables_dir: str, include_history: bool = True) -> DataFrame:
    """The customer mart with inactivity measured to the latest order time.

    The mart (one row per customer) is stored once in the shared checkpoint
    folder, so the reports that read it several times do not rebuild it.
    """
    t = _tables(spark, tables_dir)
    return materialize(customers.customer_features(
        t.users,
        t.order_items,
        t.inventory_items,
        t.distribution_centers,
        latest_order_clock=True,
        include_history=include_history,
    ))


def order_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few columns of the customer mart that churn and cohort reports read, stored once."""
    t = _tables(spark, tables_dir)
    return materialize(customers.order_rhythm(t.users, t.order_items))


def published(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of a table under the shared folder and read that version back."""
    return df.sparkSession.read.schema(df.schema).parquet(publish.publish(df, f"{scratch_path(df.sparkSession, 'tables')}/{name}"))


# ---------------------------------------------------------------- marts


def enrich_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return published(enrichment.enrich_order_items(t.order_items, t.inventory_items, t.distribution_centers, t.users), jobs.ITEM_MART)


def fill_product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.fill_product_attributes(_tables(spark, tables_dir).inventory_items)


def customer_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_identity(_tables(spark, tables_dir).users)


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.customer_order_totals(t.order_items, t.users)


def order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.order_gaps(t.order_items, t.users)


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.customer_order_stats(t.order_items, t.users)


def customer_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.customer_category_stats(t.order_items, t.users, t.inventory_items, t.distribution_centers)


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = customers.stocked_customer_items(t.order_items, t.users, t.inventory_items, t.distribution_centers)
    return customers.purchase_history(items)


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published(customer_mart(spark, tables_dir), jobs.CUSTOMER_MART)


# ---------------------------------------------------------------- churn


def flag_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = churn.flag_churn(order_rhythm(spark, tables_dir))
    return published(flagged.select("id", "n_orders", "inactive_days", "lifetime_status"), "lifetime_status")


FLAG_CHURN_AS_OF = "2025-06-30 00:00:00"


def flag_churn_as_of(spark: SparkSession, tables_dir: str, as_of: str = FLAG_CHURN_AS_OF) -> DataFrame:
    flagged = churn.flag_churn(order_rhythm(spark, tables_dir), as_of=as_of)
    return flagged.select("id", "inactive_days", "lifetime_status")


def lifetime_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.status_counts(churn.flag_churn(order_rhythm(spark, tables_dir)))


def personal_limit_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.personal_limit_frequencies(order_rhythm(spark, tables_dir))


def population_churn_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.population_churn_limit(order_rhythm(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.cohort_sizes(order_rhythm(spark, tables_dir))


# ---------------------------------------------------------------- returning customers


def _order_totals(t: ShopTables) -> DataFrame:
    return customers.order_totals(customers.customer_items(t.order_items, t.users))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_retention(_order_totals(_tables(spark, tables_dir)))


def repeat_purchase_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.repeat_purchase_latency(_order_totals(t), t.users)


def churn_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.churn_rule_backtest(_order_totals(_tables(spark, tables_dir)))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retargeting.abandoned_carts(t.events, t.users, t.products, _order_totals(t))


def retargeting_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retargeting.retargeting_offers(t.users, t.order_items, t.inventory_items, t.distribution_centers, t.products)


def category_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sequences that at least 2 % of all buyers follow."""
    t = _tables(spark, tables_dir)
    items = customers.stocked_customer_items(t.order_items, t.users, t.inventory_items, t.distribution_centers)
    return category_paths.category_sequences(items.select("email", "order_id", "created_at", "product_category"), min_percent=2)


def monthly_sales_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = enrichment.distinct_items(t.order_items)
    return reports.monthly_sales_margin(enrichment.with_stock(items, t.inventory_items, t.distribution_centers))


# ---------------------------------------------------------------- profiling

# Per-column aggregates the discovery notebook inspects, by table.
SUMMARY_SPECS = {
    "shop_order_items": {
        "*": ["count"],
        "order_id": ["count_distinct"],
        "user_id": ["count_distinct"],
        "product_id": ["count_distinct"],
        "inventory_item_id": ["count_distinct"],
        "status": ["count_distinct"],
        "sale_price": ["min", "max", "avg"],
        "created_at": ["min", "max"],
        "shipped_at": ["min", "max"],
        "delivered_at": ["min", "max"],
        "returned_at": ["min", "max"],
    },
    "shop_users": {
        "*": ["count"],
        "first_name": ["count_distinct"],
        "last_name": ["count_distinct"],
        "email": ["count_distinct"],
        "gender": ["count_distinct"],
        "state": ["count_distinct"],
        "postal_code": ["count_distinct"],
        "city": ["count_distinct"],
        "country": ["count_distinct"],
        "traffic_source": ["count_distinct"],
        "age": ["min", "max", "avg", "stddev"],
        "created_at": ["min", "max"],
    },
    "shop_inventory_items": {
        "*": ["count"],
        "product_name": ["count_distinct"],
        "product_category": ["count_distinct"],
        "product_brand": ["count_distinct"],
        "product_department": ["count_distinct"],
        "product_distribution_center_id": ["count_distinct"],
        "cost": ["min", "max", "avg", "stddev"],
        "product_retail_price": ["min", "max", "avg", "stddev"],
    },
    "shop_orders": {
        "num_of_item": ["min", "max", "avg", "stddev"],
    },
}

# Enum-like columns whose value frequencies the discovery notebook lists, by table.
VALUE_COUNT_COLUMNS = {
    "shop_order_items": ["status"],
    "shop_users": ["gender", "city", "state", "country", "traffic_source"],
    "shop_inventory_items": [
        "product_name",
        "product_category",
        "product_brand",
        "product_department",
        "product_distribution_center_id",
    ],
    "shop_orders": ["status", "gender"],
}

# Clickstream columns added to the distinct-count profile.
EVENT_DISTINCT_COLUMNS = ["user_id", "session_id", "ip_address", "uri", "event_type"]

# The five tables the discovery notebook profiles.
PROFILED_TABLES = [
    "shop_order_items",
    "shop_users",
    "shop_inventory_items",
    "shop_distribution_centers",
    "shop_orders",
]


def _source_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    t = _tables(spark, tables_dir)
    return {n: t.get(n) for n in (names or list(SOURCE_SCHEMAS))}


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.row_counts(_source_tables(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(_source_tables(spark, tables_dir))


def table_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_schema_report(_source_tables(spark, tables_dir))


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_constraints(_source_tables(spark, tables_dir))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiling.union_all(
        [profiling.column_summary(t.get(n), n, spec) for n, spec in SUMMARY_SPECS.items()]
    )


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiling.union_all(
        [profiling.value_counts(t.get(n), n, cols) for n, cols in VALUE_COUNT_COLUMNS.items()]
    )


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, NULL counts, column summaries and value counts of the profiled tables, as one report."""
    t = _tables(spark, tables_dir)
    tables = {n: t.get(n) for n in PROFILED_TABLES}
    no_time = F.lit(None).cast("timestamp_ntz")
    rows = profiling.row_counts(tables).select(
        F.lit("row_count").alias("report"), "table_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("count").alias("metric"), F.lit(False).alias("is_value"),
        F.col("rows").cast("double").alias("number"), no_time.alias("time_value"),
    )
    nulls = profiling.null_counts(tables).select(
        F.lit("null_count").alias("report"), "table_name", "column_name",
        F.lit("null_values").alias("metric"), F.lit(False).alias("is_value"),
        F.col("null_values").cast("double").alias("number"), no_time.alias("time_value"),
    )
    summaries = []
    for n, spec in SUMMARY_SPECS.items():
        if n not in tables:
            continue
        part = profiling.column_summary(tables[n], n, spec)
        column_of = F.create_map(*[x for c, aggs in spec.items() for a in aggs
                                   for x in (F.lit(profiling.metric_name(c, a)),
                                             F.lit(None if c == "*" else c).cast("string"))])
        summaries.append(part.select(
            F.lit("summary").alias("report"), "table_name", column_of[F.col("metric")].alias("column_name"),
            "metric", F.lit(False).alias("is_value"), "number", "time_value",
        ))
    values = []
    for n, cols in VALUE_COUNT_COLUMNS.items():
        if n not in tables:
            continue
        values.append(profiling.value_counts(tables[n], n, cols).select(
            F.lit("value_count").alias("report"), "table_name", "column_name",
            F.col("value").alias("metric"), F.lit(True).alias("is_value"),
            F.col("count").cast("double").alias("number"), no_time.alias("time_value"),
        ))
    return profiling.union_all([rows, nulls, *summaries, *values])


def duplicate_email_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_email_accounts(_tables(spark, tables_dir).users)


def missing_product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_product_attributes(_tables(spark, tables_dir).inventory_items)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    parts = []
    for n, spec in SUMMARY_SPECS.items():
        cols = [c for c, aggs in spec.items() if "count_distinct" in aggs]
        if cols:
            parts.append(profiling.approx_distinct(t.get(n), n, cols))
    parts.append(profiling.approx_distinct(t.events, "shop_events", EVENT_DISTINCT_COLUMNS))
    return profiling.union_all(parts)


def events_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.events_profile(_tables(spark, tables_dir).events)


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.session_funnel(_tables(spark, tables_dir).events)


def status_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiling.status_metrics(enrichment.distinct_items(t.order_items), "shop_order_items").unionByName(
        profiling.status_metrics(t.orders, "shop_orders")
    )


def max_categories_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = enrichment.distinct_items(t.order_items)
    return profiling.max_categories_per_order(enrichment.with_stock(items, t.inventory_items, t.distribution_centers))


def group_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example spec: stock units per category with cost statistics and brand variety, for busy categories."""
    t = _tables(spark, tables_dir)
    return profiling.group_aggregate(
        t.inventory_items,
        "product_category",
        {"*": ["count"], "cost": ["min", "max", "avg", "stddev"], "product_brand": ["count_distinct"]},
        having=F.col("count") > 1,
        order_by=[F.col("count").desc(), F.col("product_category").asc_nulls_last()],
    )


# Example of caller-written SQL: valid revenue and units per distribution centre and department.
EXAMPLE_SQL = """
SELECT dc.name AS distribution_center, ii.product_department AS department,
       COUNT(*) AS units, CAST(SUM(oi.sale_price) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items) oi
JOIN shop_inventory_items ii ON oi.inventory_item_id = ii.id
JOIN shop_distribution_centers dc ON ii.product_distribution_center_id = dc.id
WHERE oi.status IN ('Complete', 'Shipped', 'Processing')
GROUP BY dc.name, ii.product_department
"""


def run_sql_query(spark: SparkSession, tables_dir: str, query: str = EXAMPLE_SQL) -> DataFrame:
    return run_sql(spark, _tables(spark, tables_dir), query)


# ---------------------------------------------------------------- feature reports


def flagged_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart without history, with churn status against the latest order time."""
    return churn.flag_churn(customer_mart(spark, tables_dir, include_history=False))


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.describe_features(customer_mart(spark, tables_dir, include_history=False))


def approx_describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.describe_features(customer_mart(spark, tables_dir, include_history=False), exact=False)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feature_correlation(customer_mart(spark, tables_dir, include_history=False))


def feature_histograms(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return reports.feature_histograms(customer_mart(spark, tables_dir, include_history=False), bins)


def feature_density_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feature_density_2d(flagged_mart(spark, tables_dir))


def category_count_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_count_cumulative(customer_mart(spark, tables_dir, include_history=False))


def buyer_rhythm_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_rhythm_by_threshold(flagged_mart(spark, tables_dir))


def favourite_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = customers.stocked_customer_items(t.order_items, t.users, t.inventory_items, t.distribution_centers)
    return reports.favourite_mismatch(customers.category_totals(items))


# ---------------------------------------------------------------- segmentation

# Fitted models per (application, tables folder).  Fits are deterministic for a
# given input and seed, and only their parameters (quartiles, components and
# centres) are kept, so several reports over one folder share one fit.
_FITTED: dict[tuple, tuple[seg.SegmentModel, seg.SegmentModel]] = {}


def _table_times(spark: SparkSession, tables_dir: str) -> tuple[int, ...]:
    """When the tables behind the customer mart last changed, so a fit is not reused for new data."""
    times = []
    for name in ("shop_users", "shop_order_items", "shop_inventory_items", "shop_distribution_centers"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        times.append(fs.getFileStatus(path).getModificationTime())
    return tuple(times)


def model_root(spark: SparkSession) -> str:
    """A fresh folder for models stored by name, so one fit never replaces another's or is read half written."""
    return scratch_path(spark, "models")


def fitted_models(spark: SparkSession, tables_dir: str) -> tuple[seg.SegmentModel, seg.SegmentModel]:
    key = (spark.sparkContext.applicationId, tables_dir, _table_times(spark, tables_dir))
    if key not in _FITTED:
        mart = customer_mart(spark, tables_dir, include_history=False)
        _FITTED[key] = (seg.fit_loyalty_model(mart), seg.fit_order_value_model(mart))
    return _FITTED[key]


def segmented_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart (no history) with both segments and churn status."""
    loyalty, order_value = fitted_models(spark, tables_dir)
    return seg.segment_customers(flagged_mart(spark, tables_dir), loyalty, order_value)


def robust_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = customer_mart(spark, tables_dir, include_history=False)
    features = seg.LOYALTY_FEATURES + seg.ORDER_VALUE_FEATURES
    buyers = seg.repeat_buyers(mart).select("id", *features)
    medians, iqrs = seg.fit_robust_scaler(buyers, features)
    scaled = seg.scale_columns(features, medians, iqrs)
    return buyers.select("id", *[c.alias(f) for c, f in zip(scaled, features)])


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = customer_mart(spark, tables_dir, include_history=False)
    scaled, _medians, _iqrs = seg.scaled_training(mart, seg.ORDER_VALUE_FEATURES)
    cols = [f"s{j}" for j in range(len(seg.ORDER_VALUE_FEATURES))]
    mean, comps, _values, rank = seg.fit_pca(scaled, cols)
    proj = seg.project_columns([F.col(c) for c in cols], mean, comps[:3])
    return scaled.select(
        "id", F.lit(rank).alias("rank"),
        *[(p if j < rank else F.lit(None).cast("double")).alias(f"pc{j + 1}") for j, p in enumerate(proj)],
    )


def fit_loyalty_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    loyalty, _ = fitted_models(spark, tables_dir)
    model_store.save_model(spark, loyalty, model_root(spark))
    return seg.model_table(loyalty, spark)


def fit_order_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, order_value = fitted_models(spark, tables_dir)
    model_store.save_model(spark, order_value, model_root(spark))
    return seg.model_table(order_value, spark)


def loyalty_kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, cols, _model = seg.loyalty_training(customer_mart(spark, tables_dir, include_history=False))
    return seg.kmeans_sweep(train, cols)


def order_value_kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, cols, _model, _comps, _rank = seg.order_value_training(
        customer_mart(spark, tables_dir, include_history=False)
    )
    return seg.kmeans_sweep(train, cols)


def clusterer_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two kinds of clusterers on the loyalty features, each for 2 to 20 clusters."""
    mart = customer_mart(spark, tables_dir, include_history=False)
    scaled, cols, _model = seg.loyalty_training(mart)
    train = materialize(scaled.join(mart.select("id", *seg.LOYALTY_FEATURES), "id"))
    settings = [{"n_clusters": k} for k in range(2, 21)]
    return profiling.union_all([
        sweeps.clusterer_sweep(train, seg.LOYALTY_FEATURES, cols, name, fit, settings, model_root(spark))
        for name, fit in (("kmeans", sweeps.kmeans), ("gaussian_mixture", sweeps.gaussian_mixture))])


def loyalty_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Repeat buyers with both loyalty features, in model space, with their loyalty cluster."""
    loyalty, _ = fitted_models(spark, tables_dir)
    mart = customer_mart(spark, tables_dir, include_history=False)
    buyers = seg.repeat_buyers(mart).where(F.col("n_orders").isNotNull() & F.col("avg_days_to_order").isNotNull())
    space = seg.model_space(loyalty)
    cols = [f"x{j}" for j in range(len(space))]
    pts = buyers.select("id", *[F.col(f) for f in seg.LOYALTY_FEATURES], "std_days_to_order",
                        *[c.alias(n) for c, n in zip(space, cols)])
    return pts.withColumn("cluster", seg.nearest_centre([F.col(c) for c in cols], loyalty.centres)), cols


def silhouette_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts, cols = loyalty_points(spark, tables_dir)
    return sil.exact_silhouette(pts, cols, "cluster")


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts, cols = loyalty_points(spark, tables_dir)
    return sil.sampled_silhouette(pts, cols, "cluster")


def model_roundtrip_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both models with their label maps, read them back by name, and compare assignments."""
    loyalty, order_value = fitted_models(spark, tables_dir)
    root = scratch_path(spark, "models")
    mart = customer_mart(spark, tables_dir, include_history=False)
    rows = []
    for model in (loyalty, order_value):
        model_store.save_model(spark, model, root)
        loaded = model_store.load_model(spark, model.name, root)
        train = seg.repeat_buyers(mart)
        for f in model.features:
            train = train.where(F.col(f).isNotNull())
        fresh = train.select(
            seg.nearest_centre(seg.model_space(model), model.centres).alias("a"),
            seg.nearest_centre(seg.model_space(loaded), loaded.centres).alias("b"),
        )
        counts = fresh.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("a").eqNullSafe(F.col("b"))).alias("ok"))
        rows.append((model, loaded, counts))
    out = None
    for model, loaded, counts in rows:
        part = counts.select(
            F.lit(model.name).alias("model"),
            F.col("n").alias("training_rows"),
            F.col("ok").alias("agreeing"),
            (F.col("ok") == F.col("n")).alias("all_agree"),
            F.lit(loaded.labels == model.labels).alias("labels_restored"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def kmodes_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = customer_mart(spark, tables_dir, include_history=False)
    return kmodes.kmodes_sweep(seg.repeat_buyers(mart))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    loyalty, order_value = stored_models(spark, tables_dir)
    mart = customer_mart(spark, tables_dir, include_history=False)
    return published(seg.segment_customers(mart, loyalty, order_value).select(
        "id", "n_orders", "loyalty_segment", "order_value_segment"
    ), "segments")


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_sizes(segmented_mart(spark, tables_dir))


def segment_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_spend(segmented_mart(spark, tables_dir))


def established_segment_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.established_segment_spend(segment_spend(spark, tables_dir))


def top_segment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_segment_pairs(segment_spend(spark, tables_dir))


def churn_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_segment(segmented_mart(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts, _cols = loyalty_points(spark, tables_dir)
    return reports.cluster_profile(pts)


def cluster_histograms(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    pts, _cols = loyalty_points(spark, tables_dir)
    return reports.cluster_histograms(pts, seg.LOYALTY_FEATURES, bins)


# ---------------------------------------------------------------- CSV deliveries


def load_deliveries(spark: SparkSession, tables_dir: str, kind: str, out_root: str) -> DataFrame:
    """Load delivered files of a kind into the table ``<out_root>/<kind>``, and bad lines beside it; returns the table.

    A file that was loaded before is replaced, so running the load again adds nothing.
    """
    loaded, bad = csv_files.load_kind(_tables(spark, tables_dir).csv_lines, kind)
    for rows, root in ((loaded, f"{out_root}/{kind}"), (bad, f"{out_root}/{kind}_quarantine")):
        rows = materialize(rows)
        stored = publish.read_current(spark, root, rows.schema) if publish.published_versions(spark, root) else None
        publish.publish(csv_files.merge_load(stored, rows), root)
    return publish.read_current(spark, f"{out_root}/{kind}", loaded.schema)


def load_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_deliveries(spark, tables_dir, "users", scratch_path(spark, "loads"))


def load_order_items_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_deliveries(spark, tables_dir, "order_items", scratch_path(spark, "loads"))


def csv_file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.file_status(_tables(spark, tables_dir).csv_lines)


# ---------------------------------------------------------------- jobs


def stored_models(spark: SparkSession, tables_dir: str) -> tuple[seg.SegmentModel, seg.SegmentModel]:
    """Both segmentation models as a scoring job sees them: stored by name, then loaded back."""
    loyalty, order_value = fitted_models(spark, tables_dir)
    root = model_root(spark)
    model_store.save_model(spark, loyalty, root)
    model_store.save_model(spark, order_value, root)
    return model_store.load_model(spark, "loyalty", root), model_store.load_model(spark, "order_value", root)


def customer_marts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both marts into a fresh output folder and return the published customer mart."""
    loyalty, order_value = stored_models(spark, tables_dir)
    out = scratch_path(spark, "marts")
    _items, mart_path = jobs.customer_marts_refresh(_tables(spark, tables_dir), out, loyalty, order_value)
    return spark.read.schema(USERS_ENRICHED).parquet(mart_path)


def segment_and_flag_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the customer mart, then score and flag it in one pass into a new location."""
    loyalty, order_value = stored_models(spark, tables_dir)
    out = scratch_path(spark, "marts")
    stored_path = publish.publish(customer_mart(spark, tables_dir), f"{out}/{jobs.CUSTOMER_MART}")
    scored_path = jobs.segment_and_flag_customers(spark, stored_path, f"{out}/{jobs.CUSTOMER_MART}_scored",
                                                  loyalty, order_value)
    return spark.read.parquet(scored_path).select(
        "id", "loyalty_segment", "order_value_segment", "inactive_days", "lifetime_status"
    )


def export_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the item mart, the finished customer mart and the orders table as CSV folders."""
    loyalty, order_value = stored_models(spark, tables_dir)
    t = _tables(spark, tables_dir)
    out = scratch_path(spark, "marts")
    item_path, mart_path = jobs.customer_marts_refresh(t, out, loyalty, order_value)
    datasets = {
        "order_items_enriched": spark.read.parquet(item_path),
        "users_enriched": spark.read.parquet(mart_path),
        "orders": t.orders,
    }
    return jobs.export_dashboard(datasets, scratch_path(spark, "export"))


UPSERT_CUTOFF = "2024-01-01 00:00:00"


def incremental_customer_upsert(spark: SparkSession, tables_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Mart built before the cutoff, then merged with everything after it, clocked at the latest order."""
    store = jobs.incremental_customer_upsert(_tables(spark, tables_dir), scratch_path(spark, "upsert"), cutoff)
    return store.read().select(*CUSTOMER_FEATURES.fieldNames())


def csv_delivery_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered CSV files into stored copies of the account and item tables; returns the customer mart after that."""
    t = _tables(spark, tables_dir)
    root = scratch_path(spark, "shop")
    deliveries.store_tables(t, root)
    return deliveries.refresh(t.csv_lines, t.inventory_items, t.distribution_centers, root)


# ---------------------------------------------------------------- streams
# Each runs its stream over the table file until caught up (availableNow), then
# returns the sink table.  The checkpoint lets a stopped run resume.


def stream_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams.use_rocksdb_state(spark)
    source, base = streams.table_files(tables_dir, "shop_events")
    work = scratch_path(spark, "stream-events")
    query = streams.ingest_events(streams.read_stream(spark, source, "shop_events", base), f"{work}/events",
                                  f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/events")


def stream_enrich_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams.use_rocksdb_state(spark)
    t = _tables(spark, tables_dir)
    source, base = streams.table_files(tables_dir, "shop_order_items")
    work = scratch_path(spark, "stream-items")
    enriched = streams.enrich_items_stream(streams.read_stream(spark, source, "shop_order_items", base),
                                           t.inventory_items, t.distribution_centers, t.users)
    streams.start_append(enriched, f"{work}/items", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/items")


def stream_customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    source, base = streams.table_files(tables_dir, "shop_order_items")
    work = scratch_path(spark, "stream-stats")
    query = streams.customer_stats_stream(streams.read_stream(spark, source, "shop_order_items", base), t.users,
                                          f"{work}/item_log", f"{work}/stats", f"{work}/checkpoint")
    query.awaitTermination()
    return publish.read_current(spark, f"{work}/stats")


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams.use_rocksdb_state(spark)
    source, base = streams.table_files(tables_dir, "shop_order_items")
    work = scratch_path(spark, "stream-status")
    query = streams.status_counts_stream(streams.read_stream(spark, source, "shop_order_items", base),
                                         f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return publish.read_current(spark, f"{work}/counts")
