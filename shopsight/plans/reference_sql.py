"""Plain SQL statements of what several reports compute, for cross-checking in tests.

Each constant is one self-contained statement over the shop tables registered
as views under their own names (``shop_users``, ``shop_order_items``, ...).
They are written in a portable dialect (tested with DuckDB) and state the
result a report must return, not how the Spark job computes it.  Statements
over many columns are spelled out from the table schemas at import time.
"""

from pyspark.sql import types as T

from shopsight.operators.audit import DEFAULT_LENGTH_LIMIT, FOREIGN_KEYS, LENGTH_LIMITS
from shopsight.plans.runs import SUMMARY_SPECS, VALUE_COUNT_COLUMNS
from shopsight.sources.tables import SOURCE_SCHEMAS

# The valid, distinct, stocked items of each customer e-mail, and per-order totals.
_CUSTOMER_ITEMS = """
items AS (SELECT DISTINCT * FROM shop_order_items),
stock AS (
  SELECT ii.id AS inventory_item_id,
         CAST(ii.cost AS DOUBLE) AS cost,
         ii.product_category,
         ii.product_department,
         COALESCE(ii.product_brand, '<<NO_BRAND>>') AS product_brand,
         COALESCE(ii.product_name,
                  COALESCE(ii.product_brand, '<<NO_BRAND>>') || ' - ' ||
                  COALESCE(ii.product_department, '') || ' - ' ||
                  COALESCE(ii.product_category, '')) AS product_name,
         dc.name AS distribution_center
  FROM shop_inventory_items ii
  JOIN shop_distribution_centers dc ON ii.product_distribution_center_id = dc.id
),
vitems AS (
  SELECT i.*, u.email, s.product_category, s.product_department, s.product_brand, s.product_name
  FROM items i
  JOIN shop_users u ON i.user_id = u.id
  LEFT JOIN stock s ON i.inventory_item_id = s.inventory_item_id
  WHERE i.status IS NOT NULL AND i.status NOT IN ('Cancelled', 'Returned')
),
orders AS (
  SELECT email, order_id, MIN(created_at) AS created_at, COUNT(*) AS n_order_items,
         SUM(sale_price) AS order_value_dec, COUNT(sale_price) AS price_count,
         SUM(sale_price) AS price_sum, MAX(sale_price) AS price_max
  FROM vitems GROUP BY email, order_id
),
gaps AS (
  SELECT *, CAST(EXTRACT(DAY FROM created_at - LAG(created_at) OVER (
              PARTITION BY email ORDER BY created_at, order_id)) AS INTEGER) AS days_to_order
  FROM orders
),
stats AS (
  SELECT email,
         CAST(COUNT(*) AS INTEGER) AS n_orders,
         CAST(ROUND(AVG(n_order_items)) AS INTEGER) AS avg_order_items,
         CAST(MAX(n_order_items) AS INTEGER) AS max_order_items,
         CAST(SUM(order_value_dec) AS DOUBLE) / COUNT(order_value_dec) AS avg_order_value,
         CAST(MAX(order_value_dec) AS DOUBLE) AS max_order_value,
         CAST(SUM(price_sum) AS DOUBLE) / NULLIF(SUM(price_count), 0) AS avg_item_value,
         CAST(MAX(price_max) AS DOUBLE) AS max_item_value,
         MIN(created_at) AS first_order_timestamp,
         MAX(created_at) AS last_order_timestamp,
         CAST(ROUND(AVG(days_to_order)) AS INTEGER) AS avg_days_to_order,
         COALESCE(CAST(ROUND(STDDEV_SAMP(days_to_order)) AS INTEGER), 0) AS std_days_to_order,
         SUM(n_order_items) AS total_items,
         COUNT(*) * (CAST(SUM(order_value_dec) AS DOUBLE) / NULLIF(COUNT(order_value_dec), 0)) AS spend_base
  FROM gaps GROUP BY email
),
cats AS (
  SELECT email, product_category, COUNT(*) AS items, SUM(sale_price) AS spend_dec,
         CAST(SUM(sale_price) AS DOUBLE) / NULLIF(COUNT(sale_price), 0) AS avg_price
  FROM vitems GROUP BY email, product_category
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY email
              ORDER BY spend_dec DESC NULLS FIRST, product_category ASC NULLS LAST) AS rn
  FROM cats
),
ncats AS (SELECT email, COUNT(product_category) AS n_categories FROM cats GROUP BY email),
catstats AS (
  SELECT n.email,
         CAST(n.n_categories AS INTEGER) AS n_categories,
         r.product_category AS fav_category,
         CAST(r.items AS DOUBLE) AS fav_cat_purchases,
         r.avg_price AS fav_cat_avg_item_value,
         CAST(r.items AS DOUBLE) / NULLIF(s.total_items, 0)
           - CASE WHEN n.n_categories > 0 THEN 1 // n.n_categories END AS fav_cat_freq_strength,
         CAST(r.spend_dec AS DOUBLE) / NULLIF(s.spend_base, 0)
           - CASE WHEN n.n_categories > 0 THEN 1 // n.n_categories END AS fav_cat_spending_strength
  FROM ncats n JOIN ranked r ON r.email = n.email AND r.rn = 1
  LEFT JOIN stats s ON s.email = n.email
),
identity AS (
  SELECT r.email, r.id, r.age, r.gender,
         CASE r.country WHEN 'España' THEN 'Spain' WHEN 'Deutschland' THEN 'Germany' ELSE r.country END
           AS country,
         r.city, r.traffic_source, f.created_at
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY created_at DESC, id DESC) AS rn
        FROM shop_users) r
  JOIN (SELECT email, MIN(created_at) AS created_at FROM shop_users GROUP BY email) f ON f.email = r.email
  WHERE r.rn = 1
),
mart AS (
  SELECT i.id, i.age, i.gender, i.country, i.city, i.traffic_source, i.created_at,
         s.first_order_timestamp, s.last_order_timestamp,
         CAST(EXTRACT(DAY FROM s.first_order_timestamp - i.created_at) AS INTEGER) AS days_to_activation,
         CAST(EXTRACT(DAY FROM s.last_order_timestamp - s.first_order_timestamp) AS INTEGER) AS active_days,
         CAST(EXTRACT(DAY FROM (SELECT MAX(last_order_timestamp) FROM stats) - s.last_order_timestamp)
              AS INTEGER) AS inactive_days,
         s.avg_days_to_order, s.std_days_to_order,
         COALESCE(s.n_orders, 0) AS n_orders,
         s.avg_order_items, s.max_order_items, s.avg_item_value, s.max_item_value,
         s.avg_order_value, s.max_order_value,
         c.n_categories, c.fav_category, c.fav_cat_purchases, c.fav_cat_avg_item_value,
         c.fav_cat_freq_strength, c.fav_cat_spending_strength
  FROM identity i
  LEFT JOIN stats s ON s.email = i.email
  LEFT JOIN catstats c ON c.email = i.email
),
flagged AS (
  SELECT m.*,
         CAST(FLOOR(date_diff('microsecond', m.last_order_timestamp,
                    (SELECT MAX(last_order_timestamp) FROM mart)) / 86400000000.0) AS INTEGER)
           AS churn_inactive_days
  FROM mart m
),
status AS (
  SELECT *,
         CASE WHEN n_orders = 0 THEN 'Inactive'
              WHEN churn_inactive_days > 365
                OR churn_inactive_days > avg_days_to_order + 2 * std_days_to_order THEN 'Churned'
              ELSE 'Active' END AS lifetime_status
  FROM flagged
)
"""

_WITH = "WITH " + _CUSTOMER_ITEMS.strip() + "\n"

CUSTOMER_IDENTITY = _WITH + """
SELECT email, id, age, gender, country, city, traffic_source, created_at FROM identity
"""

CUSTOMER_ORDER_TOTALS = _WITH + """
SELECT email, order_id, created_at, n_order_items, CAST(order_value_dec AS DOUBLE) AS order_value FROM orders
"""

ORDER_GAPS = _WITH + """
SELECT email, order_id, created_at, days_to_order FROM gaps
"""

CUSTOMER_ORDER_STATS = _WITH + """
SELECT email, n_orders, avg_order_items, max_order_items, avg_order_value, max_order_value,
       avg_item_value, max_item_value, first_order_timestamp, last_order_timestamp,
       avg_days_to_order, std_days_to_order
FROM stats
"""

CUSTOMER_CATEGORY_STATS = _WITH + """
SELECT email, n_categories, fav_category, fav_cat_purchases, fav_cat_avg_item_value,
       fav_cat_freq_strength, fav_cat_spending_strength
FROM catstats
"""

CUSTOMER_FEATURES_WITHOUT_HISTORY = _WITH + """
SELECT * FROM mart
"""

FLAG_CHURN = _WITH + """
SELECT id, n_orders, churn_inactive_days AS inactive_days, lifetime_status FROM status
"""

LIFETIME_STATUS_COUNTS = _WITH + """
SELECT lifetime_status, COUNT(*) AS customers FROM status GROUP BY lifetime_status
"""

PERSONAL_LIMIT_FREQUENCIES = _WITH + """
SELECT avg_days_to_order + 2 * std_days_to_order AS churn_limit, COUNT(*) AS customers
FROM mart WHERE n_orders > 1 AND avg_days_to_order + 2 * std_days_to_order IS NOT NULL
GROUP BY 1
"""

POPULATION_CHURN_LIMIT = _WITH + """
SELECT COUNT(avg_days_to_order) AS customers,
       AVG(avg_days_to_order) AS mean_gap,
       STDDEV_SAMP(avg_days_to_order) AS std_gap,
       AVG(avg_days_to_order) + 2 * STDDEV_SAMP(avg_days_to_order) AS population_limit
FROM mart WHERE n_orders >= 5
"""

COHORT_SIZES = _WITH + """
SELECT COUNT(*) FILTER (WHERE n_orders = 0) AS never_ordered,
       COUNT(*) FILTER (WHERE n_orders = 1) AS one_off,
       COUNT(*) FILTER (WHERE n_orders > 1) AS "repeat",
       ROUND(100.0 * COUNT(*) FILTER (WHERE n_orders >= 3) / NULLIF(COUNT(*) FILTER (WHERE n_orders > 1), 0), 2)
         AS pct_3_plus,
       ROUND(100.0 * COUNT(*) FILTER (WHERE n_orders >= 5) / NULLIF(COUNT(*) FILTER (WHERE n_orders > 1), 0), 2)
         AS pct_5_plus
FROM mart
"""

FLAG_CHURN_AS_OF = _WITH + """
SELECT id,
       CAST(FLOOR(date_diff('microsecond', last_order_timestamp, TIMESTAMP '2025-06-30 00:00:00')
                  / 86400000000.0) AS INTEGER) AS inactive_days,
       CASE WHEN n_orders = 0 THEN 'Inactive'
            WHEN FLOOR(date_diff('microsecond', last_order_timestamp, TIMESTAMP '2025-06-30 00:00:00')
                       / 86400000000.0) > 365
              OR FLOOR(date_diff('microsecond', last_order_timestamp, TIMESTAMP '2025-06-30 00:00:00')
                       / 86400000000.0) > avg_days_to_order + 2 * std_days_to_order THEN 'Churned'
            ELSE 'Active' END AS lifetime_status
FROM mart
"""

ENRICH_ORDER_ITEMS = _WITH + """
SELECT i.id, i.order_id, i.user_id, i.product_id, i.inventory_item_id, i.status,
       i.created_at, i.shipped_at, i.delivered_at, i.returned_at,
       CAST(i.sale_price AS DOUBLE) AS sale_price,
       s.cost, s.product_category, s.product_department, s.product_brand, s.product_name,
       s.distribution_center,
       u.age AS user_age, u.gender AS user_gender,
       CASE u.country WHEN 'España' THEN 'Spain' WHEN 'Deutschland' THEN 'Germany' ELSE u.country END
         AS user_country,
       u.city AS user_city, u.traffic_source AS user_traffic_source
FROM items i
LEFT JOIN stock s ON i.inventory_item_id = s.inventory_item_id
LEFT JOIN shop_users u ON i.user_id = u.id
"""

FILL_PRODUCT_ATTRIBUTES = """
SELECT id,
       COALESCE(product_brand, '<<NO_BRAND>>') AS product_brand,
       COALESCE(product_name,
                COALESCE(product_brand, '<<NO_BRAND>>') || ' - ' ||
                COALESCE(product_department, '') || ' - ' || COALESCE(product_category, '')) AS product_name,
       product_brand IS NULL AS brand_filled,
       product_name IS NULL AS name_filled
FROM shop_inventory_items
"""


# ---------------------------------------------------------------- profiling


def _union(parts):
    return "\nUNION ALL\n".join(parts)


ROW_COUNTS = _union([f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in SOURCE_SCHEMAS])

NULL_COUNTS = _union([
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) FILTER (WHERE \"{f.name}\" IS NULL)"
    f" AS null_values FROM {t}"
    for t, schema in SOURCE_SCHEMAS.items() for f in schema.fields
])


def _summary_value(table, column, agg, dtype):
    c = f'"{column}"'
    if agg == "count":
        return "COUNT(*)"
    if agg == "count_distinct":
        return f"COUNT(DISTINCT {c})"
    if agg == "avg" and isinstance(dtype, T.DecimalType):
        return f"CAST(SUM({c}) AS DOUBLE) / COUNT({c})"
    if agg == "avg":
        return f"AVG(CAST({c} AS DOUBLE))"
    if agg == "stddev":
        return f"STDDEV_SAMP(CAST({c} AS DOUBLE))"
    return f"{agg.upper()}({c})"


def _summary_rows():
    parts = []
    for t, spec in SUMMARY_SPECS.items():
        types = {f.name: f.dataType for f in SOURCE_SCHEMAS[t].fields}
        for column, aggs in spec.items():
            for agg in aggs:
                dtype = types.get(column)
                metric = "count" if agg == "count" else f"{column}_{agg}"
                value = _summary_value(t, column, agg, dtype)
                is_time = agg in ("min", "max") and isinstance(dtype, T.TimestampNTZType)
                number = "CAST(NULL AS DOUBLE)" if is_time else f"CAST({value} AS DOUBLE)"
                time_value = value if is_time else "CAST(NULL AS TIMESTAMP)"
                parts.append(f"SELECT '{t}' AS table_name, '{metric}' AS metric, {number} AS number,"
                             f" {time_value} AS time_value FROM {t}")
    return _union(parts)


COLUMN_SUMMARY = _summary_rows()

VALUE_COUNTS = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, COUNT(*) AS count"
    f" FROM {t} GROUP BY 3"
    for t, cols in VALUE_COUNT_COLUMNS.items() for c in cols
])


def _audit_rows():
    parts = []
    for t, schema in SOURCE_SCHEMAS.items():
        key = schema.fields[0].name
        parts.append(f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name,"
                     f" COUNT(*) - COUNT(DISTINCT {key}) AS violations FROM {t}")
        for f in schema.fields:
            if not f.nullable:
                parts.append(f"SELECT '{t}', 'not_null', '{f.name}', COUNT(*) FILTER (WHERE {f.name} IS NULL)"
                             f" FROM {t}")
        for f in schema.fields:
            if isinstance(f.dataType, T.StringType):
                limit = LENGTH_LIMITS.get((t, f.name), DEFAULT_LENGTH_LIMIT)
                if limit is not None:
                    parts.append(f"SELECT '{t}', 'max_length', '{f.name}',"
                                 f" COUNT(*) FILTER (WHERE length({f.name}) > {limit}) FROM {t}")
    for (t, c), (pt, pk) in FOREIGN_KEYS.items():
        parts.append(f"SELECT '{t}', 'foreign_key', '{c}', COUNT(*) FROM {t} x"
                     f" WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = x.{c})")
    return _union(parts)


AUDIT_CONSTRAINTS = _audit_rows()

DUPLICATE_EMAIL_ACCOUNTS = """
SELECT u.id, u.email, u.created_at, d.accounts
FROM shop_users u
JOIN (SELECT email, COUNT(*) AS accounts FROM shop_users GROUP BY email HAVING COUNT(*) >= 2) d
  ON d.email = u.email
"""

MISSING_PRODUCT_ATTRIBUTES = """
SELECT id, product_id, product_name IS NULL AS name_missing, product_brand IS NULL AS brand_missing
FROM shop_inventory_items WHERE product_name IS NULL OR product_brand IS NULL
"""

EVENTS_PROFILE = """
SELECT a.event_type, a.events, a.guest_events, a.users, a.sessions, a.first_at, a.last_at,
       b.max_events_per_user
FROM (SELECT event_type, COUNT(*) AS events, COUNT(*) FILTER (WHERE user_id IS NULL) AS guest_events,
             COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT session_id) AS sessions,
             MIN(created_at) AS first_at, MAX(created_at) AS last_at
      FROM shop_events GROUP BY event_type) a
LEFT JOIN (SELECT event_type, MAX(n) AS max_events_per_user
           FROM (SELECT event_type, user_id, COUNT(*) AS n FROM shop_events
                 WHERE user_id IS NOT NULL GROUP BY event_type, user_id) GROUP BY event_type) b
  ON a.event_type IS NOT DISTINCT FROM b.event_type
"""

STATUS_METRICS = """
SELECT 'shop_order_items' AS table_name, status, COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY status
UNION ALL
SELECT 'shop_orders', status, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
FROM shop_orders GROUP BY status
"""

MAX_CATEGORIES_PER_ORDER = _WITH + """,
per_order AS (
  SELECT i.order_id, COUNT(DISTINCT s.product_category) AS n
  FROM items i LEFT JOIN stock s ON i.inventory_item_id = s.inventory_item_id
  GROUP BY i.order_id
)
SELECT COALESCE(MAX(n), 0) AS max_categories,
       COUNT(*) FILTER (WHERE n = (SELECT MAX(n) FROM per_order)) AS orders_at_max
FROM per_order
"""


# ---------------------------------------------------------------- feature reports

_MART_NUMERIC = [
    "age", "days_to_activation", "active_days", "inactive_days", "avg_days_to_order", "std_days_to_order",
    "n_orders", "avg_order_items", "max_order_items", "avg_item_value", "max_item_value", "avg_order_value",
    "max_order_value", "n_categories", "fav_cat_purchases", "fav_cat_avg_item_value", "fav_cat_freq_strength",
    "fav_cat_spending_strength",
]


def _describe(source: str, column: str, extra: str = "", where: str = "") -> str:
    c = f"CAST({column} AS DOUBLE)"
    return (f"SELECT {extra}'{column}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean,"
            f" STDDEV_SAMP({c}) AS std, MIN({c}) AS min, QUANTILE_CONT({c}, 0.25) AS p25,"
            f" QUANTILE_CONT({c}, 0.5) AS p50, QUANTILE_CONT({c}, 0.75) AS p75, MAX({c}) AS max"
            f" FROM {source}{where}")


DESCRIBE_FEATURES = _WITH + _union([_describe("mart", c) for c in _MART_NUMERIC])

_EXPLORATION = [
    "n_orders", "avg_days_to_order", "avg_order_items", "max_order_items", "avg_item_value", "max_item_value",
    "n_categories", "fav_cat_purchases", "fav_cat_freq_strength", "fav_cat_spending_strength",
]

FEATURE_CORRELATION = _WITH + _union([
    f"SELECT '{x}' AS feature_x, '{y}' AS feature_y,"
    f" COUNT(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs,"
    + (f" CASE WHEN STDDEV_SAMP(CAST({x} AS DOUBLE)) > 0 THEN 1.0 END AS correlation" if x == y else
       f" CASE WHEN COUNT(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2"
       f" AND VAR_POP(CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END) > 0"
       f" AND VAR_POP(CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END) > 0"
       f" THEN CORR(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) END AS correlation")
    + " FROM mart WHERE n_orders > 1"
    for x in _EXPLORATION for y in _EXPLORATION
])

CATEGORY_COUNT_CUMULATIVE = _WITH + """,
counts AS (
  SELECT 'fav_cat_purchases' AS measure, CAST(fav_cat_purchases AS DOUBLE) AS value, COUNT(*) AS customers
  FROM mart WHERE n_orders > 1 AND fav_cat_purchases IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'n_categories', CAST(n_categories AS DOUBLE), COUNT(*)
  FROM mart WHERE n_orders > 1 AND n_categories IS NOT NULL GROUP BY 2
)
SELECT measure, value, customers,
       SUM(customers) OVER (PARTITION BY measure ORDER BY value) AS cumulative_count,
       SUM(customers) OVER (PARTITION BY measure ORDER BY value) / SUM(customers) OVER (PARTITION BY measure)
         AS cumulative_share
FROM counts
"""

_RHYTHM = ["active_days", "inactive_days", "n_orders", "avg_days_to_order", "std_days_to_order"]
_RHYTHM_SOURCE = ("(SELECT active_days, churn_inactive_days AS inactive_days, n_orders, avg_days_to_order,"
                  " std_days_to_order FROM status WHERE n_orders >= {t}) s")

BUYER_RHYTHM_BY_THRESHOLD = _WITH + _union([
    _describe(_RHYTHM_SOURCE.format(t=t), c, extra=f"{t} AS min_orders, ")
    for t in (2, 3, 5) for c in _RHYTHM
])

FAVOURITE_MISMATCH = _WITH + """,
spent AS (SELECT email, product_category AS most_spent FROM ranked WHERE rn = 1),
bought AS (
  SELECT email, product_category AS most_bought FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY items DESC, spend_dec DESC NULLS FIRST,
                                 product_category ASC NULLS LAST) AS rb
    FROM cats) WHERE rb = 1
)
SELECT b.email, b.most_bought, s.most_spent FROM bought b JOIN spent s ON s.email = b.email
WHERE b.most_bought IS DISTINCT FROM s.most_spent
"""

STREAM_STATUS_COUNTS = """
SELECT status, COUNT(*) AS count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY status
"""

STREAM_EVENT_INGEST = """
SELECT DISTINCT id, CAST(user_id AS BIGINT) AS user_id, sequence_number, session_id, created_at, ip_address,
       city, state, postal_code, browser, traffic_source, uri, event_type
FROM shop_events
"""

SESSION_FUNNEL = """
WITH firsts AS (
  SELECT session_id, traffic_source FROM (
    SELECT session_id, traffic_source,
           ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY sequence_number, created_at, id) AS rn
    FROM shop_events WHERE session_id IS NOT NULL) WHERE rn = 1
),
sessions AS (
  SELECT session_id,
         (SELECT f.traffic_source FROM firsts f WHERE f.session_id = e.session_id) AS traffic_source,
         MAX(CASE WHEN event_type = 'home' THEN 1 ELSE 0 END) AS home,
         MAX(CASE WHEN event_type = 'department' THEN 1 ELSE 0 END) AS department,
         MAX(CASE WHEN event_type = 'product' THEN 1 ELSE 0 END) AS product,
         MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS cart,
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchase
  FROM shop_events e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT traffic_source, COUNT(*) AS sessions,
       CAST(SUM(home) AS BIGINT) AS home_sessions, CAST(SUM(department) AS BIGINT) AS department_sessions,
       CAST(SUM(product) AS BIGINT) AS product_sessions, CAST(SUM(cart) AS BIGINT) AS cart_sessions,
       CAST(SUM(purchase) AS BIGINT) AS purchase_sessions, SUM(purchase) / COUNT(*) AS purchase_rate
FROM sessions GROUP BY traffic_source
"""

COHORT_RETENTION = _WITH + """,
firsts AS (SELECT email, date_trunc('month', MIN(created_at)) AS cohort FROM orders GROUP BY email),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month,
       date_diff('month', f.cohort, o.created_at) AS months_since,
       ANY_VALUE(s.n) AS cohort_customers, COUNT(DISTINCT o.email) AS active_customers,
       COUNT(*) AS orders, CAST(SUM(o.order_value_dec) AS DOUBLE) AS spend
FROM orders o JOIN firsts f ON o.email = f.email JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2
"""

REPEAT_PURCHASE_LATENCY = _WITH + """,
numbered AS (
  SELECT email, days_to_order, ROW_NUMBER() OVER (PARTITION BY email ORDER BY created_at, order_id) AS place FROM gaps
),
waits AS (
  SELECT CAST(date_trunc('month', i.created_at) AS DATE) AS cohort_month, w.days
  FROM (SELECT email, MAX(days_to_order) FILTER (WHERE place = 2) AS days FROM numbered GROUP BY email) w
  JOIN identity i ON i.email = w.email
)
SELECT w.cohort_month, w.days AS days_to_second_order, COUNT(*) AS customers,
       CASE WHEN w.days IS NOT NULL THEN
         (SELECT COUNT(*) FROM waits x WHERE x.cohort_month = w.cohort_month AND x.days <= w.days)
         / (SELECT COUNT(*) FROM waits x WHERE x.cohort_month = w.cohort_month) END AS cumulative_share
FROM waits w GROUP BY w.cohort_month, w.days
"""

CHURN_RULE_BACKTEST = _WITH + """,
span AS (SELECT MIN(created_at) AS oldest, MAX(created_at) AS newest FROM orders),
snapshots AS (
  SELECT UNNEST(generate_series(date_trunc('month', oldest), date_trunc('month', newest), INTERVAL 1 MONTH))
         + INTERVAL 1 MONTH AS snapshot_at, newest
  FROM span
),
known AS (
  SELECT s.snapshot_at, s.newest, g.email,
         CAST(FLOOR(date_diff('microsecond', MAX(g.created_at), s.snapshot_at) / 86400000000.0) AS INTEGER) AS inactive,
         ROUND(AVG(g.days_to_order)) + 2 * COALESCE(ROUND(STDDEV_SAMP(g.days_to_order)), 0) AS personal
  FROM snapshots s JOIN gaps g ON g.created_at < s.snapshot_at
  GROUP BY s.snapshot_at, s.newest, g.email
),
later AS (
  SELECT DISTINCT s.snapshot_at, o.email FROM snapshots s
  JOIN orders o ON o.created_at >= s.snapshot_at AND o.created_at < s.snapshot_at + INTERVAL 365 DAY
)
SELECT k.snapshot_at,
       CASE WHEN k.inactive > 365 OR k.inactive > k.personal THEN 'Churned' ELSE 'Active' END AS lifetime_status,
       COUNT(*) AS buyers,
       CASE WHEN k.snapshot_at + INTERVAL 365 DAY <= ANY_VALUE(k.newest) THEN COUNT(l.email) END AS came_back
FROM known k LEFT JOIN later l ON l.snapshot_at = k.snapshot_at AND l.email = k.email
GROUP BY 1, 2
"""

ABANDONED_CARTS = _WITH + """,
visits AS (
  SELECT e.session_id, u.id AS user_id, u.email, MAX(e.created_at) FILTER (WHERE e.event_type = 'cart') AS cart_at
  FROM shop_events e JOIN shop_users u ON e.user_id = u.id
  WHERE e.session_id IS NOT NULL
  GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE e.event_type = 'cart') > 0 AND COUNT(*) FILTER (WHERE e.event_type = 'purchase') = 0
),
views AS (
  SELECT e.session_id, e.user_id, LIST(DISTINCT p.id ORDER BY p.id) AS products
  FROM shop_events e JOIN shop_products p ON split_part(e.uri, '?', 1) = '/product/' || p.id
  GROUP BY ALL
)
SELECT v.session_id, v.user_id, v.email, v.cart_at, COALESCE(w.products, []) AS products,
       (SELECT MIN(o.created_at) FROM orders o WHERE o.email = v.email AND o.created_at >= v.cart_at) AS next_order_at
FROM visits v LEFT JOIN views w ON w.session_id = v.session_id AND w.user_id = v.user_id
"""

RETARGETING_OFFERS = _WITH + """,
sold AS (SELECT product_id, COUNT(*) AS sold FROM vitems GROUP BY product_id),
candidates AS (
  SELECT i.email, s.product_id, s.sold,
         ROW_NUMBER() OVER (PARTITION BY i.email ORDER BY s.sold DESC, s.product_id) AS rank
  FROM status c JOIN identity i ON i.id = c.id
  JOIN shop_products p ON p.category = c.fav_category JOIN sold s ON s.product_id = p.id
  WHERE c.lifetime_status = 'Churned'
    AND NOT EXISTS (SELECT 1 FROM vitems v WHERE v.email = i.email AND v.product_id = p.id)
)
SELECT email, CAST(rank AS INTEGER) AS rank, product_id, sold FROM candidates WHERE rank <= 5
"""

MONTHLY_SALES_MARGIN = _WITH + """
SELECT CAST(date_trunc('month', i.created_at) AS DATE) AS month, s.distribution_center, s.product_category,
       COUNT(*) FILTER (WHERE i.status NOT IN ('Cancelled', 'Returned')) AS sold_items,
       COUNT(*) FILTER (WHERE i.status = 'Cancelled') AS cancelled_items,
       COUNT(*) FILTER (WHERE i.status = 'Returned') AS returned_items,
       CAST(SUM(i.sale_price) FILTER (WHERE i.status NOT IN ('Cancelled', 'Returned')) AS DOUBLE) AS revenue,
       SUM(CAST(i.sale_price AS DOUBLE) - s.cost) FILTER (WHERE i.status NOT IN ('Cancelled', 'Returned')) AS margin
FROM items i LEFT JOIN stock s ON i.inventory_item_id = s.inventory_item_id
GROUP BY 1, 2, 3
"""
