"""Constraint audit of the source tables, as a report that can gate a write.

The source database enforces keys, NOT NULL columns, string lengths and
foreign keys at load time.  Here they are counted instead of enforced: one row
per (table, rule, column) with the number of violating rows, 0 when clean, so a
job can decide what to tolerate before it publishes anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.profiling import union_all
from shopsight.sources.tables import SOURCE_SCHEMAS

# Longest allowed value, in characters, of string columns declared shorter than 255.
# A column mapped to None has no limit and is not checked.
LENGTH_LIMITS = {
    ("shop_users", "gender"): 10,
    ("shop_orders", "gender"): 10,
    ("shop_orders", "status"): 50,
    ("shop_order_items", "status"): 50,
    ("shop_users", "state"): 50,
    ("shop_users", "postal_code"): 20,
    ("shop_events", "postal_code"): 20,
    ("shop_events", "uri"): None,
}
DEFAULT_LENGTH_LIMIT = 255

# (table, column) -> (referenced table, referenced key)
FOREIGN_KEYS = {
    ("shop_products", "distribution_center_id"): ("shop_distribution_centers", "id"),
    ("shop_inventory_items", "product_id"): ("shop_products", "id"),
    ("shop_inventory_items", "product_distribution_center_id"): ("shop_distribution_centers", "id"),
    ("shop_orders", "user_id"): ("shop_users", "id"),
    ("shop_order_items", "order_id"): ("shop_orders", "order_id"),
    ("shop_order_items", "user_id"): ("shop_users", "id"),
    ("shop_order_items", "product_id"): ("shop_products", "id"),
    ("shop_order_items", "inventory_item_id"): ("shop_inventory_items", "id"),
}


class ConstraintViolation(RuntimeError):
    """Raised by ``gate`` when a rule has more violations than allowed."""


def _rule(table: str, rule: str, column: str, violations) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        violations.cast("long").alias("violations"),
    )


def _table_rules(name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Key, NOT NULL and length rules of one table, in one aggregate."""
    key = schema.fields[0].name
    exprs = [(name, "primary_key", key, F.count(F.lit(1)) - F.count_distinct(F.col(key)))]
    for f in schema.fields:
        if not f.nullable:
            exprs.append((name, "not_null", f.name, F.count_if(F.col(f.name).isNull())))
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            limit = LENGTH_LIMITS.get((name, f.name), DEFAULT_LENGTH_LIMIT)
            if limit is not None:
                exprs.append((name, "max_length", f.name, F.count_if(F.char_length(F.col(f.name)) > limit)))
    agg = df.agg(*[e[3].alias(f"v{i}") for i, e in enumerate(exprs)])
    entries = [_rule(t, r, c, F.col(f"v{i}")) for i, (t, r, c, _) in enumerate(exprs)]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _foreign_key_rule(child: DataFrame, column: str, parent: DataFrame, key: str, table: str) -> DataFrame:
    # Counted per key first, so a key that many rows share is one row in the join.
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(key).alias("_k"))
    missing = refs.join(keys, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"),
        "violations",
    )


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule, column) over the source tables given (by table name)."""
    parts = [_table_rules(n, tables[n], SOURCE_SCHEMAS[n]) for n in SOURCE_SCHEMAS if n in tables]
    for (t, c), (pt, pk) in FOREIGN_KEYS.items():
        if t in tables and pt in tables:
            parts.append(_foreign_key_rule(tables[t], c, tables[pt], pk, t))
    return union_all(parts)


def gate(report: DataFrame, limits: Mapping[tuple[str, str, str], int] | None = None,
         default_limit: int = 0) -> None:
    """Raise ``ConstraintViolation`` when any rule exceeds its allowed count.

    ``limits`` maps (table_name, rule, column_name) to the number of violations
    tolerated; other rules allow ``default_limit``.  Only the report's few rows
    reach the driver.
    """
    limits = dict(limits or {})
    failed = []
    for r in report.collect():
        allowed = limits.get((r.table_name, r.rule, r.column_name), default_limit)
        if r.violations > allowed:
            failed.append(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations} > {allowed}")
    if failed:
        raise ConstraintViolation("; ".join(failed))
