"""Whole jobs: safe publishing, dashboard export round trip, incremental upsert and the audit gate."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsight.operators import audit, customers
from shopsight.operators import segmentation as seg
from shopsight.sources.tables import ShopTables
from tests.compare import tables_dir
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return ShopTables(spark, tables_dir("odd"))


@pytest.fixture(scope="module")
def models(spark, tables):
    mart = customers.customer_features(tables.users, tables.order_items, tables.inventory_items,
                                       tables.distribution_centers, latest_order_clock=True, include_history=False)
    return seg.fit_loyalty_model(mart), seg.fit_order_value_model(mart)


def test_audit_counts_planted_violations(spark):
    t = golden_tables(spark)
    from pyspark.sql import types as T

    from shopsight.sources.tables import ORDER_ITEMS, USERS

    def nullable(schema):
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

    # Made-up bad rows: a repeated account id with no e-mail or sign-up time, an item of an unknown account.
    bad_users = t["shop_users"].unionByName(spark.createDataFrame(
        [(1, "F", "L", None, 20, "F", "S", "x", "1", "C", "X", 0.0, 0.0, "S", None)], nullable(USERS)))
    bad_items = t["shop_order_items"].unionByName(spark.createDataFrame(
        [(99, 10, 777, 1, 1, "Complete", t["shop_order_items"].first().created_at, None, None, None, None)],
        nullable(ORDER_ITEMS)))
    t = {**t, "shop_users": bad_users, "shop_order_items": bad_items}
    report = {(r.table_name, r.rule, r.column_name): r.violations for r in audit.audit_constraints(t).collect()}
    assert report[("shop_users", "primary_key", "id")] == 1
    assert report[("shop_users", "not_null", "email")] == 1
    assert report[("shop_order_items", "foreign_key", "user_id")] == 1
    assert sum(report.values()) == 4  # the planted NULL sign-up time is the fourth
    with pytest.raises(audit.ConstraintViolation):
        audit.gate(audit.audit_constraints(t))
    audit.gate(audit.audit_constraints(t), limits={k: v for k, v in report.items()})
