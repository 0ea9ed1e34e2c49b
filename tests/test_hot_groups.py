"""Splitting oversized customers by time gives the same gaps as one window per customer."""

import pytest

from shopsight.operators import customers
from shopsight.sources.tables import ShopTables
from tests.compare import rows, tables_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hot_customer_split_matches_plain_window(spark, folder):
    t = ShopTables(spark, tables_dir(folder))
    plain = customers.order_gaps(t.order_items, t.users, hot_group_rows=10**9)
    split = customers.order_gaps(t.order_items, t.users, hot_group_rows=3)
    assert rows([tuple(r) for r in plain.collect()]) == rows([tuple(r) for r in split.collect()])


def test_hot_customer_split_on_ties(spark):
    from datetime import datetime

    # Made-up orders of one customer: several at the same instant, spread over hours.
    data = [("x@example.com", oid, datetime(2023, 1, 1 + oid // 7, oid % 5), 1, None, 0, None) for oid in range(60)]
    df = spark.createDataFrame(
        data, "email string, order_id bigint, created_at timestamp_ntz, n_order_items bigint, "
              "order_value_dec decimal(20,2), price_count bigint, price_max decimal(10,2)")
    plain = customers.with_order_gaps(df, hot_group_rows=10**9).select("order_id", "days_to_order")
    split = customers.with_order_gaps(df, hot_group_rows=5).select("order_id", "days_to_order")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
