import math

import pytest

from shopsight.operators import churn, customers, enrichment
from tests.golden import EXPECTED, EXPECTED_FILLS, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def mart(tables):
    t = tables
    features = customers.customer_features(
        t["shop_users"], t["shop_order_items"], t["shop_inventory_items"], t["shop_distribution_centers"],
        latest_order_clock=True,
    )
    flagged = churn.flag_churn(features)
    return {r["id"]: r for r in flagged.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_one_row_per_email(mart):
    assert sorted(mart) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("cid", sorted(EXPECTED))
def test_golden_customer(mart, cid):
    row = mart[cid]
    for col, expected in EXPECTED[cid].items():
        if col == "history_ids":
            continue
        assert close(row[col], expected), (cid, col, row[col], expected)


def test_history_order(tables):
    t = tables
    items = customers.stocked_customer_items(
        t["shop_order_items"], t["shop_users"], t["shop_inventory_items"], t["shop_distribution_centers"]
    )
    history = {r.email: r.order_items for r in customers.purchase_history(items).collect()}
    by_email = {"a@example.com": [1, 2, 3, 4], "b@example.com": [6], "d@example.com": [9, 10, 11]}
    prices = {1: 50.0, 2: 10.0, 3: 10.0, 4: 10.0, 6: 20.0, 9: 15.0, 10: 30.0, 11: 15.0}
    for email, ids in by_email.items():
        assert [e.sale_price for e in history[email]] == [prices[i] for i in ids]
    first = history["a@example.com"][0]
    assert (first.order_id, first.brand, first.category) == (10, "Acme", "Jeans")
    assert "c@example.com" not in history


def test_fills(tables):
    rows = enrichment.fill_product_attributes(tables["shop_inventory_items"]).collect()
    assert {r.id: (r.product_brand, r.product_name) for r in rows} == EXPECTED_FILLS
    assert {r.id: (r.brand_filled, r.name_filled) for r in rows} == {
        1: (False, False), 2: (True, False), 3: (True, True), 4: (False, True)}


def test_item_mart_keeps_rows(tables):
    t = tables
    mart = enrichment.enrich_order_items(
        t["shop_order_items"], t["shop_inventory_items"], t["shop_distribution_centers"], t["shop_users"]
    )
    rows = {r.id: r for r in mart.collect()}
    assert len(rows) == 12
    assert rows[1].user_country == "Spain" and rows[3].user_country == "Germany"
    assert rows[6].distribution_center == "South" and rows[6].product_name == "<<NO_BRAND>> - Men - Socks"
