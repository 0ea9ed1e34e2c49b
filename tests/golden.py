"""A hand-made shop (made up for the tests) whose customer features are worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shopsight.sources.tables import (
    DISTRIBUTION_CENTERS,
    EVENTS,
    INVENTORY_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def golden_tables(spark) -> dict:
    dc = spark.createDataFrame([(1, "North", 1.0, 1.0), (2, "South", 2.0, 2.0)], DISTRIBUTION_CENTERS)
    units = [
        (1, "Jeans", "Men", "Acme", "Slim Jeans", 1),
        (2, "Tops", "Women", None, "Plain Top", 1),
        (3, "Socks", "Men", None, None, 2),
        (4, "Tops", None, "Acme", None, 2),
    ]
    inventory = spark.createDataFrame(
        [(i, i, ts("2022-01-01"), None, Decimal("1.00"), cat, name, brand, Decimal("9.00"), dept, "sku", centre)
         for i, cat, dept, brand, name, centre in units],
        INVENTORY_ITEMS,
    )
    products = spark.createDataFrame(
        [(i, Decimal("1.00"), cat, name, brand, Decimal("9.00"), dept, "sku", centre)
         for i, cat, dept, brand, name, centre in units],
        PRODUCTS,
    )
    accounts = [
        (1, "a@example.com", 30, "España", "2023-01-01"),
        (2, "a@example.com", 31, "Deutschland", "2023-02-02"),
        (3, "b@example.com", 40, "Spain", "2023-01-02 12:00"),
        (4, "c@example.com", 50, None, "2023-01-01"),
        (5, "d@example.com", 25, "España", "2023-01-01"),
        (6, "e@example.com", 60, "France", "2022-01-01"),
    ]
    users = spark.createDataFrame(
        [(i, "F", "L", email, age, "F", "S", "street", "1000", "City", country, 0.0, 0.0, "Search", ts(created))
         for i, email, age, country, created in accounts],
        USERS,
    )
    sold = [
        (1, 10, 1, 1, "Complete", "2023-02-01", 50),
        (2, 10, 1, 2, "Complete", "2023-02-01 06:00", 10),
        (3, 11, 2, 2, "Shipped", "2023-02-03 23:00", 10),
        (4, 12, 2, 4, "Processing", "2023-02-07", 10),
        (5, 13, 2, 1, "Returned", "2023-12-01", 99),
        (6, 20, 3, 3, "Complete", "2023-01-01", 20),
        (7, 30, 4, 1, "Cancelled", "2023-03-01", 50),
        (8, 31, 4, 1, None, "2023-03-02", 50),
        (9, 40, 5, 1, "Complete", "2023-12-01", 15),
        (10, 40, 5, 2, "Complete", "2023-12-01", 30),
        (11, 41, 5, 1, "Complete", "2024-01-01 12:00", 15),
        (12, 50, 6, 3, "Complete", "2022-12-31 12:00", 5),
    ]
    items = spark.createDataFrame(
        [(i, o, u, inv, inv, st, ts(t), None, None, None, Decimal(p)) for i, o, u, inv, st, t, p in sold],
        ORDER_ITEMS,
    )
    orders = spark.createDataFrame(
        [(o, u, "Complete", "F", ts("2023-01-01"), None, None, None, 1)
         for o, u in sorted({(r[1], r[2]) for r in sold})],
        ORDERS,
    )
    events = spark.createDataFrame([], EVENTS)
    return {
        "shop_distribution_centers": dc,
        "shop_products": products,
        "shop_inventory_items": inventory,
        "shop_users": users,
        "shop_orders": orders,
        "shop_order_items": items,
        "shop_events": events,
    }


# Expected customer mart rows with the latest-order clock (2024-01-01 12:00).
EXPECTED = {
    2: dict(age=31, country="Germany", created_at=ts("2023-01-01"), days_to_activation=31, active_days=6,
            inactive_days=328, avg_days_to_order=3, std_days_to_order=1, n_orders=3, avg_order_items=1,
            max_order_items=2, avg_item_value=20.0, max_item_value=50.0, avg_order_value=80 / 3,
            max_order_value=60.0, n_categories=2, fav_category="Jeans", fav_cat_purchases=1.0,
            fav_cat_avg_item_value=50.0, fav_cat_freq_strength=0.25, fav_cat_spending_strength=0.625,
            history_ids=[1, 2, 3, 4], lifetime_status="Churned"),
    3: dict(age=40, country="Spain", created_at=ts("2023-01-02 12:00"), days_to_activation=-1, active_days=0,
            inactive_days=365, avg_days_to_order=None, std_days_to_order=0, n_orders=1, avg_order_items=1,
            max_order_items=1, avg_item_value=20.0, max_item_value=20.0, avg_order_value=20.0,
            max_order_value=20.0, n_categories=1, fav_category="Socks", fav_cat_purchases=1.0,
            fav_cat_avg_item_value=20.0, fav_cat_freq_strength=0.0, fav_cat_spending_strength=0.0,
            history_ids=[6], lifetime_status="Active"),
    4: dict(age=50, country=None, created_at=ts("2023-01-01"), days_to_activation=None, active_days=None,
            inactive_days=None, avg_days_to_order=None, std_days_to_order=None, n_orders=0, avg_order_items=None,
            max_order_items=None, avg_item_value=None, max_item_value=None, avg_order_value=None,
            max_order_value=None, n_categories=None, fav_category=None, fav_cat_purchases=None,
            fav_cat_avg_item_value=None, fav_cat_freq_strength=None, fav_cat_spending_strength=None,
            history_ids=None, lifetime_status="Inactive"),
    5: dict(age=25, country="Spain", created_at=ts("2023-01-01"), days_to_activation=334, active_days=31,
            inactive_days=0, avg_days_to_order=31, std_days_to_order=0, n_orders=2, avg_order_items=2,
            max_order_items=2, avg_item_value=20.0, max_item_value=30.0, avg_order_value=30.0,
            max_order_value=45.0, n_categories=2, fav_category="Jeans", fav_cat_purchases=2.0,
            fav_cat_avg_item_value=15.0, fav_cat_freq_strength=2 / 3, fav_cat_spending_strength=0.5,
            history_ids=[9, 10, 11], lifetime_status="Active"),
    6: dict(age=60, country="France", created_at=ts("2022-01-01"), days_to_activation=364, active_days=0,
            inactive_days=366, avg_days_to_order=None, std_days_to_order=0, n_orders=1, avg_order_items=1,
            max_order_items=1, avg_item_value=5.0, max_item_value=5.0, avg_order_value=5.0,
            max_order_value=5.0, n_categories=1, fav_category="Socks", fav_cat_purchases=1.0,
            fav_cat_avg_item_value=5.0, fav_cat_freq_strength=0.0, fav_cat_spending_strength=0.0,
            history_ids=[12], lifetime_status="Churned"),
}

# Stock units with their expected filled brand and name.
EXPECTED_FILLS = {
    1: ("Acme", "Slim Jeans"),
    2: ("<<NO_BRAND>>", "Plain Top"),
    3: ("<<NO_BRAND>>", "<<NO_BRAND>> - Men - Socks"),
    4: ("Acme", "Acme -  - Tops"),
}
