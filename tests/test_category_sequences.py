"""Category sequences against a check of every possible sequence."""

import random
from datetime import datetime, timedelta

import pytest

from shopsight.operators.category_paths import category_sequences, first_of_later_hours

SCHEMA = "email string, order_id bigint, created_at timestamp_ntz, product_category string"


def follows(orders, pattern):
    at = 0
    for categories in orders:
        if at < len(pattern) and pattern[at] in categories:
            at += 1
    return at == len(pattern)


def every_sequence(rows, percent):
    orders = {}
    for email, order, time, category in rows:
        first, categories = orders.setdefault(email, {}).get(order, (time, set()))
        orders[email][order] = (min(first, time), categories | {category} - {None})
    customers = [[c for _, _, c in sorted((t, o, c) for o, (t, c) in x.items())] for x in orders.values()]
    kinds = sorted({r[3] for r in rows} - {None})
    found, level = {}, [()]
    while level:
        counts = {p + (k,): sum(follows(c, p + (k,)) for c in customers) for p in level for k in kinds}
        level = [p for p, n in counts.items() if n and n * 100 >= percent * len(customers)]
        found |= {p: (counts[p], counts[p] / len(customers)) for p in level}
    return found


@pytest.mark.parametrize("hot", [10**9, 3])
def test_sequences_equal_a_full_check(spark, hot):
    draw = random.Random(5)
    start = datetime(2024, 1, 1)
    rows = []
    for customer in range(40):
        for order in range(draw.choice([1, 2, 3, 4, 9])):
            time = start + timedelta(minutes=draw.choice([0, 20, 40, 90, 200, 5000]))
            for _ in range(draw.randint(1, 3)):
                rows.append((f"c{customer}@example.com", customer * 100 + order, time + timedelta(seconds=draw.randint(0, 5)), draw.choice(["Tops", "Jeans", "tops", "Socks", None])))
    rows.append(("none@example.com", 99_999, start, None))  # counts as a customer
    got = category_sequences(spark.createDataFrame(rows, SCHEMA), 20, hot)
    want = every_sequence(rows, 20)
    assert len(want) > 12 and max(map(len, want)) > 2
    assert {tuple(r.categories): (r.customers, r.share) for r in got.collect()} == want


def test_orders_serve_one_step_each(spark):
    day = datetime(2024, 1, 1)
    rows = [("a", 1, day, "Tops"), ("a", 1, day, "Socks"), ("a", 2, day + timedelta(1), "Jeans")]
    got = {tuple(r.categories) for r in category_sequences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("Tops",), ("Socks",), ("Jeans",), ("Tops", "Jeans"), ("Socks", "Jeans")}
    assert category_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_busy_customer_meets_one_later_order_per_category(spark):
    day = datetime(2024, 1, 1)
    hours = int((day - datetime(1970, 1, 1)).total_seconds()) // 3600
    rows = [("a", (day + timedelta(hours=h // 2, minutes=h % 2), h), "Tops" if h < 30 else "Socks", hours + h // 2) for h in range(40)]
    orders = spark.createDataFrame(rows, "email string, place struct<created_at: timestamp_ntz, order_id: bigint>, category string, part bigint")
    got = {(r.part - hours, r.category): (r.place.order_id, r.then - hours) for r in first_of_later_hours(orders).collect()}
    want = {(h, "Tops"): (2 * h + 2, h + 1) for h in range(14)} | {(h, "Socks"): (max(2 * h + 2, 30), max(h + 1, 15)) for h in range(19)}
    assert got == want
