"""Delivered files loaded in order into stored tables, and the customer mart that follows them."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsight.operators import customers
from shopsight.plans import deliveries
from shopsight.plans.customer_store import CustomerStore
from shopsight.sources.tables import CSV_LINES, ShopTables
from tests.compare import rows, tables_dir
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def shop(spark):
    return golden_tables(spark)


class Shop:
    """The hand-made tables in the place of stored ones."""

    def __init__(self, spark, tables):
        self.spark, self.users, self.order_items = spark, tables["shop_users"], tables["shop_order_items"]


# Made-up accounts and items in delivered form.
def account(i, email="x{}@example.com"):
    return f'{i},F,L,{email.format(i)},30,F,S,street,1000,"City, New",France,0.0,0.0,Search,2023-03-01 00:00:00 UTC'


def item(i, order, user, price="7.50"):
    return f"{i},{order},{user},1,1,Complete,2024-02-01 10:00:00,,,,{price}"


def lines_of(spark, files):
    out = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([(k, *x) for k, x in enumerate(out)], CSV_LINES)
LOADED = {"users-Z", "users-a", "users-c", "users-f", "items-1", "items-3"}


def same_mart(spark, root, shop, mart):
    users, items = deliveries.read_stored(spark, root, "users"), deliveries.read_stored(spark, root, "order_items")
    whole = customers.customer_features(users, items, shop["shop_inventory_items"], shop["shop_distribution_centers"], latest_order_clock=True)
    assert rows(map(tuple, mart.collect())) == rows(map(tuple, whole.collect()))


def test_untouched_buckets_keep_their_files(spark):
    t = ShopTables(spark, tables_dir("odd"))
    lookups = t.inventory_items, t.distribution_centers
    root = tempfile.mkdtemp(prefix="store-")
    store = CustomerStore(spark, root, buckets=16)
    late = t.order_items.agg(F.max("id")).first()[0]
    new = t.order_items.where(F.col("id") == late)
    store.rebuild(t.users, t.order_items.where(F.col("id") < late), *lookups, source="first")
    before, files = dict(store.versions), set(store.read().inputFiles())
    store.merge(t.users, t.order_items, *lookups, t.users.where("false"), new, source="second")
    changed = {b for b in before if store.versions[b] != before[b]}
    assert len(changed) <= 1 and len(before) == 16
    after = set(CustomerStore(spark, root).read().inputFiles())
    assert {f for f in files if f"/bucket={next(iter(changed), None)}/" not in f} == {f for f in after if f"/bucket={next(iter(changed), None)}/" not in f}
    assert all(os.path.exists(f.removeprefix("file://").replace("%3D", "=")) for f in files)  # earlier readers still work
    whole = customers.customer_features(t.users, t.order_items, *lookups, latest_order_clock=True)
    reopened = CustomerStore(spark, root)
    assert (reopened.source, reopened.buckets) == ("second", 16)
    assert rows(map(tuple, reopened.read().drop("email").collect())) == rows(map(tuple, whole.collect()))
