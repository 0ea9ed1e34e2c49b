"""Delivered CSV files loaded into the stored shop tables, and the customer mart kept in step.

Layout of a shop's folder::

    <root>/tables/       accounts, order items, quarantined lines and a report on every file
    <root>/customers/    the customer mart

A delivery adds its rows to all four tables at once.  A file that was delivered before with the same
lines keeps its first outcome, so a delivery can be loaded again without effect.  If a run stops
between the tables and the mart, the next one updates the mart from what it has missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.sizing import broadcast_if_small, materialize
from shopsight.plans import publish
from shopsight.plans.customer_store import CustomerStore
from shopsight.sources import csv_files
from shopsight.sources.tables import CUSTOMER_FEATURES, DELIVERED_FILES, QUARANTINED_LINES, ShopTables

#: What a shop's folder stores, by name.
TABLES = {**csv_files.KIND_SCHEMAS, "quarantine": QUARANTINED_LINES, "files": DELIVERED_FILES}


def read_stored(spark: SparkSession, root: str, name: str, after: str = "") -> DataFrame:
    """One of ``TABLES`` with the rows of all deliveries, or of those after a version."""
    return publish.read_appended(spark, f"{root}/tables", name, TABLES[name], after)


def store_tables(tables: ShopTables, root: str) -> None:
    """Start a shop's folder with copies of the account and item tables."""
    none = {name: tables.spark.createDataFrame([], TABLES[name]) for name in ("quarantine", "files")}
    publish.append_together({"users": tables.users, "order_items": tables.order_items, **none}, f"{root}/tables")


def load_files(lines: DataFrame, root: str) -> DataFrame:
    """Load the files in ``lines`` that are new to the shop under ``root``; returns the report on them.

    A file with a bad line loads nothing, nor does one that brings an id its table already holds.
    Files load in order of name.
    """
    spark = lines.sparkSession
    contents = F.sum(F.xxhash64("line_number", "line").cast("decimal(38,0)")).cast("decimal(38,0)")
    files = lines.groupBy("file_name").agg(contents.alias("contents"))
    files = materialize(files.join(read_stored(spark, root, "files"), ["file_name", "contents"], "left_anti"))
    if files.isEmpty():
        return spark.createDataFrame([], DELIVERED_FILES)
    lines = materialize(lines.join(broadcast_if_small(files), "file_name", "left_semi"))
    added, bad, refused = {}, [], []
    for kind, schema in csv_files.KIND_SCHEMAS.items():
        rows, quarantined = csv_files.load_kind(lines, kind)
        rows = materialize(rows)
        late = csv_files.refused_files(rows, read_stored(spark, root, kind))
        added[kind] = rows.join(late, "file_name", "left_anti").select(*schema.fieldNames())
        bad.append(quarantined)
        refused.append(late)
    late = refused[0].unionByName(refused[1]).withColumn("refused", F.lit(True))
    status = csv_files.file_status(lines).join(files, "file_name").join(late, "file_name", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
    report = materialize(status.withColumn("loaded", F.col("loaded") & ~F.col("refused")).select(*DELIVERED_FILES.fieldNames()))
    publish.append_together({**added, "quarantine": bad[0].unionByName(bad[1]), "files": report}, f"{root}/tables")
    return report


def refresh(lines: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame, root: str) -> DataFrame:
    """Load delivered files and return the customer mart with everything stored by then."""
    spark = lines.sparkSession
    load_files(lines, root)
    store = CustomerStore(spark, f"{root}/customers")
    latest = publish.published_versions(spark, f"{root}/tables")[-1]
    users, items = read_stored(spark, root, "users"), read_stored(spark, root, "order_items")
    if not store.source:
        store.rebuild(users, items, inventory_items, distribution_centers, latest)
    elif store.source < latest:
        store.merge(users, items, inventory_items, distribution_centers,
                    read_stored(spark, root, "users", store.source), read_stored(spark, root, "order_items", store.source), latest)
    return store.read().select(*CUSTOMER_FEATURES.fieldNames())
