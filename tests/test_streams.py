"""Streams equal their batch reports, also when stopped after the first batch and restarted."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from shopsight.operators import customers, enrichment
from shopsight.sources.tables import ShopTables, table_path
from shopsight.streaming import jobs as streams
from tests.compare import rows, tables_dir


def split_file(source: str, parts: int) -> str:
    """Copy a table into ``parts`` files in row order, with increasing modification times."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def run_in_two_goes(start):
    """Run a query until its first batch commits, stop it, then restart it from its checkpoint."""
    first = start(False)
    deadline = time.time() + 120
    while not any(p.get("numInputRows", 0) > 0 for p in first.recentProgress) and time.time() < deadline:
        time.sleep(0.1)
    first.stop()
    done = sum(1 for p in first.recentProgress if p.get("numInputRows", 0) > 0)
    second = start(True)
    second.awaitTermination()
    return done


@pytest.fixture(scope="module")
def tables(spark):
    return ShopTables(spark, tables_dir("odd"))


def test_event_ingest_restart(spark, tables):
    streams.use_rocksdb_state(spark)
    src = split_file(table_path(tables.tables_dir, "shop_events"), 4)
    work = tempfile.mkdtemp(prefix="stream-events-")

    def start(available_now):
        s = streams.read_stream(spark, src, "shop_events", max_files_per_trigger=1)
        if available_now:
            return streams.ingest_events(s, f"{work}/out", f"{work}/ck")
        q = streams.events_for_table(s).writeStream.format("parquet").option("checkpointLocation", f"{work}/ck")
        return q.trigger(processingTime="100 milliseconds").start(f"{work}/out")

    assert run_in_two_goes(start) < 4
    got = spark.read.parquet(f"{work}/out")
    want = streams.events_for_table(tables.events)
    assert got.count() == want.count() == tables.events.select("id").distinct().count()
    assert rows(map(tuple, got.collect())) == rows(map(tuple, want.collect()))


def test_enrich_stream_equals_batch(spark, tables):
    streams.use_rocksdb_state(spark)
    src = split_file(table_path(tables.tables_dir, "shop_order_items"), 3)
    work = tempfile.mkdtemp(prefix="stream-items-")

    def start(available_now):
        s = streams.read_stream(spark, src, "shop_order_items", max_files_per_trigger=1)
        df = streams.enrich_items_stream(s, tables.inventory_items, tables.distribution_centers, tables.users)
        if available_now:
            return streams.start_append(df, f"{work}/out", f"{work}/ck")
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck")
        return w.trigger(processingTime="100 milliseconds").start(f"{work}/out")

    run_in_two_goes(start)
    got = spark.read.parquet(f"{work}/out")
    want = enrichment.enrich_order_items(tables.order_items, tables.inventory_items, tables.distribution_centers,
                                         tables.users)
    assert rows(map(tuple, got.collect())) == rows(map(tuple, want.collect()))


def enriched(stream, tables, work):
    df = streams.enrich_items_stream(stream, tables.inventory_items, tables.distribution_centers, tables.users)
    return streams.start_append(df, f"{work}/out", f"{work}/ck")


def counted(stream, tables, work):
    return streams.status_counts_stream(stream, f"{work}/counts", f"{work}/ck")


def ingested(stream, tables, work):
    return streams.ingest_events(stream, f"{work}/out", f"{work}/ck")


def summed_up(stream, tables, work):
    return streams.customer_stats_stream(stream, tables.users, f"{work}/log", f"{work}/stats", f"{work}/ck")


@pytest.mark.parametrize("table,start", [
    ("shop_order_items", enriched),
    ("shop_order_items", summed_up),
    ("shop_order_items", counted),
    ("shop_events", ingested),
])
def test_a_backlog_of_files_is_one_batch(spark, tables, table, start):
    streams.use_rocksdb_state(spark)
    stream = streams.read_stream(spark, split_file(table_path(tables.tables_dir, table), 3), table)
    query = start(stream, tables, tempfile.mkdtemp(prefix="stream-backlog-"))
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 1
