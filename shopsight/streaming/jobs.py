"""Structured Streaming versions of the ingest and mart jobs.

All streams read Parquet files with an explicit schema, checkpoint their
progress, and write exactly-once sinks, so a stopped job resumes from its last
committed batch without loss or repeats:

* ``ingest_events``            -- clickstream into an event table, redelivered rows dropped;
* ``enrich_items_stream``      -- order items joined to stock, centre and account lookups;
* ``customer_stats_stream``    -- per-customer order statistics upserted as items arrive;
* ``status_counts_stream``     -- running item-status counts and shares.

Redelivered rows are dropped with streaming de-duplication on ``id`` and no
watermark: a late row is never discarded, so every id ever seen stays in the
state store.  ``STATE_STORE_CONF`` selects the RocksDB provider, which keeps
that state on local disk with changelog checkpoints instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.sizing import attach_scalars, materialize
from shopsight.operators import customers, enrichment
from shopsight.plans import publish
from shopsight.sources.tables import ALL_SCHEMAS

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)


def read_stream(spark: SparkSession, source: str, table: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows with the table's declared schema, oldest files first.

    A batch takes all files that arrived since the last one, so a backlog of many files costs one
    pass over the lookups and the state.  ``max_files_per_trigger`` makes smaller batches.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def table_files(tables_dir: str, table: str) -> tuple[str, str]:
    """(source glob, base path) for one table file in a folder of ``<table>.parquet`` files."""
    # A one-character class turns the exact file name into a glob, which file streams accept.
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]", tables_dir.rstrip("/")


# ---------------------------------------------------------------- clickstream


def events_for_table(stream: DataFrame) -> DataFrame:
    """Drop redelivered events (same id) and type the account id as bigint."""
    cols = [F.col("user_id").cast("bigint").alias("user_id") if c == "user_id" else F.col(c)
            for c in stream.columns]
    return stream.dropDuplicates(["id"]).select(*cols)


def ingest_events(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = events_for_table(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start(sink)


# ---------------------------------------------------------------- item mart


def enrich_items_stream(
    stream: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame, users: DataFrame
) -> DataFrame:
    """Distinct streamed items joined to the stock, centre and account lookups (stream-static joins)."""
    items = stream.dropDuplicates(["id"]).select(
        *[F.col(c).cast("double").alias(c) if c == "sale_price" else F.col(c) for c in enrichment.ITEM_COLUMNS]
    )
    enriched = enrichment.with_stock(items, inventory_items, distribution_centers).join(
        enrichment.account_lookup(users), "user_id", "left"
    )
    return enriched.select(*enrichment.MART_COLUMNS)


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


# ---------------------------------------------------------------- customer statistics


# Number of hash buckets the item log is partitioned into, by account id.
LOG_BUCKETS = 64


def log_bucket(user_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(user_id), F.lit(LOG_BUCKETS)).cast("int")


def customer_stats_batch(users: DataFrame, log_root: str, stats_root: str):
    """A ``foreachBatch`` function that upserts per-customer order statistics.

    Each batch appends its items to an item log partitioned by a hash bucket of
    the account id, then recomputes the touched customers from their buckets of
    the log (de-duplicated by id) and publishes the stats table as a new
    version: untouched customers are carried over unchanged.
    A replayed batch appends copies that the de-duplication ignores and
    recomputes the same customers, so replays change nothing.
    """
    accounts = users.select(F.col("id").alias("user_id"), "email")

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("_bucket", log_bucket(F.col("user_id"))).write.mode("append") \
            .partitionBy("_bucket").parquet(log_root)
        touched = batch.select("user_id").distinct().join(accounts, "user_id", "inner").select("email").distinct()
        touched_accounts = users.join(touched, "email", "left_semi")
        touched_ids = touched_accounts.select(F.col("id").alias("user_id"))
        # At most LOG_BUCKETS numbers: the log partitions this batch has to reread.
        buckets = [r[0] for r in touched_ids.select(log_bucket(F.col("user_id"))).distinct().collect()]
        log = spark.read.parquet(log_root).where(F.col("_bucket").isin(buckets)).drop("_bucket")
        items = log.dropDuplicates(["id"]).join(touched_ids, "user_id", "left_semi")
        fresh = customers.customer_order_stats(items, touched_accounts)
        try:
            current = publish.read_current(spark, stats_root)
            merged = current.join(touched, "email", "left_anti").unionByName(fresh)
        except FileNotFoundError:
            merged = fresh
        publish.publish(merged, stats_root)

    return run


def customer_stats_stream(stream: DataFrame, users: DataFrame, log_root: str, stats_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(customer_stats_batch(users, log_root, stats_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- status counts


def status_counts_stream(stream: DataFrame, counts_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running counts per status over distinct items; each batch publishes counts and shares."""
    counts = stream.dropDuplicates(["id"]).groupBy("status").agg(F.count(F.lit(1)).alias("count"))

    def run(batch: DataFrame, epoch_id: int) -> None:
        # The complete-mode batch holds one row per status: the whole, small counts table.
        # It is stored first, since every read of the batch itself goes through the state again.
        counted = materialize(batch)
        total = counted.agg(F.sum("count").alias("_total"))
        out = attach_scalars(counted, total).select(
            "status", "count", (F.col("count") / F.col("_total")).alias("share")
        )
        publish.publish(out, counts_root)

    writer = counts.writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
