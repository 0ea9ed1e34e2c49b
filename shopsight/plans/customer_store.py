"""The customer mart as a stored table that is updated in place of being rebuilt.

Rows are dealt to buckets by a hash of the e-mail.  An update recomputes the customers that new
accounts or items touch, and writes their buckets only.  Layout of a store::

    <root>/rows/<version>/bucket=<n>/    the customers of a bucket, as written by one update
    <root>/buckets/                      published table that names the current version of each bucket

The change becomes visible when the table of buckets is published, so a stopped update leaves the
mart as it was.  Days of inactivity depend on the time of reading and are not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.expressions import days_truncated
from shopsight.functions.sizing import attach_scalars, broadcast_if_small, materialize
from shopsight.operators import customers
from shopsight.plans import publish
from shopsight.sources.tables import CUSTOMER_FEATURES

STORED = T.StructType([T.StructField("email", T.StringType()), *(f for f in CUSTOMER_FEATURES.fields if f.name != "inactive_days")])
BUCKET_TABLE = "bucket int, version string, buckets int, source string"


def touched_emails(all_users: DataFrame, new_users: DataFrame, new_items: DataFrame) -> DataFrame:
    """E-mails whose customer row can change: new accounts' addresses and the owners of new items."""
    owners = broadcast_if_small(materialize(new_items.select(F.col("user_id").alias("id")).distinct()))
    return new_users.select("email").unionByName(all_users.join(owners, "id").select("email")).distinct()


class CustomerStore:
    """A customer mart under ``root``.

    ``buckets`` counts for a new store: choose it so that a bucket is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions: dict[int, str] = {}
        self.buckets, self.source = buckets, ""
        if publish.published_versions(spark, f"{self.root}/buckets"):
            for r in publish.read_current(spark, f"{self.root}/buckets").collect():
                self.versions[r.bucket] = r.version
                self.buckets, self.source = r.buckets, r.source

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("email"), F.lit(self.buckets)).cast("int")

    def _stored(self, buckets: list[int]) -> DataFrame:
        paths = [f"{self.root}/rows/{self.versions[b]}/bucket={b}" for b in buckets if b in self.versions]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def _write(self, rows: DataFrame, source: str) -> None:
        version = publish.new_version()
        path = f"{self.root}/rows/{version}"
        rows.select(*STORED.fieldNames(), self._bucket().alias("bucket")).repartition("bucket").write.partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(T.StructType([*STORED.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        versions = self.versions | {r.bucket: version for r in written.select("bucket").distinct().collect()}
        table = self.spark.createDataFrame([(b, v, self.buckets, source) for b, v in sorted(versions.items())], BUCKET_TABLE)
        publish.publish(table.coalesce(1), f"{self.root}/buckets")
        self.versions, self.source = versions, source

    def read(self, as_of=None) -> DataFrame:
        """``email`` and all features; inactivity counts to ``as_of``, or to the latest order of all customers."""
        rows = self._stored(sorted(self.versions))
        if as_of is None:
            rows = attach_scalars(rows, rows.agg(F.max("last_order_timestamp").alias("__clock")))
        clock = F.col("__clock") if as_of is None else customers.resolve_clock(as_of)
        return rows.withColumn("inactive_days", days_truncated("last_order_timestamp", clock)).select("email", *CUSTOMER_FEATURES.fieldNames())

    def rebuild(self, users: DataFrame, items: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame, source: str = "") -> None:
        """Replace all customers by those of the given tables.

        ``source`` is the caller's note of what the mart now covers, kept for the next update.
        """
        self.versions = {}
        self._write(customers.customer_features(users, items, inventory_items, distribution_centers, keep_email=True), source)

    def merge(
        self, all_users: DataFrame, all_items: DataFrame, inventory_items: DataFrame, distribution_centers: DataFrame,
        new_users: DataFrame, new_items: DataFrame, source: str = "",
    ) -> None:
        """Bring the customers up to date that ``new_users`` and ``new_items`` touch; both are already in the full tables.

        They are recomputed from their whole history, so an item that arrives late for a stored order
        still counts, and merging the same rows again gives the same mart.
        """
        touched = materialize(touched_emails(all_users, new_users, new_items))
        buckets = [r.bucket for r in touched.select(self._bucket().alias("bucket")).distinct().collect()]
        few = broadcast_if_small(touched)
        users = materialize(all_users.join(few, "email", "left_semi"))
        items = all_items.join(broadcast_if_small(users.select(F.col("id").alias("user_id"))), "user_id", "left_semi")
        fresh = customers.customer_features(users, items, inventory_items, distribution_centers, keep_email=True)
        kept = self._stored(buckets).join(few, "email", "left_anti")
        self._write(kept.unionByName(fresh.select(*STORED.fieldNames())), source)
