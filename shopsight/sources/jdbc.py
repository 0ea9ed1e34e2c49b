"""Moving tables to and from a relational database over JDBC.

Reads are split into parallel range queries on a numeric key: the key's
bounds come from one ``MIN``/``MAX`` query pushed to the database, then
``numPartitions`` tasks each read one slice, so no single task or the driver
pulls a whole table.  Writes go through ``df.write.jdbc`` in batches, one
connection per task; replacing a table writes a new table name first and is
swapped by the caller, so readers never see a half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Connection:
    """Where and how to connect: a JDBC URL plus driver properties (user, password, driver class)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def key_bounds(spark: SparkSession, conn: Connection, table: str, key: str) -> tuple[int, int] | None:
    """Smallest and largest key, computed by the database; None for an empty table."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(conn.url, query, properties=conn.properties).collect()[0]
    return None if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def read_table(spark: SparkSession, conn: Connection, table: str, key: str | None = None,
               partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """Read a table, in ``partitions`` parallel key ranges when ``key`` is given."""
    props = {**conn.properties, "fetchsize": str(fetch_size)}
    if key is None:
        return spark.read.jdbc(conn.url, table, properties=props)
    bounds = key_bounds(spark, conn, table, key)
    if bounds is None:
        return spark.read.jdbc(conn.url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(conn.url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=props)


def write_table(df: DataFrame, conn: Connection, table: str, mode: str = "errorifexists",
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``partitions`` caps concurrent connections to the database."""
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(conn.url, table, mode=mode, properties={**conn.properties, "batchsize": str(batch_size)})


def transfer_sources(spark: SparkSession, conn: Connection, tables: dict[str, str], out_dir: str) -> dict[str, str]:
    """Copy database tables (name -> key column) to Parquet files ``<out_dir>/<name>.parquet``."""
    written = {}
    for name, key in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        read_table(spark, conn, name, key).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
