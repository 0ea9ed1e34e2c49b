"""Caller-written SQL over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.tables import ShopTables


def run_sql(spark: SparkSession, tables: ShopTables, query: str, names: list[str] | None = None) -> DataFrame:
    """Register the shop tables as temporary views under their own names and run ``query``.

    The result is a lazy DataFrame planned by Catalyst like any other, so filters
    and column selections in the text reach the Parquet scans.
    """
    tables.register_views(names)
    return spark.sql(query)
