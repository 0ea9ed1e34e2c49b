"""Size checks that guard broadcasts and other single-task decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is ever broadcast by a size check.
DEFAULT_BROADCAST_ROWS = 100_000


class TooLargeError(ValueError):
    """A table expected to be small turned out larger than its allowed bound."""


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else return it unchanged.

    The check runs one cheap count job (``limit(max_rows + 1)``), so a large
    input is never fully counted; beyond the bound the join falls back to a
    shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def require_at_most(df: DataFrame, max_rows: int, what: str) -> int:
    """Count ``df`` and fail when it exceeds ``max_rows``; used before collecting parameters."""
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise TooLargeError(f"{what}: more than {max_rows} rows")
    return n


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row of ``df``.

    ``one_row`` must be a global aggregate, which has exactly one row; it is
    broadcast, so ``df`` is not shuffled.
    """
    return df.crossJoin(F.broadcast(one_row))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it from there.

    Used before work that passes over the same input several times (exact
    quantiles, clustering, the mart's three aggregates), so the upstream plan
    runs once and its lineage is cut.  The folder is shared storage named by
    ``spark.checkpoint.dir``, so a lost executor does not lose the data, and
    later reads get Parquet column pruning and filter pushdown.
    """
    from shopsight.session import scratch_path

    path = scratch_path(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
