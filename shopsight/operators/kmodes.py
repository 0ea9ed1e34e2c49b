"""k-modes clustering of customers on categorical attributes.

Each iteration assigns every row to the mode with the fewest mismatching
attributes (ties to the lowest cluster id) and recomputes each cluster's mode
attribute by attribute as its most frequent value (ties to the smallest
value).  Both steps are DataFrame operations: the assignment is a projection
against k literal modes, and the new modes come from one grouped count of
(cluster, attribute, value) triples.  Only the k modes reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.sizing import materialize

# Customer attributes clustered by default.
CATEGORICAL_FEATURES = ["gender", "country", "traffic_source", "fav_category"]
MISSING = "<missing>"


def _prepared(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(f).cast("string"), F.lit(MISSING)).alias(f) for f in features])


def _mismatches(features: Sequence[str], mode: Sequence[str]) -> Column:
    total = F.lit(0)
    for f, v in zip(features, mode):
        total = total + F.when(F.col(f) != F.lit(v), 1).otherwise(0)
    return total


def _assign(features: Sequence[str], modes: Sequence[Sequence[str]]) -> Column:
    options = [F.struct(_mismatches(features, m).alias("d"), F.lit(i).alias("i")) for i, m in enumerate(modes)]
    return F.array_min(F.array(*options)).getField("i")


def _initial_modes(rows: DataFrame, features: Sequence[str], k: int, seed: int) -> list[list[str]]:
    """k distinct attribute combinations with the smallest seeded hashes."""
    picks = (
        rows.distinct()
        .withColumn("_h", F.xxhash64(*[F.col(f) for f in features], F.lit(seed)))
        .orderBy("_h", *features)
        .limit(k)
        .collect()
    )
    return [[r[f] for f in features] for r in picks]


def fit_kmodes(df: DataFrame, k: int, features: Sequence[str] = CATEGORICAL_FEATURES, seed: int = 42,
               prepared: bool = False) -> tuple[list[list[str]], int, int]:
    """Modes, total mismatch cost and iterations run.  ``prepared`` marks input already from ``_prepared``.

    Without rows there are no modes.  Iterations end when the modes equal those of an earlier one, so ties cannot keep them going.
    """
    features = list(features)
    rows = df if prepared else materialize(_prepared(df, features))
    modes = _initial_modes(rows, features, k, seed)
    if not modes:
        return [], 0, 0
    iterations, seen = 0, []
    while modes not in seen:
        seen.append(modes)
        iterations += 1
        assigned = rows.select(*features, _assign(features, modes).alias("_c"))
        pairs = assigned.select(
            "_c", F.explode(F.array(*[F.struct(F.lit(i).alias("a"), F.col(f).alias("v"))
                                      for i, f in enumerate(features)])).alias("p")
        ).select("_c", "p.a", "p.v")
        counts = pairs.groupBy("_c", "a", "v").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("_c", "a").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("v").alias("v")))
                                             .alias("b")).collect()
        modes = [list(m) for m in modes]
        for r in best:
            modes[r["_c"]][r["a"]] = r["b"]["v"]
    total = rows.select(
        F.array_min(F.array(*[_mismatches(features, m) for m in modes])).alias("_d")
    ).agg(F.sum("_d")).collect()[0][0]
    return modes, int(total or 0), iterations


def kmodes_sweep(df: DataFrame, ks: Sequence[int] = tuple(range(2, 9)), features: Sequence[str] = CATEGORICAL_FEATURES,
                 seed: int = 42) -> DataFrame:
    """Cost per k, as the categorical branch of the model sweep (no silhouette)."""
    spark = df.sparkSession
    prepared = materialize(_prepared(df, list(features)))
    rows = []
    for k in ks:
        modes, cost, iterations = fit_kmodes(prepared, k, features, seed, prepared=True)
        rows.append((int(k), float(cost), iterations, [list(m) for m in modes]))
    return spark.createDataFrame(rows, "k int, cost double, iterations int, modes array<array<string>>")
