"""Descriptive statistics over long (group, column, value) tables, built to scale.

``exact_quantiles`` gives the same answer as linear interpolation between
order statistics at position (n-1)*p, but never gathers a whole group in one
task.  It works in two passes:

1. One grouped aggregate computes each group's count and approximate quantiles
   just below and above every requested p (``percentile_approx`` with rank
   error at most n / accuracy).  Those two values bracket the exact order
   statistics.
2. Rows inside the bracket are counted per distinct value; rows below it
   collapse into one counter (map-side, in the same aggregate).  A running sum
   over that small table, a few times n / accuracy rows per group, finds
   the exact order statistics.

Moments (count, mean, sample deviation, min, max) are ordinary partial
aggregates.  Histograms follow NumPy's equal-width rule: edges are
``min + i * (max - min) / b``, bins are closed on the left, the last bin also
holds the maximum, and a constant column is widened by 0.5 each way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.sizing import broadcast_if_small, materialize

DEFAULT_ACCURACY = 10_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value; the keys appear once, from ``left``."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), drop_nulls: bool = True) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value double), keeping the ``keep`` columns."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    out = df.select(*keep, pairs.alias("_p")).select(*keep, "_p.column_name", "_p.value")
    return out.where(F.col("value").isNotNull()) if drop_nulls else out


def exact_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    value: str = "value",
    accuracy: int = DEFAULT_ACCURACY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact interpolated quantiles per group: one row per group with columns ``q0``, ``q1``, ...

    ``long`` holds non-NULL ``value`` rows; ``q<i>`` follow the order of ``probs``.
    Groups of at most ``2 * accuracy`` rows use Spark's exact ``percentile``,
    whose buffer is then bounded by that size.  Larger groups use the bracket
    method described in the module docstring; its margin covers both the
    approximation error (n / accuracy ranks) and the difference between the
    (n-1)*p and n*p rank conventions (at most 2 ranks).
    """
    group_cols = list(group_cols)
    probs = list(probs)
    small_limit = 2 * accuracy
    margin = 2.0 / accuracy + 4.0 / small_limit
    edges = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    index = {e: i for i, e in enumerate(edges)}
    stats = long.groupBy(*group_cols).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, edges, accuracy).alias("_b"),
        *extra_aggs,
    )
    # One row per group; stored so the size checks and both passes below reuse it.
    stats = materialize(stats)
    is_small = F.col("_n") <= F.lit(small_limit)

    small_groups = broadcast_if_small(stats.where(is_small).select(*group_cols))
    small = (
        join_on_keys(long, small_groups, group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.percentile(value, probs).alias("_q"))
        .select(*group_cols, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    )

    per_prob = []
    for i, p in enumerate(probs):
        lo = index[min(1.0, max(0.0, p - margin))]
        hi = index[min(1.0, max(0.0, p + margin))]
        pos = (F.col("_n") - 1) * F.lit(p)
        per_prob.append(
            F.struct(
                F.lit(i).alias("_qi"),
                F.col("_b")[lo].alias("_lo"),
                F.col("_b")[hi].alias("_hi"),
                F.floor(pos).cast("long").alias("_r0"),
                F.ceil(pos).cast("long").alias("_r1"),
                (pos - F.floor(pos)).alias("_frac"),
            )
        )
    bounds = (
        stats.where(~is_small)
        .select(*group_cols, F.explode(F.array(*per_prob)).alias("_x"))
        .select(*group_cols, "_x.*")
    )
    below = F.lit(float("-inf"))
    candidates = (
        join_on_keys(long, broadcast_if_small(bounds), group_cols, "inner")
        .where(F.col(value) <= F.col("_hi"))
        .select(*group_cols, "_qi", "_r0", "_r1", "_frac",
                F.when(F.col(value) < F.col("_lo"), below).otherwise(F.col(value)).alias("_v"))
        .groupBy(*group_cols, "_qi", "_r0", "_r1", "_frac", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*group_cols, "_qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))

    def at(rank: str) -> Column:
        hit = (F.col("_prev") <= F.col(rank)) & (F.col(rank) < F.col("_cum"))
        return F.max(F.when(hit, F.col("_v")))

    picked = ranked.groupBy(*group_cols, "_qi").agg(
        at("_r0").alias("_v0"), at("_r1").alias("_v1"), F.first("_frac").alias("_frac")
    )
    picked = picked.withColumn("_q", F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    large = (
        picked.groupBy(*group_cols)
        .agg(*[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))])
    )
    quantiles = small.unionByName(large)
    if not extra_aggs:
        return quantiles
    extra = stats.drop("_n", "_b")
    return join_on_keys(extra, quantiles, group_cols, "left")






def describe_long(
    long: DataFrame,
    group_cols: Sequence[str],
    all_groups: DataFrame | None = None,
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per group of a long table.

    ``all_groups`` lists groups to report even when they have no value (count 0,
    NULL statistics).
    """
    group_cols = list(group_cols)
    v = F.col("value")
    moment_aggs = [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if exact:
        out = exact_quantiles(long, group_cols, QUARTILES, accuracy=accuracy, extra_aggs=moment_aggs)
    else:
        agg = long.groupBy(*group_cols).agg(
            *moment_aggs, F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q")
        )
        out = agg.select(*group_cols, *[c for c in agg.columns if c not in group_cols and c != "_q"],
                         *[F.col("_q")[i].alias(f"q{i}") for i in range(len(QUARTILES))])
    if all_groups is not None:
        out = join_on_keys(all_groups.select(*group_cols), out, group_cols, "left")
    return out.select(
        *group_cols,
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def describe(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per column of ``df``: count, mean, std, min, quartiles and max over non-NULL values."""
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    long = to_long(df, columns)
    if exact:
        long = materialize(long)
    return describe_long(long, ["column_name"], all_groups=names, exact=exact, accuracy=accuracy)


# ---------------------------------------------------------------- histograms


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``value`` over [lo, hi], matching edge comparisons exactly."""
    width = (hi - lo) / F.lit(bins)

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * width)

    guess = F.least(F.greatest(F.floor((value - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    lowered = F.when(value < edge(guess), guess - 1).otherwise(guess)
    raised = F.when((value >= edge(lowered + 1)) & (lowered < F.lit(bins - 1)), lowered + 1).otherwise(lowered)
    return raised + 1


def histogram_ranges(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the histogram span: [min, max], widened by 0.5 each way for a constant column."""
    r = long.groupBy(*group_cols).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    const = F.col("_min") == F.col("_max")
    return r.select(
        *group_cols,
        F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )


def histogram(long: DataFrame, group_cols: Sequence[str], bins: int) -> DataFrame:
    """Equal-width bin counts per group, empty bins included: group cols, bin, lower, upper, count."""
    group_cols = list(group_cols)
    ranges = histogram_ranges(long, group_cols)
    binned = long.join(broadcast_if_small(ranges), group_cols, "inner").select(
        *group_cols, bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = ranges.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        *group_cols,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1).cast("double") * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin").cast("double") * width)
        .alias("upper"),
    )
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


# ---------------------------------------------------------------- correlation


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations of all ordered pairs of ``columns``, in one aggregate.

    NULL when fewer than two complete pairs or a feature is constant on them.
    """
    columns = list(columns)
    exprs, entries = [], []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
            tag = f"{i}_{j}"
            exprs += [
                F.regr_count(cy, cx).alias(f"n{tag}"),
                F.regr_sxy(cy, cx).alias(f"sxy{tag}"),
                F.regr_sxx(cy, cx).alias(f"sxx{tag}"),
                F.regr_syy(cy, cx).alias(f"syy{tag}"),
            ]
    agg = df.agg(*exprs)
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = min(i, j), max(i, j)
            tag = f"{a}_{b}"
            sxx, syy, sxy = F.col(f"sxx{tag}"), F.col(f"syy{tag}"), F.col(f"sxy{tag}")
            defined = (F.col(f"n{tag}") >= 2) & (sxx > 0) & (syy > 0)
            value = F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
            entries.append(
                F.struct(
                    F.lit(x).alias("feature_x"),
                    F.lit(y).alias("feature_y"),
                    F.col(f"n{tag}").cast("long").alias("pairs"),
                    F.when(defined, F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0))).alias("correlation"),
                )
            )
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
