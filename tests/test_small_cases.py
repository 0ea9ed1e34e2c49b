"""Edge cases of the expressions, statistics and models, on tiny inputs made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopsight.functions import stats
from shopsight.functions.expressions import days_floored, days_truncated, normalize_country, round_half_away
from shopsight.operators import segmentation as seg


def test_day_counts_truncate_and_floor(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 1, 2, 12), datetime(2023, 1, 1)), (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 3))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(days_truncated("a", "b").alias("t"), days_floored("a", "b").alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.t, r.f) for r in rows] == [(-1, -2), (1, 1)]


def test_rounding_halves_away_from_zero(spark):
    rows = spark.createDataFrame([(2.5,), (2.4999,), (-2.5,), (0.707,)], "x double").select(
        round_half_away("x").alias("r")).collect()
    assert [r.r for r in rows] == [3, 2, -3, 1]


def test_country_aliases_exact(spark):
    rows = spark.createDataFrame([("España",), ("españa",), ("Deutschland",), (None,), ("Brasil",)], "c string") \
        .select(normalize_country("c").alias("c")).collect()
    assert [r.c for r in rows] == ["Spain", "españa", "Germany", None, "Brasil"]


def test_describe_quartiles_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    rows = {r.column_name: r for r in stats.describe(df, ["x", "c"]).collect()}
    x = rows["x"]
    assert (x["count"], x.mean, x.p25, x.p50, x.p75, x["min"], x["max"]) == (4, 4.0, 1.75, 2.5, 4.75, 1.0, 10.0)
    assert x["std"] == pytest.approx(4.082483, abs=1e-6)
    corr = {(r.feature_x, r.feature_y): r.correlation for r in stats.correlation_matrix(df, ["x", "c"]).collect()}
    assert corr[("x", "c")] is None and corr[("c", "c")] is None and corr[("x", "x")] == 1.0


def test_histogram_edges_and_counts(spark):
    long = spark.createDataFrame([("x", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("k", 7.0), ("k", 7.0)],
                                 "column_name string, value double")
    rows = stats.histogram(long, ["column_name"], 3).orderBy("column_name", "bin").collect()
    x = [(r.lower, r.upper, r["count"]) for r in rows if r.column_name == "x"]
    assert x == [(1.0, 4.0, 3), (4.0, 7.0, 0), (7.0, 10.0, 1)]
    k = [(r.lower, r.upper, r["count"]) for r in rows if r.column_name == "k"]
    assert k[0][0] == 6.5 and k[-1][1] == 7.5 and sum(c for _, _, c in k) == 2


def test_robust_scaler(spark):
    df = spark.createDataFrame([(v, w) for v, w in zip([2, 2, 2, 2, 2, 9], [1, 2, 3, 10, 11, 12])], "a int, b int")
    medians, iqrs = seg.fit_robust_scaler(df, ["a", "b"])
    assert (medians, iqrs) == ([2.0, 6.5], [0.0, 8.5])
    scaled = [r[0] for r in df.select(seg.scale_columns(["a"], medians[:1], iqrs[:1])[0]).collect()]
    assert scaled == [0.0, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_nearest_centre_tie_goes_to_lower_id(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    rows = df.select(seg.nearest_centre([F.col("x")], [[10.0], [0.0]]).alias("c")).collect()
    assert [r.c for r in rows] == [0, None]


def test_minka_rank_recovers_planted_rank():
    import numpy as np

    rng = np.random.default_rng(0)
    for rank in (1, 2, 3):
        basis = rng.normal(size=(rank, 4))
        x = rng.normal(size=(5000, rank)) @ basis * 5 + rng.normal(size=(5000, 4)) * 0.1
        values = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
        assert seg.choose_rank(values, 5000) == rank


def test_segment_labels_from_centres():
    centres = [[2, 10], [2, 300], [2, 100], [3, 50], [3, 400], [3, 200], [5, 10], [6, 10], [9, 10], [12, 10],
               [30, 5]]
    labels = seg.loyalty_labels(centres)
    assert labels[0] == labels[3] == "New Repeat Customer (Low Days-to-Order)"
    assert labels[2] == "New Repeat Customer (Mid Days-to-Order)"
    assert {labels[i] for i in (5, 1, 4)} == {"New Repeat Customer (High Days-to-Order)"}
    assert [labels[i] for i in (6, 7, 8, 9, 10)] == ["Potential Loyal Customers"] * 2 + ["Loyal Customer"] * 2 + [
        "High-Frequency Loyal Customer"]
    ov = seg.order_value_labels([[1, 1, 30, 40], [3, 4, 40, 90], [1, 2, 60, 100], [1, 1, 90, 150]])
    assert ov == {1: "Ordering Multiple Mid-Value Items", 0: "Ordering Low Value",
                  2: "Ordering Mid-/High-Value Items", 3: "Ordering High Value Items"}
