"""Segmentation fits: fixed-point invariants, planted clusters, PCA and storage round trips."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.operators import customers
from shopsight.operators import segmentation as seg
from shopsight.plans import runs
from tests.compare import tables_dir


def check_fixed_point(points_df, cols, centres):
    pts = np.array([[r[c] for c in cols] for r in points_df.select(*cols).collect()], dtype=float)
    c = np.array(centres, dtype=float)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for k in range(len(c)):
        members = pts[nearest == k]
        if len(members):
            assert np.allclose(members.mean(axis=0), c[k], rtol=1e-6, atol=1e-9)
    distinct = len({tuple(p) for p in pts})
    assert len(set(nearest)) == min(len(c), distinct)
    return float(d.min(axis=1).sum())


def test_planted_clusters_recovered(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    data = np.vstack([c + rng.normal(scale=0.3, size=(200, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in data], "a double, b double")
    found, sizes, inertia = seg.fit_kmeans(df, ["a", "b"], 3)
    assert sorted(sizes) == [200, 200, 200]
    assert np.allclose(sorted(map(tuple, np.round(found))), sorted(map(tuple, centres)))
    assert inertia == pytest.approx(check_fixed_point(df, ["a", "b"], found), rel=1e-9)


@pytest.fixture(scope="module")
def mart(spark):
    return runs.customer_mart(spark, tables_dir("sf0.01"), include_history=False)


def test_loyalty_fit_is_a_fixed_point(spark, mart):
    model = seg.fit_loyalty_model(mart)
    train, cols, _ = seg.loyalty_training(mart)
    inertia = check_fixed_point(train, cols, model.centres)
    assert model.inertia == pytest.approx(inertia, rel=1e-9)
    assert model.k == 11 and sorted(model.labels) == list(range(11))
    assert model.centres == sorted(model.centres)


def test_order_value_fit_in_pca_space(spark, mart):
    model = seg.fit_order_value_model(mart)
    train, cols, _m, comps, rank = seg.order_value_training(mart)
    assert 1 <= rank <= 3 and len(model.components) == rank
    check_fixed_point(train, cols, model.centres)
    comps = np.array(comps)
    assert np.allclose(comps @ comps.T, np.eye(4), atol=1e-9)
    assert all(row[np.argmax(np.abs(row))] > 0 for row in comps)
    values = [seg.original_units(model, c)[2] for c in model.centres]
    assert values == sorted(values)


def test_segments_follow_cohorts(spark, mart):
    loyalty, order_value = seg.fit_loyalty_model(mart), seg.fit_order_value_model(mart)
    out = seg.segment_customers(mart, loyalty, order_value)
    rows = out.select("n_orders", "loyalty_segment", "order_value_segment").collect()
    for r in rows:
        if r.n_orders == 0:
            assert (r.loyalty_segment, r.order_value_segment) == ("Never Ordered", None)
        elif r.n_orders == 1:
            assert (r.loyalty_segment, r.order_value_segment) == ("One-Off Purchasers", None)
        else:
            assert r.loyalty_segment in set(loyalty.labels.values())
    again = seg.segment_customers(out, loyalty, order_value)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_kmodes_cost_decreases_with_k(spark, mart):
    from shopsight.operators import kmodes

    sweep = {r.k: r.cost for r in kmodes.kmodes_sweep(seg.repeat_buyers(mart), ks=(1, 2, 4)).collect()}
    assert sweep[1] >= sweep[2] >= sweep[4]


def test_kmodes_end_at_settled_modes(spark, monkeypatch):
    """An assignment that moves the first mode on by one value at a time is followed to its end."""
    from shopsight.operators import kmodes

    def following(_, modes):
        return F.when(F.col("step") == f"{min(int(modes[0][0]) + 1, 24):02}", 0).otherwise(1)

    monkeypatch.setattr(kmodes, "_initial_modes", lambda *_: [["00"], ["00"]])
    monkeypatch.setattr(kmodes, "_assign", following)
    rows = spark.createDataFrame([(f"{n:02}",) for n in range(25)], "step string").coalesce(1)
    modes, _, iterations = kmodes.fit_kmodes(rows, 2, ["step"])
    assert modes == [["24"], ["00"]] and iterations == 25
