"""Sweeps over kinds of clusterers, with equal points, few points and none."""

import tempfile

import numpy as np
import pytest

from shopsight.operators import clusterer_sweep as sweeps

SCHEMA = "a int, b int, x double, y double"


def points(spark, rows):
    return spark.createDataFrame([(a, b, a / 10, b / 10) for a, b in rows], SCHEMA)


def sweep(spark, rows, name, fit, ks, root=None):
    root = root or tempfile.mkdtemp(prefix="models-")
    out = sweeps.clusterer_sweep(points(spark, rows), ["a", "b"], ["x", "y"], name, fit, [{"n_clusters": k} for k in ks], root)
    assert out.columns == ["clusterer", "n_clusters", "labels", "silhouette_score", "error"]
    return {r.n_clusters: r for r in out.collect()}


@pytest.fixture(scope="module")
def blobs():
    draw = np.random.default_rng(1)
    return [tuple(int(v) for v in c + draw.normal(scale=6, size=2)) for c in ((0, 0), (100, 0), (0, 100)) for _ in range(60)]


@pytest.mark.parametrize("name,fit", [("kmeans", sweeps.kmeans), ("gaussian_mixture", sweeps.gaussian_mixture)])
def test_few_distinct_points(spark, name, fit):
    same = sweep(spark, [(5, 5)] * 30, name, fit, (2, 20))
    assert all(len(r.labels) == 1 and r.silhouette_score is None for r in same.values()) and set(same) == {2, 20}
    two = sweep(spark, [(5, 5)] * 500 + [(9, 5)], name, fit, (2, 6))
    assert all(len(r.labels) == 2 for r in two.values())
    none = sweep(spark, [], name, fit, (2, 3))
    assert [(r.labels, r.silhouette_score, r.error) for r in none.values()] == [([], None, None)] * 2
