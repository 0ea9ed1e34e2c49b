"""Results that depend on repeated points, date formats, empty strings, line breaks and a moving clock."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators import customers, profiling, segmentation


@pytest.fixture(scope="module")
def repeated(spark):
    draw = random.Random(21)
    spots = [(float(draw.randrange(40)), float(draw.randrange(40))) for _ in range(25)]
    rows = [x for i, x in enumerate(spots) for _ in range(3000 if i == 0 else 1 + i % 4)]
    return spark.createDataFrame(rows, "x double, y double"), len(set(spots))


@pytest.mark.parametrize("k", [11, 20, 40])
def test_fit_has_k_settled_centres(repeated, k):
    points, distinct = repeated
    centres, sizes, _cost = segmentation.fit_kmeans(points, ["x", "y"], k)
    assert len(centres) == min(k, distinct) and min(sizes) > 0
    rows = np.array(points.collect())
    nearest = ((rows[:, None] - np.array(centres)) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([rows[nearest == i].mean(axis=0) for i in range(len(centres))], centres)


def test_empty_string_is_a_distinct_value(spark):
    frame = spark.createDataFrame([("",), ("F",), ("M",), (None,), ("F",)], "g string")
    assert [r.distinct_estimate for r in profiling.approx_distinct(frame, "t", ["g"]).collect()] == [3]
