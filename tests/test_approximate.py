"""Approximate reports stay within their stated error against exact computations."""

import pytest
from pyspark.sql import functions as F

from shopsight.plans import runs
from tests.compare import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    d = tables_dir(folder)
    t = runs._tables(spark, d)
    est = {(r.table_name, r.column_name): r.distinct_estimate for r in runs.approx_distinct_profile(spark, d).collect()}
    assert len(est) == 24
    for (table, column), value in est.items():
        exact = t.get(table).agg(F.count_distinct(column)).collect()[0][0]
        assert abs(value - exact) <= 0.05 * exact, (table, column, value, exact)


def test_approximate_quartiles_are_values_near_their_rank(spark):
    d = tables_dir("sf0.01")
    mart = runs.customer_mart(spark, d, include_history=False)
    exact = {r.column_name: r for r in runs.describe_features(spark, d).collect()}
    approx = {r.column_name: r for r in runs.approx_describe_features(spark, d).collect()}
    for name, a in approx.items():
        e = exact[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a.mean == pytest.approx(e.mean, rel=1e-9) and (a.std is None) == (e.std is None)
        if not a["count"]:
            continue
        values = sorted(r[0] for r in mart.where(F.col(name).isNotNull()).select(F.col(name).cast("double")).collect())
        n = len(values)
        for p, q in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            assert q in values
            ranks = [i for i, v in enumerate(values) if v == q]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (name, p)
