"""Exact quantiles and row numbers, where values or rows are many, repeated or missing."""

import numpy as np
import pandas as pd
import pytest

from mixlab.operators import quantiles
from mixlab.operators.quantiles import exact_quantiles, quantiles_near


@pytest.mark.parametrize("most", [5, 1 << 17])
def test_quantiles_equal_numpy(spark, most):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=3000)
    tied = np.where(rng.random(3000) < 0.6, 1.5, spread)
    rows = [(float(a), float(b), None) for a, b in zip(spread, tied)] + [(float("nan"), None, None)] * 7
    df = spark.createDataFrame(rows, "spread double, tied double, none double").repartition(6)
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = exact_quantiles(df, ["spread", "tied", "none"], shares, most)
    assert got["spread"] == pytest.approx(np.quantile(spread, shares), rel=1e-12)
    assert got["tied"] == pytest.approx(np.quantile(tied, shares), rel=1e-12)
    assert got["none"] == [None] * 5


@pytest.mark.parametrize("most", [5, 1 << 17])
def test_quantiles_gather_no_column_in_one_buffer(spark, monkeypatch, most):
    for name in ("percentile", "percentile_approx", "collect_list"):
        monkeypatch.delattr(quantiles.F, name)
    values = [-1e300, -2.5, -0.0, 5e-324, 1e-310, 0.1, 0.30000000000000004, 0.3, 7.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    shares = [i / 9 for i in range(10)]
    assert exact_quantiles(df, ["v"], shares, most)["v"] == pytest.approx(sorted(values), rel=1e-12)


@pytest.mark.parametrize("seen", [[0.0, 1.0], [0.4, 0.6], [5.0, 6.0], [0.5], [float("nan")]])
def test_a_sample_never_changes_a_quantile(spark, seen):
    values = np.random.default_rng(8).random((2, 4000)).round(3)
    df = spark.createDataFrame([tuple(map(float, pair)) for pair in values.T], "a double, b double")
    sample, shares = pd.DataFrame({"a": seen * 500, "b": seen * 500}), (0.25, 0.5, 0.75)
    for columns in (["a"], ["a", "b"]):
        got = quantiles_near(df, columns, shares, sample)
        for c, own in zip(columns, values):
            assert got[c] == pytest.approx(np.quantile(own, shares), rel=1e-12)


def test_a_good_sample_finds_quartiles_in_one_pass(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("cast(id % 1000 as double) / 10 AS v")
    sample = quantiles.value_sample(df, ["v"], 5)
    for name in ("_held", "_narrowed"):
        monkeypatch.delattr(quantiles, name)
    assert quantiles_near(df, ["v"], (0.25, 0.75), sample)["v"] == pytest.approx([24.975, 74.925])
