"""Sheets of any width read whole; constant columns and small samples give exact statistics."""

import numpy as np
import pytest

from mixlab import profile
from mixlab.operators import models, stats
from mixlab.sources.requests import scan_json_samples


def test_column_constant_over_the_shared_rows_has_no_correlation(spark):
    rows = [(0.1 + 0.2, float(i)) for i in range(9)] + [(7.0, None)]
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert got["a", "b"] is None and got["b", "b"] == pytest.approx(1)


def test_ridge_matches_the_closed_form_on_few_rows(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(12, len(profile.FEATURES))), rng.normal(size=12)
    frame = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], [*profile.FEATURES, profile.LABEL])
    got = [r.prediction for r in models.fit_ridge(frame, alpha=2.0).transform(frame).collect()]
    z = (x - x.mean(0)) / x.std(0)
    want = y.mean() + z @ np.linalg.solve(z.T @ z + 2.0 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    assert got == pytest.approx(want.tolist(), rel=1e-4)


def test_only_numbers_are_read_as_numbers(spark):
    """A made-up request body."""
    body = '{"samples": [{"Cement": "540", "Water": 150, "Age": "NaN"}, {"Cement": {"x": 1}, "Water": true, "Age": 2.8e1}]}'
    requests = spark.createDataFrame([(1, "/predict", None, body)], "request_id long, endpoint string, received_at timestamp, body string")
    rows = scan_json_samples(requests)[0].orderBy("sample_no").collect()
    assert [(r.Cement, r.Water, r.Age) for r in rows] == [(None, 150.0, None), (None, None, 28.0)]
    assert [r.present for r in rows] == [["Cement", "Water", "Age"]] * 2


def test_text_after_a_body_makes_it_unreadable(spark):
    """Made-up request bodies; only the first two are one JSON object each."""
    sample = '{"samples": [{"Cement": 540, "Water": 1.5e2}]}'
    bodies = [sample, f" {sample}\n", f"{sample} trailing", f"{sample}, {sample}", sample[:-1], f"[{sample}]", "", None]
    requests = spark.createDataFrame([(i, "/predict", None, b) for i, b in enumerate(bodies)], "request_id long, endpoint string, received_at timestamp, body string")
    samples, bad = scan_json_samples(requests)
    assert sorted((r.request_id, r.Cement, r.Water) for r in samples.collect()) == [(0, 540.0, 150.0), (1, 540.0, 150.0)]
    assert bad.count() == len(bodies) - 2
