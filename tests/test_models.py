"""Model fits checked against NumPy solutions of the same objectives, plus split, folds and persistence."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators import models, scoring
from mixlab.plans.lab_tests import engineered
from mixlab.sources.tables import mix_tests


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return engineered(mix_tests(spark, small_dir)).cache()


def standardized_matrix(rows):
    pdf = rows.select("test_id", profile.LABEL, *profile.FEATURES).toPandas().sort_values("test_id")
    x = pdf[profile.FEATURES].astype(float)
    med = x.median()
    x = x.fillna(med)
    sd = x.std(ddof=0).replace(0, 1.0)
    z = ((x - x.mean()) / sd).to_numpy()
    return pdf, z, pdf[profile.LABEL].to_numpy()


def predictions(model, rows):
    out = scoring.raw_prediction(rows.select("test_id", profile.LABEL, *profile.FEATURES), model, "p")
    return out.toPandas().sort_values("test_id")["p"].to_numpy()


def test_least_squares_laws(rows):
    model = models.fit_linear(rows)
    pdf, z, y = standardized_matrix(rows)
    p = predictions(model, rows)
    e = y - p
    assert abs(e.sum()) < 1e-6 * len(y) * max(1.0, abs(y).max())
    assert np.abs(z.T @ e).max() < 1e-4 * len(y)
    ref, *_ = np.linalg.lstsq(np.c_[np.ones(len(y)), z], y, rcond=None)
    assert np.allclose(p, np.c_[np.ones(len(y)), z] @ ref, atol=1e-4)


def test_ridge_matches_closed_form(rows):
    alpha = profile.RIDGE_ALPHA
    model = models.fit_ridge(rows, alpha)
    pdf, z, y = standardized_matrix(rows)
    zc = z - z.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    ref = y.mean() + zc @ w
    assert np.allclose(predictions(model, rows), ref, rtol=1e-3, atol=1e-3)


def lasso_objective(z, y, w, b, alpha):
    r = y - z @ w - b
    return (r @ r) / (2 * len(y)) + alpha * np.abs(w).sum()


def coordinate_descent(z, y, alpha, iters=20000):
    n, k = z.shape
    w = np.zeros(k)
    b = y.mean()
    zc = z - z.mean(axis=0)
    yc = y - y.mean()
    col = (zc ** 2).sum(axis=0) / n
    for _ in range(iters):
        w_old = w.copy()
        for j in range(k):
            if col[j] == 0:
                continue
            r = yc - zc @ w + zc[:, j] * w[j]
            rho = zc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / col[j]
        if np.abs(w - w_old).max() < 1e-12:
            break
    b = y.mean() - z.mean(axis=0) @ w
    return w, b


def test_lasso_reaches_the_minimum(rows):
    alpha = profile.LASSO_ALPHA
    model = models.fit_lasso(rows, alpha)
    pdf, z, y = standardized_matrix(rows)
    w, b = coordinate_descent(z, y, alpha)
    best = lasso_objective(z, y, w, b, alpha)
    p = predictions(model, rows)
    # Recover the fitted objective from predictions: least squares on z fixes the coefficients.
    lr = model.stages[-1]
    w_s = lr.coefficients.toArray()
    got = lasso_objective(z, y, w_s, lr.intercept, alpha)
    assert got <= best * (1 + 1e-6) + 1e-9
    assert np.allclose(p, z @ w + b, rtol=1e-3, atol=1e-3)


def test_split_is_deterministic_and_near_share(spark, rows):
    a = models.split_parts(rows).select("test_id", "part")
    b = models.split_parts(rows.repartition(7)).select("test_id", "part")
    assert sorted(a.collect()) == sorted(b.collect())
    big = spark.range(200000).withColumnRenamed("id", "test_id")
    share = models.split_parts(big).filter(F.col("part") == "test").count() / 200000
    assert abs(share - profile.TEST_SHARE) < 0.01


def test_saved_model_scores_identically(spark, rows, tmp_path):
    model = models.fit_linear(rows)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert np.array_equal(predictions(model, rows), predictions(loaded, rows))


def test_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "Cement double")
    medians, _, _, missing = models.median_and_scale(df, ["Cement"])
    assert medians["Cement"] == 2.5 and missing["Cement"] == 1


def fixed_model(expr="30.0"):
    """A stand-in regressor: a constant or linear formula over the feature columns."""
    return SQLTransformer(statement=f"SELECT *, CAST({expr} AS DOUBLE) AS prediction FROM __THIS__")


def test_guarded_prediction_zeroes_invalid_mixes(spark):
    schema = "test_id long, " + ", ".join(f"{c} double" for c in profile.BASE + ["Strength"])
    df = spark.createDataFrame([(1, 540.0, 0.0, 0.0, 0.0, 2.5, 1040.0, 676.0, 28.0, 40.0)], schema)
    m = fixed_model()
    assert scoring.predict_clipped(df, m).first().Predicted_Strength == 30.0
    assert scoring.predict_guarded(df, m).first().predicted_strength == 0.0
    neg = scoring.predict_clipped(df, fixed_model("-4.0")).first().Predicted_Strength
    assert neg == 0.0


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "Strength double, Predicted_Strength double")
    r = scoring.regression_metrics(df).first()
    assert r.rmse == pytest.approx(1.154701, abs=1e-6)
    assert r.mae == pytest.approx(0.666667, abs=1e-6)
    assert r.r2 == pytest.approx(-1.0)
    assert r.n_samples == 3


def test_error_by_source_hand_case(spark):
    df = spark.createDataFrame(
        [("a", 10.0, 8.0), ("a", 10.0, 12.0), ("b", 5.0, 5.0)], "Source string, Strength double, Predicted_Strength double"
    )
    got = {r.Source: r for r in scoring.error_by_source(df).collect()}
    assert got["a"].n == 2 and got["a"].rmse == pytest.approx(2.0) and got["a"].mae == pytest.approx(2.0)
    assert got["a"].bias == pytest.approx(0.0) and got["b"].rmse == 0.0
