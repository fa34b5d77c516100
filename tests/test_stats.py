"""Profiling statistics checked against NumPy computations on the same rows."""

import math

import numpy as np
import pytest

from mixlab import profile
from mixlab.functions.distributions import f_upper_p, t_two_sided_p
from mixlab.operators import stats
from mixlab.sources.tables import mix_tests


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return stats.profile_table(mix_tests(spark, small_dir)).cache()


@pytest.fixture(scope="module")
def frame(table):
    return table.toPandas()


def test_histogram_matches_numpy_auto_bins(table, frame):
    got = {}
    for r in stats.histogram(table).collect():
        got.setdefault(r.column_name, []).append((r.bin_no, r.lo, r.hi, r["count"]))
    for c in profile.PROFILE:
        x = frame[c].dropna().to_numpy(dtype=float)
        n, rng = len(x), x.max() - x.min()
        q75, q25 = np.percentile(x, [75, 25])
        sturges, fd = rng / (math.log2(n) + 1), 2 * (q75 - q25) * n ** (-1 / 3)
        k = max(1, math.ceil(rng / (min(sturges, fd) if fd > 0 else sturges))) if rng > 0 else 1
        counts, edges = np.histogram(x, bins=k, range=(x.min(), x.max()) if rng > 0 else (x.min() - 0.5, x.max() + 0.5))
        rows = sorted(got[c])
        assert [r[3] for r in rows] == counts.tolist(), c
        assert np.allclose([r[1] for r in rows], edges[:-1]) and np.isclose(rows[-1][2], edges[-1])


def test_density_matches_direct_sum(table, frame):
    rows = [r for r in stats.density_curve(table).collect() if r.column_name == "Cement"]
    x = frame["Cement"].dropna().to_numpy(dtype=float)
    n, s = len(x), x.std(ddof=1)
    b = s * n ** -0.2
    grid = np.linspace(x.min() - 3 * b, x.max() + 3 * b, 200)
    want = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * b * b)).sum(axis=1) / (n * b * math.sqrt(2 * math.pi))
    got = np.array([r.density for r in sorted(rows, key=lambda r: r.point_no)])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-15)


def test_pca_matches_eigen_decomposition(spark, small_dir):
    nb = stats.notebook_table(mix_tests(spark, small_dir))
    fit = stats.fit_pca(nb)
    feats = fit.features
    x = nb.select(*feats).toPandas().to_numpy(dtype=float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert np.allclose(fit.variance_ratio, vals / vals.sum(), atol=1e-9)
    for j in range(3):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(fit.loadings[:, j], v, atol=1e-6)


def test_tail_probabilities():
    # t = 2.228 with 10 degrees of freedom is the two-sided 5% point.
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert f_upper_p(2.228138851986 ** 2, 1, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_f_scores_order_and_values(spark, small_dir):
    nb = stats.notebook_table(mix_tests(spark, small_dir))
    pdf = nb.toPandas()
    rows = stats.f_scores(nb).orderBy("rank").collect()
    n = len(pdf)
    for r in rows:
        rr = np.corrcoef(pdf[r.feature], pdf[profile.LABEL])[0, 1]
        assert r.f == pytest.approx(rr * rr / (1 - rr * rr) * (n - 2), rel=1e-9)
    fs = [r.f for r in rows]
    assert fs == sorted(fs, reverse=True)


def test_correlation_matches_pairwise_numpy(table, frame):
    got = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(table).collect()}
    for a in ["Cement", "Water_Cement_Ratio", "Strength"]:
        for b in ["Age", "Binder", "FlyAsh"]:
            both = frame[[a, b]].dropna()
            want = np.corrcoef(both[a], both[b])[0, 1]
            assert got[(a, b)].n_pairs == len(both)
            assert got[(a, b)].r == pytest.approx(want, abs=1e-9)
            assert got[(b, a)].r == pytest.approx(want, abs=1e-9)
