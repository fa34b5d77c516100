"""Profiling statistics: summaries, histograms, densities, correlations, PCA.

Per-column statistics read the table once in a long (column_name, value)
layout and aggregate by column: partial aggregation leaves one row per column
(or column pair) and partition before a tiny shuffle, and the generated code
stays small however many columns are profiled. Only per-column constants
reach the Spark driver; per-row outputs (density grid, projections) stay distributed.
"""

import math
from dataclasses import dataclass
from typing import Dict, List

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.distributions import f_upper_p, t_two_sided_p
from mixlab.functions.numeric import clip, null_nan
from mixlab.operators.clean import quartile_fences
from mixlab.operators.quantiles import exact_quantiles
from mixlab.operators.features import derive_features

SUMMARY_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def profile_table(df: DataFrame, keep=("test_id",)) -> DataFrame:
    """Profile columns (base, label, three derived ratios/sums) with NaN as NULL."""
    derived = derive_features(df)
    cols = [F.col(k) for k in keep if k in df.columns]
    return derived.select(*cols, *[null_nan(c).alias(c) for c in profile.PROFILE])


def long_values(df: DataFrame, columns: List[str]) -> DataFrame:
    """One (column_name, v) row per column and input row, NaN as NULL.

    Per-column statistics group this by column_name: partial aggregation leaves
    one row per column and partition before the (tiny) shuffle.
    """
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), null_nan(c).alias("v")) for c in columns])))


def describe_columns(df: DataFrame, columns=None, approx_accuracy: int = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    Quartiles are exact and linearly interpolated, or from ``percentile_approx``
    with the given accuracy (rank error at most n / accuracy).
    """
    columns = columns or profile.PROFILE
    v = F.col("v")
    if approx_accuracy:
        q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), approx_accuracy)
    else:
        exact = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
        by_column = F.create_map(*[part for c, q in exact.items() for part in (F.lit(c), F.array(*[F.lit(x).cast("double") for x in q]))])
        q = by_column[F.first("column_name")]
    stats = long_values(df, columns).groupBy("column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
        F.col("min").cast("double"),
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        F.col("max").cast("double"),
    )


def _column_stats(df: DataFrame, columns: List[str]) -> Dict[str, dict]:
    """n, min, max, sample std and quartiles per column (one aggregation, collected)."""
    v = F.col("v")
    rows = (
        long_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.count(v).alias("n"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.stddev_samp(v).alias("std"),
            F.avg(v).alias("mean"),
            F.stddev_pop(v).alias("std_pop"),
        )
        .collect()
    )
    quartiles = exact_quantiles(df, columns, (0.25, 0.75))
    out = {}
    for r in rows:
        q1, q3 = quartiles[r["column_name"]]
        out[r["column_name"]] = {
            "n": int(r["n"]),
            "min": r["min"],
            "max": r["max"],
            "std": r["std"],
            "mean": r["mean"],
            "std_pop": r["std_pop"],
            "q1": q1,
            "q3": q3,
        }
    for c in columns:
        out.setdefault(c, {"n": 0, "min": None, "max": None, "std": None, "mean": None, "std_pop": None, "q1": None, "q3": None})
    return out


def histogram_bins(stats: dict) -> dict:
    """Bin count and edges of one column: the smaller of Sturges' and Freedman-Diaconis' widths."""
    n, lo, hi = stats["n"], stats["min"], stats["max"]
    if n == 0:
        return None
    rng = hi - lo
    if rng == 0:
        return {"k": 1, "lo": lo - 0.5, "hi": hi + 0.5, "constant": True}
    sturges = rng / (math.log2(n) + 1.0)
    fd = 2.0 * (stats["q3"] - stats["q1"]) * n ** (-1.0 / 3.0)
    width = min(sturges, fd) if fd > 0 else sturges
    k = max(1, int(math.ceil(rng / width)))
    return {"k": k, "lo": lo, "hi": hi, "constant": False}


def histogram(df: DataFrame, columns=None) -> DataFrame:
    """Equal-width bin counts per column, empty bins included; last bin closed."""
    spark = df.sparkSession
    columns = columns or profile.PROFILE
    stats = _column_stats(df, columns)
    bins = {c: histogram_bins(stats[c]) for c in columns}
    bins = {c: b for c, b in bins.items() if b is not None}
    schema = "column_name string, bin_no int, lo double, hi double, count bigint"
    if not bins:
        return spark.createDataFrame([], schema)
    params = spark.createDataFrame(
        [(c, b["k"], b["lo"], b["hi"], b["constant"]) for c, b in bins.items()],
        "column_name string, k int, lo double, hi double, constant boolean",
    )
    # One parameter row per profiled column: a fixed, tiny table.
    values = long_values(df, list(bins)).filter(F.col("v").isNotNull()).join(F.broadcast(params), "column_name")
    step = (F.col("hi") - F.col("lo")) / F.col("k")

    def edge(i):
        return F.when(i == F.col("k"), F.col("hi")).otherwise(F.col("lo") + i.cast("double") * step)

    guess = F.least(
        F.greatest(F.floor((F.col("v") - F.col("lo")) * F.col("k") / (F.col("hi") - F.col("lo"))).cast("int"), F.lit(0)),
        F.col("k") - 1,
    )
    located = values.withColumn("g", F.when(F.col("constant"), F.lit(0)).otherwise(guess))
    located = located.withColumn("g", F.when(F.col("v") < edge(F.col("g")), F.col("g") - 1).otherwise(F.col("g")))
    located = located.withColumn(
        "bin",
        F.when(
            ~F.col("constant") & (F.col("v") >= edge(F.col("g") + 1)) & (F.col("g") < F.col("k") - 1), F.col("g") + 1
        ).otherwise(F.col("g")),
    )
    counts = located.groupBy("column_name", "bin").count()
    grid_rows = [(c, b["k"], b["lo"], b["hi"], b["constant"]) for c, b in bins.items()]
    grid = spark.createDataFrame(grid_rows, "column_name string, k int, lo double, hi double, constant boolean")
    grid = grid.select(
        "column_name", "k", "lo", "hi", "constant", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin")
    )
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    grid = grid.select(
        "column_name",
        "bin",
        (F.col("bin") + 1).alias("bin_no"),
        (F.col("lo") + F.col("bin").cast("double") * step).alias("b_lo"),
        F.when(F.col("bin") + 1 == F.col("k"), F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * step)
        .alias("b_hi"),
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin_no").cast("int"),
        F.col("b_lo").alias("lo"),
        F.col("b_hi").alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_curve(df: DataFrame, columns=None, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an evenly spaced grid.

    Bandwidth b = s * n^(-1/5) (s the sample std); the grid spans
    [min - 3b, max + 3b]. Distinct values are counted first (partial
    aggregation), then each distinct value adds its weighted kernel to every
    grid point; the sums are aggregated per grid point.
    """
    spark = df.sparkSession
    columns = columns or profile.PROFILE
    v = F.col("v")
    basic = long_values(df, columns).groupBy("column_name").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("std")
    ).collect()
    stats = {r["column_name"]: r.asDict() for r in basic}
    params = []
    for c in columns:
        s = stats.get(c)
        if s is None or s["n"] < 2 or not s["std"]:
            continue
        b = s["std"] * s["n"] ** (-0.2)
        params.append((c, s["n"], b, s["min"] - 3 * b, s["max"] + 3 * b))
    schema = "column_name string, point_no int, x double, density double"
    if not params:
        return spark.createDataFrame([], schema)
    wanted = [p[0] for p in params]
    values = (
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), null_nan(c).alias("v")) for c in wanted])))
        .filter(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    pdf = spark.createDataFrame(params, "column_name string, n long, b double, g_lo double, g_hi double")
    # One parameter row per profiled column: a fixed, tiny table.
    joined = values.join(F.broadcast(pdf), "column_name")
    step = (F.col("g_hi") - F.col("g_lo")) / F.lit(points - 1)
    grid_x = F.when(F.col("p") == points - 1, F.col("g_hi")).otherwise(F.col("g_lo") + F.col("p").cast("double") * step)
    # Kernel terms beyond 39 bandwidths underflow to exactly 0.0, so each value
    # only visits the grid points within that reach.
    reach = F.lit(39.0) * F.col("b")
    first = F.greatest(F.ceil((F.col("v") - reach - F.col("g_lo")) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("v") + reach - F.col("g_lo")) / step), F.lit(points - 1)).cast("int")
    expanded = joined.select(
        "column_name", "w", "v", "b", "g_lo", "g_hi", F.explode(F.sequence(first, F.greatest(first, last))).alias("p")
    ).filter(F.col("p") <= F.lit(points - 1))
    expanded = expanded.withColumn("x", grid_x)
    kernel = F.col("w") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.col("b") * F.col("b")))
    summed = expanded.groupBy("column_name", "p").agg(F.sum(kernel).alias("k"))
    grid = pdf.select("column_name", "n", "b", "g_lo", "g_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("p"))
    full = grid.join(summed, ["column_name", "p"], "left").withColumn("x", grid_x)
    return full.select(
        "column_name",
        (F.col("p") + 1).cast("int").alias("point_no"),
        "x",
        (F.coalesce(F.col("k"), F.lit(0.0)) / (F.col("n") * F.col("b") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def pattern_moments(df: DataFrame, columns: List[str]):
    """Moment sums per missing-value pattern, in one aggregation.

    Rows are grouped by which columns are present (a bit mask); per pattern the
    count, the sums and all pairwise product sums of mean-shifted values are
    aggregated with partial aggregation. There are at most 2^k patterns and in
    practice a handful, so the result is tiny; pairwise-complete moments of any
    column pair are sums over the patterns holding both columns.
    """
    shift_row = df.agg(*[F.avg(null_nan(c)).alias(c) for c in columns]).collect()[0]
    shift = {c: (shift_row[c] or 0.0) for c in columns}
    vals = {c: null_nan(c) - F.lit(shift[c]) for c in columns}
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(null_nan(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    z = {c: F.coalesce(vals[c], F.lit(0.0)) for c in columns}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(z[c]).alias(f"s{i}") for i, c in enumerate(columns)]
    for i, c in enumerate(columns):
        aggs += [F.min(null_nan(c)).alias(f"low{i}"), F.max(null_nan(c)).alias(f"high{i}")]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.sum(z[a] * z[columns[j]]).alias(f"p{i}_{j}"))
    rows = df.groupBy(mask.alias("mask")).agg(*aggs).collect()
    return rows


def pairwise_correlations(rows, columns):
    """n and r for every ordered column pair from pattern moment rows."""
    k = len(columns)
    out = {}
    for i in range(k):
        for j in range(k):
            lo, hi = min(i, j), max(i, j)
            n = sa = sb = saa = sbb = sab = 0.0
            bits = (1 << i) | (1 << j)
            for r in rows:
                if r["mask"] & bits != bits:
                    continue
                n += r["n"]
                sa += r[f"s{i}"]
                sb += r[f"s{j}"]
                saa += r[f"p{i}_{i}"]
                sbb += r[f"p{j}_{j}"]
                sab += r[f"p{lo}_{hi}"]
            r_ab = None
            shared = [r for r in rows if r["mask"] & bits == bits]
            varies = all(len({r[f"{end}{c}"] for r in shared for end in ("low", "high")}) > 1 for c in (i, j))
            if n >= 2 and varies:
                cxx = saa - sa * sa / n
                cyy = sbb - sb * sb / n
                cxy = sab - sa * sb / n
                if cxx > 0 and cyy > 0:
                    r_ab = max(-1.0, min(1.0, cxy / math.sqrt(cxx * cyy)))
            out[(columns[i], columns[j])] = (int(n), r_ab)
    return out


def correlation_matrix(df: DataFrame, columns=None) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values exist.

    One pass aggregates moment sums per missing-value pattern (see
    ``pattern_moments``); r is NULL with fewer than 2 pairs or a constant column.
    """
    spark = df.sparkSession
    columns = columns or profile.PROFILE
    pairs = pairwise_correlations(pattern_moments(df, columns), columns)
    rows = [(a, b, r, n) for (a, b), (n, r) in pairs.items()]
    return spark.createDataFrame(rows, "col_a string, col_b string, r double, n_pairs bigint")


def rank_target_correlations(corr: DataFrame, target: str = profile.LABEL) -> DataFrame:
    """Features ranked by signed and by absolute correlation with the target."""
    rows = corr.filter((F.col("col_b") == target) & (F.col("col_a") != target) & F.col("r").isNotNull())
    # One row per profiled feature: ranking them needs no partitioning.
    return rows.select(
        F.col("col_a").alias("feature"),
        "r",
        F.row_number().over(Window.orderBy(F.col("r").desc(), F.col("col_a"))).cast("int").alias("rank"),
        F.row_number().over(Window.orderBy(F.abs("r").desc(), F.col("col_a"))).cast("int").alias("abs_rank"),
    )


def zscore_outlier_counts(df: DataFrame, columns=None, threshold: float = 3.0) -> DataFrame:
    """Per column, values more than ``threshold`` population std from the mean."""
    spark = df.sparkSession
    columns = columns or profile.PROFILE
    v = F.col("v")
    moments = long_values(df, columns).groupBy("column_name").agg(
        F.avg(v).alias("m"), F.stddev_pop(v).alias("s")
    )
    # One moments row per profiled column: a fixed, tiny table.
    counts = (
        long_values(df, columns)
        .join(F.broadcast(moments), "column_name")
        .groupBy("column_name")
        .agg(F.count_if((F.col("s") > 0) & (F.abs(v - F.col("m")) / F.col("s") > threshold)).alias("outliers"))
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers")
    )


def notebook_table(df: DataFrame, columns=None, keep=("test_id",)) -> DataFrame:
    """Exploration input: complete rows, each column clipped at its 1.5 IQR fences."""
    columns = columns or profile.PROFILE
    complete = profile_table(df, keep).dropna(subset=columns)
    fences = quartile_fences(complete, columns, profile.NOTEBOOK_FENCE_FACTOR)
    exprs = {}
    for c in columns:
        lo, hi = fences[c]
        exprs[c] = clip(F.col(c), lo, hi) if lo is not None else F.col(c)
    return complete.withColumns(exprs)


def f_scores(nb: DataFrame, features=None, target: str = profile.LABEL) -> DataFrame:
    """Univariate F statistic and p-value of each feature against the target, ranked."""
    spark = nb.sparkSession
    features = features or [c for c in profile.PROFILE if c != target]
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"), F.col(target).alias("y")) for c in features]
    rows = (
        nb.select(F.inline(F.array(*entries)))
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
        .collect()
    )
    by_feature = {r["feature"]: r for r in rows}
    out = []
    for c in features:
        f = p = None
        row = by_feature.get(c)
        if row is not None:
            n, sxx, syy, sxy = int(row["n"]), row["sxx"], row["syy"], row["sxy"]
            if n > 2 and sxx and syy:
                r = sxy / math.sqrt(sxx * syy)
                r2 = min(r * r, 1.0)
                f = float("inf") if r2 >= 1.0 else r2 / (1.0 - r2) * (n - 2)
                p = f_upper_p(f, 1.0, n - 2.0)
        out.append((c, f, p))
    scores = spark.createDataFrame(out, "feature string, f double, p_value double")
    # One row per feature: ranking them needs no partitioning.
    order = [F.col("f").isNull(), F.col("f").desc(), F.col("feature")]
    return scores.select("feature", "f", "p_value", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


@dataclass
class PcaFit:
    features: List[str]
    means: List[float]
    scales: List[float]
    loadings: np.ndarray  # features x components, sign-fixed
    variance_ratio: np.ndarray


def standardized(features, means, scales):
    return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in zip(features, means, scales)]


def fit_pca(nb: DataFrame, features=None) -> PcaFit:
    """Principal components of the standardised features (Spark ML PCA).

    Standardisation uses the mean and population std (1 when 0). Each
    component's largest absolute loading is made positive.
    """
    features = features or [c for c in profile.PROFILE if c != profile.LABEL]
    stats = _column_stats(nb, features)
    means = [float(stats[c]["mean"]) for c in features]
    scales = [float(stats[c]["std_pop"]) or 1.0 for c in features]
    z = nb.select(*standardized(features, means, scales))
    vec = VectorAssembler(inputCols=features, outputCol="z").transform(z)
    model = PCA(k=len(features), inputCol="z", outputCol="pcs").fit(vec)
    pc = np.array(model.pc.toArray(), dtype=float, copy=True)
    var = np.asarray(model.explainedVariance.toArray(), dtype=float)
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    total = var.sum()
    ratio = var / total if total > 0 else var
    return PcaFit(features, means, scales, pc, ratio)


def pca_table(spark, fit: PcaFit) -> DataFrame:
    rows = []
    for j in range(fit.loadings.shape[1]):
        for i, f in enumerate(fit.features):
            rows.append((j + 1, f, float(fit.loadings[i, j]), float(fit.variance_ratio[j])))
    return spark.createDataFrame(rows, "pc int, feature string, loading double, variance_ratio double")


def pca_project(nb: DataFrame, fit: PcaFit, keep=("test_id",)) -> DataFrame:
    """Per-row scores on the first two components, as generated column arithmetic."""
    z = {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(fit.features, fit.means, fit.scales)}

    def score(j):
        total = F.lit(0.0)
        for i, c in enumerate(fit.features):
            total = total + z[c] * F.lit(float(fit.loadings[i, j]))
        return total

    return nb.select(*[F.col(k) for k in keep], score(0).alias("pc1"), score(1).alias("pc2"), F.col(profile.LABEL))


def cumulative_variance(pca: DataFrame) -> DataFrame:
    per_pc = pca.select("pc", "variance_ratio").distinct()
    # At most one row per feature reaches this window.
    w = Window.orderBy("pc").rowsBetween(Window.unboundedPreceding, 0)
    return per_pc.select("pc", "variance_ratio", F.sum("variance_ratio").over(w).alias("cumulative"))


def rank_loadings(pca: DataFrame, components=(1, 2)) -> DataFrame:
    rows = pca.filter(F.col("pc").isin(list(components)))
    w = Window.partitionBy("pc").orderBy(F.col("loading").desc(), F.col("feature"))
    return rows.select("pc", "feature", "loading", F.row_number().over(w).cast("int").alias("rank"))


def pearson_test(proj: DataFrame, x: str = "pc1", y: str = profile.LABEL) -> DataFrame:
    """r between two columns and its two-sided p-value under Student's t."""
    spark = proj.sparkSession
    row = proj.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
    ).collect()[0]
    n = int(row["n"])
    r = p = None
    if n >= 3 and row["sxx"] and row["syy"]:
        r = row["sxy"] / math.sqrt(row["sxx"] * row["syy"])
        r = max(-1.0, min(1.0, r))
        t = float("inf") if abs(r) >= 1.0 else r * math.sqrt((n - 2) / (1 - r * r))
        p = t_two_sided_p(t, n - 2.0)
    return spark.createDataFrame([(n, r, p)], "n bigint, r double, p_value double")
