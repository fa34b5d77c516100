"""Scoring with a fitted model, error metrics and residual diagnostics.

The model is any fitted Spark ML transformer that reads the twelve feature
columns and writes ``prediction`` (a ``PipelineModel`` from ``models``).
Scoring is a narrow projection; metrics are one aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import null_nan
from mixlab.operators.features import derive_absent_features
from mixlab.operators.models import PREDICTION
from mixlab.operators.rules import audit_column, business_rules


def raw_prediction(df: DataFrame, model, name: str = "__p") -> DataFrame:
    """Model output for each row; feature NaN is read as missing, absent features as missing."""
    present = [c for c in profile.FEATURES if c in df.columns]
    absent = [c for c in profile.FEATURES if c not in df.columns]
    prepared = df.withColumns({c: null_nan(c) for c in present}).withColumns(
        {c: F.lit(None).cast("double") for c in absent}
    )
    scored = model.transform(prepared)
    return scored.select(*df.columns, F.col(PREDICTION).alias(name))


def floor_zero(p) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p < 0, F.lit(0.0)).otherwise(p)


def predict_clipped(df: DataFrame, model, name: str = "Predicted_Strength") -> DataFrame:
    """Scoring-time features, model prediction floored at 0; no override, no rounding."""
    with_features = derive_absent_features(df)
    return raw_prediction(with_features, model).withColumn(name, floor_zero("__p")).drop("__p")


def predict_guarded(df: DataFrame, model) -> DataFrame:
    """As returned to API callers: invalid mixes get 0, others the floored prediction to 3 decimals."""
    scored = business_rules(predict_clipped(df, model))
    return scored.withColumn(
        "predicted_strength", F.when(F.col("valid"), F.bround("Predicted_Strength", 3)).otherwise(F.lit(0.0))
    )


def row_errors(df: DataFrame, model, label: str = profile.LABEL) -> DataFrame:
    """Labelled rows with features, warnings, prediction and absolute error."""
    labelled = df.filter(null_nan(label).isNotNull())
    scored = predict_clipped(labelled, model)
    scored = scored.withColumn("warnings", audit_column(scored.columns))
    return scored.withColumn("Absolute_Error", F.abs(F.col(label) - F.col("Predicted_Strength")))


def r2_expr(sse: Column, sst: Column, n: Column) -> Column:
    """1 - SSE/SST; 1 when both are 0, 0 when only SST is 0, NULL for n < 2."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when((sst == 0) & (sse == 0), F.lit(1.0))
        .when(sst == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def metric_aggs(y: str, q: str):
    e = F.col(y) - F.col(q)
    return [
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(e * e).alias("__sse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("__sst"),
    ]


def finish_metrics(agg: DataFrame) -> DataFrame:
    n = F.col("n_samples")
    return agg.select(
        "*",
        F.sqrt(F.col("__sse") / n).alias("rmse"),
        r2_expr(F.col("__sse"), F.col("__sst"), n).alias("r2"),
    ).drop("__sse", "__sst")


def regression_metrics(scored: DataFrame, y: str = profile.LABEL, q: str = "Predicted_Strength") -> DataFrame:
    """RMSE, MAE, R2 and n over the rows (one aggregation)."""
    out = finish_metrics(scored.agg(*metric_aggs(y, q)))
    return out.select("rmse", "mae", "r2", F.col("n_samples").cast("long"))


def mape(scored: DataFrame, y: str = profile.LABEL, q: str = "Predicted_Strength") -> DataFrame:
    """Mean absolute percentage error over rows with a non-zero label."""
    used = F.col(y) != 0
    return scored.agg(
        (F.lit(100.0) * F.avg(F.when(used, F.abs(F.col(y) - F.col(q)) / F.abs(F.col(y))))).alias("mape"),
        F.count_if(used).cast("long").alias("n_used"),
        F.count_if(F.col(y) == 0).cast("long").alias("n_skipped"),
    )


def residual_moments(scored: DataFrame, y: str = profile.LABEL, q: str = "Predicted_Strength") -> DataFrame:
    """Mean, population std, skewness and excess kurtosis of residuals label - prediction."""
    e = scored.select((F.col(y) - F.col(q)).alias("e"))
    m = e.agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("mean")).collect()[0]
    n, mean = int(m["n"]), m["mean"]
    spark = scored.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None)], "n bigint, mean double, std double, skewness double, kurtosis double")
    d = F.col("e") - F.lit(mean)
    c = e.agg(F.avg(d * d).alias("m2"), F.avg(d * d * d).alias("m3"), F.avg(d * d * d * d).alias("m4")).collect()[0]
    m2, m3, m4 = c["m2"], c["m3"], c["m4"]
    skew = kurt = None
    if m2 and m2 > 0:
        skew = m3 / m2 ** 1.5
        kurt = m4 / (m2 * m2) - 3.0
    return spark.createDataFrame(
        [(n, float(mean), math.sqrt(m2), skew, kurt)], "n bigint, mean double, std double, skewness double, kurtosis double"
    )


def residual_checks(scored: DataFrame, y: str = profile.LABEL, q: str = "Predicted_Strength") -> DataFrame:
    """Jarque-Bera normality, |residual| vs prediction correlation and the share of |z| > 3."""
    spark = scored.sparkSession
    mom = residual_moments(scored, y, q).collect()[0]
    n, mean, std, s, k = mom["n"], mom["mean"], mom["std"], mom["skewness"], mom["kurtosis"]
    jb = p = None
    if s is not None and k is not None:
        jb = n / 6.0 * (s * s + k * k / 4.0)
        p = math.exp(-jb / 2.0)
    e = F.col(y) - F.col(q)
    row = scored.agg(
        F.regr_sxy(F.abs(e), F.col(q)).alias("sxy"),
        F.regr_sxx(F.abs(e), F.col(q)).alias("sxx"),
        F.regr_syy(F.abs(e), F.col(q)).alias("syy"),
        F.count_if(F.lit(bool(std)) & (F.abs(e - F.lit(mean or 0.0)) / F.lit(std or 1.0) > 3)).alias("outliers"),
    ).collect()[0]
    r = None
    if row["sxx"] and row["syy"]:
        r = row["sxy"] / math.sqrt(row["sxx"] * row["syy"])
    outliers = int(row["outliers"] or 0)
    share = outliers / n if n else None
    return spark.createDataFrame(
        [(jb, p, r, outliers, share)], "jb double, normality_p double, variance_r double, outliers bigint, outlier_share double"
    )


def metric_drift(metrics: DataFrame, scores: DataFrame, model_name: str) -> DataFrame:
    """Current RMSE and R2 against a stored leaderboard row, with drift flags.

    ``metrics`` is the one-row output of ``regression_metrics``; no stored row
    for ``model_name`` gives no output.
    """
    spark = metrics.sparkSession
    schema = "model string, rmse double, r2 double, rmse_rise_pct double, r2_drop double, rise_over_cv_pct double, drifted boolean"
    stored = scores.filter(F.col("Model") == model_name).limit(1).collect()
    if not stored:
        return spark.createDataFrame([], schema)
    s = stored[0]
    rise = F.lit(100.0) * (F.col("rmse") - F.lit(s["RMSE"])) / F.lit(s["RMSE"])
    drop = F.lit(s["R2"]) - F.col("r2")
    over_cv = F.lit(100.0) * (F.col("rmse") - F.lit(s["CV_RMSE_Mean"])) / F.lit(s["CV_RMSE_Mean"])
    return metrics.select(
        F.lit(model_name).alias("model"),
        "rmse",
        "r2",
        rise.alias("rmse_rise_pct"),
        drop.alias("r2_drop"),
        over_cv.alias("rise_over_cv_pct"),
        F.coalesce((rise > profile.DRIFT_RMSE_RISE_PCT) | (drop > profile.DRIFT_R2_DROP), F.lit(False)).alias("drifted"),
    )


def error_by_source(scored: DataFrame, y: str = profile.LABEL, q: str = "Predicted_Strength", key: str = "Source") -> DataFrame:
    """Per lab: labelled rows, RMSE, MAE and mean residual (label - prediction), worst RMSE first.

    One aggregation grouped by lab; partial aggregation keeps a lab holding a
    large share of the rows from landing whole in one task.
    """
    e = F.col(y) - F.col(q)
    agg = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("__mse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias")
    )
    return agg.select(key, F.col("n").cast("long"), F.sqrt("__mse").alias("rmse"), "mae", "bias")
