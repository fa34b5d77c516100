"""Linear strength models on Spark ML: split, preprocessing, fitting, tuning.

Every fitted model is a ``PipelineModel`` of stock stages:
``SQLTransformer`` (median imputation and scaling with the fitted constants),
``VectorAssembler`` and a Spark ML regressor. It saves and reloads without
Python-side state and scores batches and streams alike.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import List, Optional, Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators.quantiles import exact_quantiles

FEATURE_VECTOR = "__features"
PREDICTION = "prediction"


def scaled_name(c: str) -> str:
    return f"__z_{c}"


def split_parts(df: DataFrame, key: str = "test_id", seed: int = profile.SEED, test_share: float = profile.TEST_SHARE) -> DataFrame:
    """Add ``part`` ('train' or 'test') from a seeded hash of ``key``.

    The choice depends only on the key and the seed, so reruns and any
    partitioning give the same split; the test share converges to ``test_share``.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("part", F.when(bucket < F.lit(int(test_share * 1_000_000)), "test").otherwise("train"))


def fold_column(df: DataFrame, key: str = "test_id", seed: int = profile.SEED, folds: int = profile.CV_FOLDS) -> DataFrame:
    """Add ``fold`` in [0, folds) from a seeded hash, independent of the train/test split hash."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), F.col(key), F.lit(seed)), F.lit(folds)).cast("int"))


def median_and_scale(df: DataFrame, features: List[str]):
    """Exact medians, then mean and population std of the median-filled values."""
    medians = {c: q[0] for c, q in exact_quantiles(df, features, (0.5,)).items()}
    filled = {c: F.coalesce(F.col(c), F.lit(medians[c])) if medians[c] is not None else F.col(c) for c in features}
    mom = df.agg(
        *[F.avg(filled[c]).alias(f"{c}__m") for c in features],
        *[F.stddev_pop(filled[c]).alias(f"{c}__s") for c in features],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__miss") for c in features],
    ).collect()[0]
    means = {c: (0.0 if mom[f"{c}__m"] is None else float(mom[f"{c}__m"])) for c in features}
    scales = {c: (1.0 if not mom[f"{c}__s"] else float(mom[f"{c}__s"])) for c in features}
    missing = {c: int(mom[f"{c}__miss"]) for c in features}
    return medians, means, scales, missing


def _literal(x: Optional[float]) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else repr(float(x)) + "D"


def preprocess_statement(features, medians, means, scales) -> str:
    """SQL of the fitted preprocessing: fill with the median, then centre and scale."""
    parts = []
    for c in features:
        filled = f"coalesce(`{c}`, {_literal(medians[c])})"
        parts.append(f"({filled} - {_literal(means[c])}) / {_literal(scales[c])} AS `{scaled_name(c)}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


class MedianScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing features with their median and standardise (population std, 1 when 0).

    ``fit`` returns a ``SQLTransformer`` holding the fitted constants.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        features = self.getInputCols()
        medians, means, scales, _ = median_and_scale(dataset, features)
        return SQLTransformer(statement=preprocess_statement(features, medians, means, scales))


def model_pipeline(regressor, features=None) -> Pipeline:
    features = features or profile.FEATURES
    return Pipeline(
        stages=[
            MedianScaler(inputCols=features),
            VectorAssembler(inputCols=[scaled_name(c) for c in features], outputCol=FEATURE_VECTOR, handleInvalid="keep"),
            regressor,
        ]
    )


def linear(label: str = profile.LABEL, reg: float = 0.0, l1: bool = False) -> LinearRegression:
    return LinearRegression(
        featuresCol=FEATURE_VECTOR,
        labelCol=label,
        predictionCol=PREDICTION,
        regParam=reg,
        elasticNetParam=1.0 if l1 else 0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    )


def ridge_reg_param(alpha: float, n: int, label_std: float) -> float:
    """Spark's regParam for the objective RSS + alpha * |w|^2 on standardised features.

    Spark minimises RSS / (2n) + regParam / 2 * |w|^2 after scaling the label
    by its std; the equivalent setting is alpha * std(y) / n.
    """
    return alpha * label_std / n


def lasso_reg_param(alpha: float, label_std: float) -> float:
    """Spark's regParam for RSS / (2n) + alpha * |w|_1 on standardised features.

    With ``standardization=False`` the L1 path (OWL-QN) minimises exactly this
    objective, so the setting is alpha itself; ``label_std`` is not needed.
    """
    return alpha


def label_stats(df: DataFrame, label: str = profile.LABEL):
    row = df.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(label).alias("s")).collect()[0]
    return int(row["n"]), float(row["s"] or 1.0)


def fit_linear(df: DataFrame, label: str = profile.LABEL) -> PipelineModel:
    return model_pipeline(linear(label)).fit(df)


def fit_ridge(df: DataFrame, alpha: float = profile.RIDGE_ALPHA, label: str = profile.LABEL) -> PipelineModel:
    n, s = label_stats(df, label)
    return model_pipeline(linear(label, ridge_reg_param(alpha, n, s))).fit(df)


def fit_lasso(df: DataFrame, alpha: float = profile.LASSO_ALPHA, label: str = profile.LABEL) -> PipelineModel:
    _, s = label_stats(df, label)
    return model_pipeline(linear(label, lasso_reg_param(alpha, s), l1=True)).fit(df)


@dataclass
class TuningResult:
    family: str
    labels: list
    avg: list
    std: list
    best_index: int
    model: PipelineModel


def tune_linear(train: DataFrame, name: str = "linear", alphas: Sequence[float] = (), label: str = profile.LABEL) -> TuningResult:
    """Cross-validated least squares, or ridge or lasso over some penalties.

    Folds come from the ``fold`` column, so they do not depend on partitioning.
    Preprocessing and the penalty's scale are taken from the rows a model is fitted on.
    The lowest mean fold RMSE wins (first on ties) and is refitted on all of ``train``;
    the spread is the population std of the fold RMSEs.
    """
    evaluator = RegressionEvaluator(labelCol=label, predictionCol=PREDICTION, metricName="rmse")
    fits = {"linear": lambda rows, _: fit_linear(rows, label), "ridge": lambda rows, a: fit_ridge(rows, a, label), "lasso": lambda rows, a: fit_lasso(rows, a, label)}
    points = list(alphas) or [None]

    def fold_error(task: tuple) -> float:
        alpha, k = task
        fitted = fits[name](train.filter(F.col("fold") != k), alpha)
        return evaluator.evaluate(fitted.transform(train.filter(F.col("fold") == k)))

    with ThreadPoolExecutor(4) as pool:
        errors = list(pool.map(fold_error, [(a, k) for a in points for k in range(profile.CV_FOLDS)]))
    avg, std, best = best_point(np.array(errors).reshape(len(points), -1))
    labels = [{"alpha": str(a)} if a is not None else {} for a in points]
    return TuningResult(name, labels, avg, std, best, fits[name](train, points[best]))


def best_point(errors: np.ndarray) -> tuple[List[float], List[float], int]:
    """Mean and population spread of each grid point's fold errors (a row each), and the first point with the least mean."""
    avg = errors.mean(axis=1).tolist()
    return avg, errors.std(axis=1).tolist(), avg.index(min(avg))
