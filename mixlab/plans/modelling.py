"""Model training, selection, persistence and scoring jobs.

Scoring jobs take a fitted model (any Spark ML transformer writing
``prediction`` from the twelve features). When none is given they fit the
least-squares pipeline on the engineered table of the same folder and reuse
it in the session for as long as the table stays the same.
"""

import warnings
from concurrent.futures import ThreadPoolExecutor
from typing import Dict, List, Optional, Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.text import model_style
from mixlab.operators import drift, models, scoring
from mixlab.operators.features import add_absent_base
from mixlab.operators.tuning import tune_boosted, tune_forest, unseen_fold_errors
from mixlab.plans.lab_tests import engineered
from mixlab.session import scratch_path
from mixlab.sources.tables import lab_sources, mix_tests, model_scores

_MODELS: Dict[tuple, PipelineModel] = {}


def engineered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered training table, persisted for the repeated passes of fitting."""
    return engineered(mix_tests(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def content_key(df: DataFrame) -> tuple:
    """A number of rows and a sum of row hashes that tell one content of a table from another."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())


def default_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Least-squares pipeline on the engineered table, fitted once per session and content of the lab tests."""
    key = (spark.sparkContext.applicationId, *content_key(mix_tests(spark, data_dir)))
    if key not in _MODELS:
        rows = engineered_rows(spark, data_dir)
        _MODELS[key] = models.fit_linear(rows)
        rows.unpersist()
    return _MODELS[key]


def _model(spark, data_dir, model):
    if model is None:
        return default_model(spark, data_dir)
    if isinstance(model, str):
        return PipelineModel.load(model)
    return model


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered rows with train/test part and fold, persisted for the repeated passes of tuning."""
    rows = models.fold_column(models.split_parts(engineered(mix_tests(spark, data_dir))))
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def tune(train: DataFrame, names: Sequence[str], forest_grid=None, boosted_grid=None, ridge_alphas=None, lasso_alphas=None) -> List[models.TuningResult]:
    """Cross-validated families, tuned side by side: while one waits for small jobs, others use the cores."""
    ways = {
        "linear": lambda: models.tune_linear(train),
        "ridge": lambda: models.tune_linear(train, "ridge", ridge_alphas or profile.RIDGE_ALPHAS),
        "lasso": lambda: models.tune_linear(train, "lasso", lasso_alphas or profile.LASSO_ALPHAS),
        "forest": lambda: tune_forest(train, forest_grid or profile.FOREST_GRID),
        "boosted": lambda: tune_boosted(train, boosted_grid or profile.BOOSTED_GRID),
    }
    with ThreadPoolExecutor(len(names)) as pool:
        return list(pool.map(lambda name: ways[name](), names))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled 75/25 train and test parts of the engineered rows (seeded hash of test_id)."""
    return models.split_parts(engineered(mix_tests(spark, data_dir))).select("test_id", "part")


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each model feature over the engineered rows and how many values it fills."""
    df = engineered(mix_tests(spark, data_dir))
    medians, _, _, missing = models.median_and_scale(df, profile.FEATURES)
    return spark.createDataFrame(
        [(c, medians[c], missing[c]) for c in profile.FEATURES], "feature string, median double, filled bigint"
    )


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std (1 when 0) of each median-filled model feature."""
    df = engineered(mix_tests(spark, data_dir))
    _, means, scales, _ = models.median_and_scale(df, profile.FEATURES)
    return spark.createDataFrame([(c, means[c], scales[c]) for c in profile.FEATURES], "feature string, mean double, scale double")


def _fitted_values(model, df: DataFrame) -> DataFrame:
    return scoring.raw_prediction(df.select("test_id", profile.LABEL, *profile.FEATURES), model, "prediction").select(
        "test_id", profile.LABEL, "prediction"
    )


def fit_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted values of every engineered row."""
    df = engineered_rows(spark, data_dir)
    return _fitted_values(models.fit_linear(df), df)


def fit_ridge_job(spark: SparkSession, data_dir: str, alpha: float = profile.RIDGE_ALPHA) -> DataFrame:
    df = engineered_rows(spark, data_dir)
    return _fitted_values(models.fit_ridge(df, alpha), df)


def fit_lasso_job(spark: SparkSession, data_dir: str, alpha: float = profile.LASSO_ALPHA) -> DataFrame:
    df = engineered_rows(spark, data_dir)
    return _fitted_values(models.fit_lasso(df, alpha), df)


def _tuned_test_predictions(spark, data_dir, name, **grids) -> DataFrame:
    rows = split_rows(spark, data_dir)
    (result,) = tune(rows.filter("part = 'train'"), [name], **grids)
    return _fitted_values(result.model, rows.filter("part = 'test'"))


def fit_random_forest_job(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Test-part predictions of the cross-validated random forest."""
    return _tuned_test_predictions(spark, data_dir, "forest", forest_grid=grid)


def fit_boosted_trees_job(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Test-part predictions of the cross-validated gradient-boosted trees."""
    return _tuned_test_predictions(spark, data_dir, "boosted", boosted_grid=grid)


def grid_search_cv_job(spark: SparkSession, data_dir: str, forest_grid=None, boosted_grid=None) -> DataFrame:
    """Mean and population std of the fold RMSEs of every grid point, winner per family."""
    rows = split_rows(spark, data_dir)
    out = [
        (res.family, labels, res.avg[i], res.std[i], i == res.best_index)
        for res in tune(rows.filter("part = 'train'"), ["linear", "forest", "boosted"], forest_grid, boosted_grid)
        for i, labels in enumerate(res.labels)
    ]
    rows.unpersist()
    return spark.createDataFrame(
        out, "family string, params map<string,string>, cv_rmse_mean double, cv_rmse_std double, chosen boolean"
    )


def _test_metrics(model, test: DataFrame):
    scored = scoring.raw_prediction(test.select(profile.LABEL, *profile.FEATURES), model, "q")
    return scoring.regression_metrics(scored, profile.LABEL, "q").collect()[0]


def train_select(spark: SparkSession, data_dir: str, forest_grid=None, boosted_grid=None, save_to: Optional[str] = None):
    """Tune and refit each family on the training part, pick the lowest test RMSE, save it.

    Returns the leaderboard DataFrame, the winning model and its saved path.
    """
    rows = split_rows(spark, data_dir)
    test = rows.filter("part = 'test'")
    results = []
    for res in tune(rows.filter("part = 'train'"), ["linear", "forest", "boosted"], forest_grid, boosted_grid):
        m = _test_metrics(res.model, test)
        results.append((res.family, m["rmse"], m["mae"], m["r2"], res.labels[res.best_index], res.model))
    rows.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][1], i))
    path = save_to or scratch_path(spark, "model")
    results[best][5].write().overwrite().save(path)
    board = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], i == best) for i, r in enumerate(results)],
        "model string, rmse double, mae double, r2 double, best_params map<string,string>, selected boolean",
    )
    return board, results[best][5], path


def train_select_model_job(spark: SparkSession, data_dir: str, forest_grid=None, boosted_grid=None) -> DataFrame:
    """Leaderboard of the tuned linear, forest and boosted models; the winner is saved."""
    board, _, _ = train_select(spark, data_dir, forest_grid, boosted_grid)
    return board


def model_roundtrip_job(spark: SparkSession, data_dir: str, forest_grid=None, boosted_grid=None) -> DataFrame:
    """Predictions of the winning model before saving and after reloading it."""
    _, model, path = train_select(spark, data_dir, forest_grid, boosted_grid)
    loaded = PipelineModel.load(path)
    df = engineered_rows(spark, data_dir).select("test_id", *profile.FEATURES)
    before = scoring.raw_prediction(df, model, "prediction_saved")
    after = scoring.raw_prediction(before, loaded, "prediction_loaded")
    return after.select("test_id", "prediction_saved", "prediction_loaded")


def model_comparison_job(spark: SparkSession, data_dir: str, forest_grid=None, boosted_grid=None,
                         ridge_alphas=None, lasso_alphas=None, out_path: Optional[str] = None) -> DataFrame:
    """Leaderboard of five families: test metrics, CV error, its spread and the gap; written and read back."""
    rows = split_rows(spark, data_dir)
    test = rows.filter("part = 'test'")
    names = {"linear": "LinearRegression", "ridge": "Ridge", "lasso": "Lasso", "forest": "RandomForest", "boosted": "BoostedTrees"}
    out = []
    for res in tune(rows.filter("part = 'train'"), list(names), forest_grid, boosted_grid, ridge_alphas, lasso_alphas):
        m = _test_metrics(res.model, test)
        cv_mean, cv_std = res.avg[res.best_index], res.std[res.best_index]
        alpha = res.labels[res.best_index].get("alpha")
        out.append((names[res.family], m["rmse"], m["mae"], m["r2"], cv_mean, cv_std, cv_mean - m["rmse"], float(alpha) if alpha else None))
    rows.unpersist()
    board = spark.createDataFrame(
        out,
        "Model string, RMSE double, MAE double, R2 double, CV_RMSE_Mean double, CV_RMSE_Std double, "
        "Generalization_Gap double, Best_Alpha double",
    )
    path = out_path or scratch_path(spark, "leaderboard")
    board.select("Model", *[F.bround(c, 3).alias(c) for c in board.columns[1:]]).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_clipped_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    m = _model(spark, data_dir, model)
    return scoring.predict_clipped(mix_tests(spark, data_dir), m).select("test_id", "Predicted_Strength")


def predict_guarded_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    m = _model(spark, data_dir, model)
    return scoring.predict_guarded(mix_tests(spark, data_dir), m).select("test_id", "valid", "predicted_strength")


def score_table_job(spark: SparkSession, data_dir: str, model=None, out_path: Optional[str] = None) -> DataFrame:
    """Every lab test with its floored prediction; the scored table is written and read back."""
    m = _model(spark, data_dir, model)
    df = mix_tests(spark, data_dir)
    scored = _score_untouched(df, m)
    path = out_path or scratch_path(spark, "scored")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("test_id", "Source", "Cement", "Water", "Age", "Strength", "Predicted_Strength")


def _score_untouched(df: DataFrame, model) -> DataFrame:
    """Input columns unchanged (NaN as NULL) plus the floored prediction of the scoring-time features."""
    from mixlab.operators.features import derive_absent_features

    with_features = derive_absent_features(df)
    scored = scoring.raw_prediction(with_features, model)
    return scored.select(*df.columns, scoring.floor_zero("__p").alias("Predicted_Strength"))


def row_errors_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    m = _model(spark, data_dir, model)
    return scoring.row_errors(mix_tests(spark, data_dir), m).select(
        "test_id", profile.LABEL, *profile.DERIVED, "warnings", "Predicted_Strength", "Absolute_Error"
    )


def regression_metrics_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return scoring.regression_metrics(row_errors_job(spark, data_dir, model))


def evaluate_table(spark: SparkSession, df: DataFrame, model, out_path: Optional[str] = None) -> DataFrame:
    """Evaluate a labelled table: per-row results written, overall metrics returned.

    The label is the first present of true_strength, strength, Strength; an
    absent base column is an error.
    """
    absent = [c for c in profile.BASE if c not in df.columns]
    if absent:
        raise ValueError(f"labelled table lacks base columns: {absent}")
    label = next((c for c in profile.LABEL_SPELLINGS if c in df.columns), None)
    if label is None:
        raise ValueError("labelled table has no strength column")
    if label != profile.LABEL:
        df = df.drop(profile.LABEL) if profile.LABEL in df.columns else df
        df = df.withColumnRenamed(label, profile.LABEL)
    errors = scoring.row_errors(df, model).persist(StorageLevel.MEMORY_AND_DISK)
    path = out_path or scratch_path(spark, "evaluation")
    errors.write.mode("overwrite").parquet(path)
    return scoring.regression_metrics(errors)


def evaluate_table_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return evaluate_table(spark, mix_tests(spark, data_dir), _model(spark, data_dir, model))


def mape_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return scoring.mape(row_errors_job(spark, data_dir, model))


def residual_moments_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return scoring.residual_moments(row_errors_job(spark, data_dir, model))


def residual_checks_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return scoring.residual_checks(row_errors_job(spark, data_dir, model))


def metric_drift_job(spark: SparkSession, data_dir: str, model=None, stored_model: str = "BoostedTrees") -> DataFrame:
    metrics = regression_metrics_job(spark, data_dir, model)
    return scoring.metric_drift(metrics, model_scores(spark, data_dir), stored_model)


def export_scored_csv_job(spark: SparkSession, data_dir: str, model=None, out_path: Optional[str] = None) -> DataFrame:
    """Write scored lab tests as comma CSV with a header; return file and row counts."""
    from mixlab.sources.csv import write_scored_csv

    m = _model(spark, data_dir, model)
    df = mix_tests(spark, data_dir)
    scored = _score_untouched(df, m)
    scored = _with_warnings(scored)
    path = out_path or scratch_path(spark, "scored-csv")
    return write_scored_csv(scored, path)


def _with_warnings(scored: DataFrame) -> DataFrame:
    """Add the plausibility warnings, computed on scoring-time features, keeping the input columns."""
    from mixlab.operators.features import derive_absent_features
    from mixlab.operators.rules import audit_column

    with_features = derive_absent_features(scored)
    return with_features.select(*scored.columns, audit_column(with_features.columns).alias("warnings"))


def error_by_source_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Model error per lab over labelled lab tests, to find labs the model serves badly."""
    errors = scoring.row_errors(mix_tests(spark, data_dir), _model(spark, data_dir, model))
    return scoring.error_by_source(errors)


def input_importance_job(spark: SparkSession, data_dir: str, model=None, seed: int = profile.SEED) -> DataFrame:
    """How much the model's error rises when the values of one input change places at random."""
    return drift.input_importance(mix_tests(spark, data_dir), _model(spark, data_dir, model), seed)


def unseen_lab_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per lab of boosted trees fitted on other labs only; a lab's fold follows its place in the catalogue."""
    sources = lab_sources(spark, data_dir).select(F.col("source_name").alias("Source"), F.pmod("source_rank", F.lit(profile.CV_FOLDS)).alias("fold"))
    rows = engineered(mix_tests(spark, data_dir)).join(sources, "Source", "left").fillna(0, ["fold"]).persist(StorageLevel.MEMORY_AND_DISK)
    return unseen_fold_errors(rows)


def score_foreign_table(spark: SparkSession, df: DataFrame, model, out_path: Optional[str] = None) -> DataFrame:
    """Any mix table with its floored predictions; the scored table is written and read back.

    Columns are matched by their names in the model's style (``fly_ash`` is ``FlyAsh``) and keep
    their own names. Base columns that the table lacks count as missing, with a warning.
    """
    names = {c: model_style(c) for c in df.columns}
    used = [c for c in df.columns if names[c] in profile.FEATURES]
    twice = {names[c] for c in used if [names[d] for d in used].count(names[c]) > 1}
    if twice:
        raise ValueError(f"several columns stand for {sorted(twice)}")
    absent = [c for c in profile.BASE if c not in names.values()]
    if absent:
        warnings.warn(f"scored without {absent}", stacklevel=2)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("__row")
    inputs = df.select(row, *[F.col(f"`{c}`").cast("double").alias(names[c]) for c in used])
    scored = scoring.predict_clipped(add_absent_base(inputs), model)
    path = out_path or scratch_path(spark, "scored")
    scored.select("__row.*", "Predicted_Strength").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
