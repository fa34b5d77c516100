"""Jobs over the typed lab measurements (``mix_tests``).

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected except small statistics.
"""

import logging
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import null_nan
from mixlab.operators import clean, features, labs, rules, stats
from mixlab.operators.numbering import number_rows as dense_numbers
from mixlab.session import scratch_path
from mixlab.sources.tables import mix_tests

LOG = logging.getLogger(__name__)

KEY_OUT = ["test_id", "Source"] + profile.BASE + [profile.LABEL]
CLIP_OUT = ["test_id"] + profile.BASE + [profile.LABEL]


def derive_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four training-time derived features of every lab test."""
    return features.derive_features(mix_tests(spark, data_dir)).select("test_id", *profile.DERIVED)


def derive_absent_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-time derived features (missing binder terms count as 0)."""
    return features.derive_absent_features(mix_tests(spark, data_dir)).select("test_id", *profile.DERIVED)


def audit_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausibility warnings of every lab test."""
    return rules.audit_warnings(mix_tests(spark, data_dir)).select("test_id", "warnings")


def implausible_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged lab tests with their derived features and the warning codes joined by '|'."""
    audited = rules.audit_warnings(mix_tests(spark, data_dir))
    return audited.filter(F.size("warnings") > 0).select(
        "test_id", "Source", *profile.DERIVED, F.array_join("warnings", "|").alias("codes")
    )


def audit_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each plausibility rule fires, with flagged and total row counts."""
    df = features.derive_absent_features(mix_tests(spark, data_dir))
    get = rules.filled_getter(df.columns)
    fired = [F.count_if(r.fires(get)).alias(f"r{i}") for i, r in enumerate(rules.AUDIT_RULES)]
    any_rule = F.lit(False)
    for r in rules.AUDIT_RULES:
        any_rule = any_rule | r.fires(get)
    wide = df.agg(*fired, F.count_if(any_rule).alias("flagged"), F.count(F.lit(1)).alias("total"))
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("rule_no"), F.lit(r.code).alias("code"), F.col(f"r{i}").alias("fired"))
            for i, r in enumerate(rules.AUDIT_RULES)
        ]
    )
    return wide.select(F.inline(rows), "flagged", "total").select(
        F.col("rule_no").cast("int"),
        "code",
        F.col("fired").cast("long"),
        F.col("flagged").cast("long").alias("flagged_rows"),
        F.col("total").cast("long").alias("total_rows"),
    )


def business_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.business_rules(mix_tests(spark, data_dir)).select("test_id", "valid", "critical")


def violation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.violation_counts(mix_tests(spark, data_dir))


def validate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_rows(mix_tests(spark, data_dir)).select("test_id", "valid", "errors")


def dedupe_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First test of each identical measurement, whichever lab reported it."""
    return clean.dedupe_keep_first(mix_tests(spark, data_dir)).select(*KEY_OUT)


def physical_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.physical_constraints(mix_tests(spark, data_dir)).select(*KEY_OUT)


def iqr_filter_job(spark: SparkSession, data_dir: str, column: str = "Cement", factor: float = 3.0) -> DataFrame:
    return clean.iqr_filter(mix_tests(spark, data_dir), column, factor).select(
        "test_id", "Source", null_nan(column).alias(column), null_nan(profile.LABEL).alias(profile.LABEL)
    )


def approx_iqr_filter_job(spark: SparkSession, data_dir: str, column: str = "Cement", factor: float = 3.0) -> DataFrame:
    return clean.approx_iqr_filter(mix_tests(spark, data_dir), column, factor).select(
        "test_id", null_nan(column).alias(column)
    )


def iqr_filter_sequential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = clean.nan_to_null(clean.prepare_for_fences(mix_tests(spark, data_dir)))
    return clean.iqr_filter_sequential(prepared).select(*KEY_OUT)


def clean_mixes_job(spark: SparkSession, data_dir: str, remove_outliers: bool = True, out_path: Optional[str] = None) -> DataFrame:
    """Cleaned lab tests, every mix_tests column; written and read back. Logs the columns with most missing values."""
    df = mix_tests(spark, data_dir)
    for row in clean.missing_profile(df).collect():
        LOG.info("missing values: %s", row.asDict())
    return _written(clean.clean_mixes(df, remove_outliers).select(*df.columns), "cleaned-tests", out_path)


def _written(df: DataFrame, name: str, to: Optional[str]) -> DataFrame:
    path = to or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iqr_clip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.iqr_clip(mix_tests(spark, data_dir)).select(
        *CLIP_OUT[:-1], null_nan(profile.LABEL).alias(profile.LABEL)
    )


def iqr_clip_notebook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.iqr_clip_notebook(mix_tests(spark, data_dir)).select(*CLIP_OUT)


def iqr_outlier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.iqr_outlier_counts(mix_tests(spark, data_dir))


def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.missing_profile(mix_tests(spark, data_dir))


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cleaning_funnel(mix_tests(spark, data_dir))


def engineered(df: DataFrame, order_col: str = "test_id") -> DataFrame:
    """Clean, clip base columns to fences of the cleaned rows, derive features from clipped values.

    Columns that neither these steps nor a model reads are dropped first: removing repeats sorts whole rows.
    """
    used = [c for c in df.columns if c in (order_col, "Source", *profile.BASE, profile.LABEL)]
    cleaned = clean.clean_mixes(df.select(*used), order_col=order_col)
    clipped = clean.iqr_clip(cleaned)
    return features.derive_features(clipped)


def engineer_features_job(spark: SparkSession, data_dir: str, out_path: Optional[str] = None) -> DataFrame:
    """The engineered training table built from typed lab tests; written and read back."""
    table = engineered(mix_tests(spark, data_dir)).select("test_id", "Source", *profile.BASE, profile.LABEL, *profile.DERIVED)
    return _written(table, "engineered-tests", out_path)


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_columns(stats.profile_table(mix_tests(spark, data_dir)))


def approx_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_columns(stats.profile_table(mix_tests(spark, data_dir)), approx_accuracy=1000)


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(stats.profile_table(mix_tests(spark, data_dir)))


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.density_curve(stats.profile_table(mix_tests(spark, data_dir)))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(stats.profile_table(mix_tests(spark, data_dir)))


def rank_target_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    corr = stats.correlation_matrix(stats.profile_table(mix_tests(spark, data_dir)))
    return stats.rank_target_correlations(corr)


def zscore_outlier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.zscore_outlier_counts(stats.profile_table(mix_tests(spark, data_dir)))


def f_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.f_scores(stats.notebook_table(mix_tests(spark, data_dir)))


def _pca(spark, data_dir):
    nb = stats.notebook_table(mix_tests(spark, data_dir)).cache()
    return nb, stats.fit_pca(nb)


def pca_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _pca(spark, data_dir)
    return stats.pca_table(spark, fit)


def pca_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nb, fit = _pca(spark, data_dir)
    return stats.pca_project(nb, fit)


def cumulative_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cumulative_variance(pca_fit_job(spark, data_dir))


def rank_loadings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rank_loadings(pca_fit_job(spark, data_dir))


def pearson_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_test(pca_project_job(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lab tests by test_id (a top-n: each partition keeps n rows)."""
    df = mix_tests(spark, data_dir)
    return df.orderBy("test_id").limit(n).select("test_id", "Source", "Cement", "Water", "Age", "Strength")


def number_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based position of every lab test row by test_id."""
    df = mix_tests(spark, data_dir).select("test_id")
    return dense_numbers(df, ["test_id"], "row_no").select("row_no", "test_id")


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per lab: volume, re-deliveries, missing labels, flags and survivors."""
    df = mix_tests(spark, data_dir)
    audited = rules.business_rules(rules.audit_warnings(df))
    per_source = audited.groupBy("Source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("test_id").alias("distinct_tests"),
        F.count_if(F.col(profile.LABEL).isNull() | F.isnan(profile.LABEL)).alias("missing_strength"),
        F.count_if(F.size("warnings") > 0).alias("flagged"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )
    kept = clean.clean_mixes(df).groupBy("Source").agg(F.count(F.lit(1)).alias("kept"))
    out = per_source.join(kept, "Source", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    return out.select(
        "Source",
        F.col("rows").cast("long"),
        F.col("distinct_tests").cast("long"),
        F.col("missing_strength").cast("long"),
        F.col("flagged").cast("long"),
        F.col("invalid").cast("long"),
        F.col("kept").cast("long"),
        F.try_divide(F.col("kept").cast("double"), F.col("distinct_tests")).alias("kept_share"),
    )


def cross_lab_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of labs, how many measurements one repeats from the other."""
    return labs.cross_lab_repeats(mix_tests(spark, data_dir))


def strength_gain_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median strength per lab and age band, and relative to the lab's strength at 28 days."""
    return labs.strength_gain_by_age(mix_tests(spark, data_dir))
