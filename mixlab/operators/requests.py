"""Request-sample operators shared by batch and streaming scoring.

All of them are narrow, per-row projections, so they apply unchanged to a
streaming DataFrame; only the per-request summaries group, and a request is
one bounded body.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators import rules, scoring
from mixlab.operators.features import derive_absent_features

SCORED_COLUMNS = ["request_id", "sample_no", *profile.DERIVED, "valid", "warnings", "predicted_strength"]


def audit_samples(accepted: DataFrame) -> DataFrame:
    """Scoring-time features, critical rules and plausibility warnings (critical first)."""
    featured = derive_absent_features(accepted)
    checked = rules.business_rules(featured)
    return checked.withColumn("warnings", F.concat(F.col("critical"), rules.audit_column(featured.columns)))


def score_samples(accepted: DataFrame, model) -> DataFrame:
    """Guarded prediction of accepted samples: floored at 0 and rounded to 3 decimals when valid, else 0."""
    audited = audit_samples(accepted)
    scored = scoring.raw_prediction(audited, model, "__p")
    floored = scoring.floor_zero("__p")
    return scored.withColumn("__q", F.when(F.col("valid"), floored).otherwise(F.lit(0.0))).withColumn(
        "predicted_strength", F.when(F.col("valid"), F.bround(floored, 3)).otherwise(F.lit(0.0))
    )


def audit_stream_rows(contract: DataFrame) -> DataFrame:
    """Every sample with its contract outcome; warnings for accepted samples, NULL for rejected."""
    audited = audit_samples(contract)
    return audited.select(
        "request_id",
        "sample_no",
        "accepted",
        "violations",
        F.when(F.col("accepted"), F.col("warnings")).alias("warnings"),
    )


def evaluate_requests(scored: DataFrame) -> DataFrame:
    """Per /evaluate request: n, RMSE, MAE and R2 of unrounded guarded predictions, rounded to 3 decimals."""
    evals = scored.filter(F.col("endpoint") == "/evaluate")
    agg = evals.groupBy("request_id").agg(*scoring.metric_aggs("true_strength", "__q"))
    done = scoring.finish_metrics(agg)
    return done.select(
        "request_id",
        F.col("n_samples").cast("long"),
        F.bround("rmse", 3).alias("rmse"),
        F.bround("mae", 3).alias("mae"),
        F.bround("r2", 3).alias("r2"),
    )


def flatten_warnings(audited: DataFrame) -> DataFrame:
    """One row per warning element with its position, and the request's total count."""
    per_request = Window.partitionBy("request_id")
    counted = audited.withColumn("n_warnings", F.sum(F.size("warnings")).over(per_request).cast("long"))
    return counted.select(
        "request_id", "sample_no", F.posexplode("warnings").alias("position", "warning"), "n_warnings"
    ).select("request_id", "sample_no", F.col("position").cast("int"), "warning", "n_warnings")


def warnings_by_row(audited: DataFrame) -> DataFrame:
    """Flagged samples with 1-based line numbers, joined messages, flagged and total counts."""
    per_request = Window.partitionBy("request_id")
    counted = audited.withColumns(
        {
            "flagged": F.count_if(F.size("warnings") > 0).over(per_request).cast("long"),
            "total": F.count(F.lit(1)).over(per_request).cast("long"),
        }
    )
    return counted.filter(F.size("warnings") > 0).select(
        "request_id",
        (F.col("sample_no") + 1).cast("int").alias("line_no"),
        F.array_join("warnings", " | ").alias("messages"),
        "flagged",
        "total",
    )


def usage_rows(requests: DataFrame) -> DataFrame:
    """One usage-log row per request: API calls are the 'API' user, an absent address is 'Unknown'."""
    return requests.select(
        F.col("request_id").alias("id"),
        F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz")).alias("timestamp"),
        "endpoint",
        F.when(F.col("user_id") == "API", "API").otherwise("Dashboard").alias("user_type"),
        F.coalesce(F.col("client_ip"), F.lit("Unknown")).alias("ip_address"),
        "user_id",
    )
