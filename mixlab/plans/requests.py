"""Jobs over scoring requests (``score_requests``) and the usage log.

Side outputs (quarantined bodies, rejected samples, usage rows) are written
below the shared folder; the jobs return the main result.
"""

from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators import drift, rules
from mixlab.operators import requests as req
from mixlab.plans.lab_tests import engineered
from mixlab.plans.modelling import _model
from mixlab.session import scratch_path
from mixlab.sources import requests as bodies
from mixlab.sources.tables import mix_tests, score_requests, usage_logs

CONTRACT_COLUMNS = ["request_id", "sample_no", "accepted", "violations", *profile.BASE]


def samples(spark: SparkSession, data_dir: str, quarantine_to: Optional[str] = None) -> DataFrame:
    """Samples of readable requests; unreadable bodies are written to quarantine."""
    rows, bad = bodies.scan_json_samples(score_requests(spark, data_dir))
    bad.write.mode("overwrite").parquet(quarantine_to or scratch_path(spark, "quarantine-bodies"))
    return rows


def scan_json_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample of each readable request body."""
    return samples(spark, data_dir)


def contract(spark: SparkSession, data_dir: str, rejected_to: Optional[str] = None) -> DataFrame:
    """Samples after the request schema; rejected samples are written apart with their reasons."""
    checked = rules.enforce_contract(samples(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    checked.filter(~F.col("accepted")).select(*CONTRACT_COLUMNS).write.mode("overwrite").parquet(
        rejected_to or scratch_path(spark, "rejected-samples")
    )
    return checked


def enforce_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract(spark, data_dir).select(*CONTRACT_COLUMNS)


def scored(spark: SparkSession, data_dir: str, model=None, usage_to: Optional[str] = None) -> DataFrame:
    """Accepted samples scored with a model loaded once; one usage row per request is appended."""
    m = _model(spark, data_dir, model)
    accepted = contract(spark, data_dir).filter("accepted")
    usage = req.usage_rows(score_requests(spark, data_dir).dropDuplicates(["request_id"]))
    usage.write.mode("append").parquet(usage_to or scratch_path(spark, "usage-log"))
    return req.score_samples(accepted, m)


def score_requests_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Guarded predictions, features and warnings of every accepted request sample."""
    return scored(spark, data_dir, model).select(*req.SCORED_COLUMNS)


def evaluate_requests_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Per evaluation request: error metrics of the guarded predictions."""
    return req.evaluate_requests(scored(spark, data_dir, model))


def pack_json_batches_job(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return bodies.pack_json_batches(score_requests_job(spark, data_dir, model))


def _audited(spark, data_dir) -> DataFrame:
    """Accepted samples with their warnings; warnings do not depend on a model."""
    return req.audit_samples(contract(spark, data_dir).filter("accepted"))


def flatten_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.flatten_warnings(_audited(spark, data_dir))


def warnings_by_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.warnings_by_row(_audited(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct user ids in the usage log (case and blanks matter)."""
    return usage_logs(spark, data_dir).agg(F.count_distinct("user_id").cast("long").alias("users"))


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct user ids (relative std ``rsd``)."""
    return usage_logs(spark, data_dir).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and input, how far accepted request samples have moved from the training data."""
    once = score_requests(spark, data_dir).dropDuplicates(["request_id"])
    samples = bodies.explode_samples(bodies.parse_bodies(once), keep=("request_id", "endpoint", "received_at"))
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))
    accepted = rules.enforce_contract(samples).filter("accepted").withColumn("month", F.trunc(utc, "month"))
    return drift.input_drift(engineered(mix_tests(spark, data_dir)), accepted)
