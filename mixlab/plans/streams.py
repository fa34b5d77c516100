"""Streaming jobs over ``score_requests``, run to completion with an available-now trigger.

Each run of the scorer and the auditor gets its own sink and checkpoint folders
below the shared folder; the usage log is lasting.
On a cluster, point ``source`` at the landing folder and run the streams with
a processing-time trigger instead.
"""

from hashlib import sha256
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from mixlab.plans.modelling import _model
from mixlab.session import scratch_path, shared_dir
from mixlab.streaming import requests as streams


def _source(data_dir: str) -> str:
    """The request table as a file-stream source: a glob, since a stream source lists a folder."""
    return f"{data_dir.rstrip('/')}/score_requests.parquet*"


def score_stream_job(spark: SparkSession, data_dir: str, model=None, source: Optional[str] = None) -> DataFrame:
    """Scored request samples, produced by the streaming scorer and read back from its sink."""
    m = _model(spark, data_dir, model)
    run = scratch_path(spark, "score-stream")
    q = streams.score_stream(spark, source or _source(data_dir), m, f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/sink")


def audit_stream_job(spark: SparkSession, data_dir: str, source: Optional[str] = None) -> DataFrame:
    """Contract outcome and warnings of every streamed sample; rejects are quarantined."""
    run = scratch_path(spark, "audit-stream")
    q = streams.audit_stream(spark, source or _source(data_dir), f"{run}/sink", f"{run}/quarantine", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/sink").drop("batch")


def log_usage_job(spark: SparkSession, data_dir: str, source: Optional[str] = None, log_dir: Optional[str] = None,
                  max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Append the usage of all requests that have arrived since the last run to the usage log; returns the log.

    A source has one lasting log and checkpoint, by default below the shared folder. A run
    that was stopped goes on where it was, and a request delivered again adds nothing.
    """
    source = source or _source(data_dir)
    log = log_dir or f"{shared_dir(spark)}/usage-log-{sha256(source.encode()).hexdigest()[:16]}"
    q = streams.log_usage_stream(spark, source, f"{log}/rows", f"{log}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return spark.read.schema(streams.USAGE_SCHEMA).parquet(f"{log}/rows")
