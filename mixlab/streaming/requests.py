"""Structured Streaming over incoming scoring requests.

Every stream reads request rows from a folder of Parquet files, removes
repeated deliveries with a keyed ``dropDuplicates`` on request_id and then
applies the same per-row operators as the batch jobs. No watermark is set:
a late request is still scored, and a delivery repeated days later is still
recognised. The de-duplication state holds one key per request; use the
RocksDB state store provider on a cluster.

Results go to file sinks (exactly once with the checkpoint), so a stopped
stream restarts from its checkpoint without losing or repeating rows, and the
result does not depend on how rows were split into micro-batches.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixlab.operators import requests as req
from mixlab.operators import rules
from mixlab.sources import requests as bodies

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp, received_at timestamp, endpoint string, "
    "user_id string, client_ip string, body string"
)

USAGE_SCHEMA = "id bigint, timestamp timestamp_ntz, endpoint string, user_type string, ip_address string, user_id string"


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Request rows arriving as Parquet files in ``source``, each request once."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["request_id"])


def _run(query_builder, checkpoint: str, sink: str, available_now: bool, fmt: str = "parquet") -> StreamingQuery:
    writer = query_builder.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", sink).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_stream(spark: SparkSession, source: str, model, sink: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: Optional[int] = None) -> StreamingQuery:
    """Score accepted samples of arriving requests with ``model`` (loaded once by the caller)."""
    requests = request_stream(spark, source, max_files_per_trigger)
    parsed = bodies.parse_bodies(requests)
    contract = rules.enforce_contract(bodies.explode_samples(parsed)).filter("accepted")
    scored = req.score_samples(contract, model).select(*req.SCORED_COLUMNS)
    return _run(scored, checkpoint, sink, available_now)


def audit_stream(spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: Optional[int] = None) -> StreamingQuery:
    """Validate and audit arriving samples without a model; rejects and unreadable bodies go to quarantine.

    Each micro-batch writes its outputs under ``batch=<id>`` folders with
    overwrite, so a replayed batch replaces its own files.
    """
    requests = request_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = bodies.parse_bodies(batch).persist()
        contract = rules.enforce_contract(bodies.explode_samples(parsed))
        audited = req.audit_stream_rows(contract)
        audited.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        rejected = contract.filter(~F.col("accepted")).select(
            "request_id", "sample_no", F.lit("rejected_sample").alias("reason"), F.array_join("violations", "|").alias("detail")
        )
        bad = bodies.unreadable(parsed).select(
            "request_id", F.lit(None).cast("int").alias("sample_no"), "reason", F.lit(None).cast("string").alias("detail")
        )
        rejected.unionByName(bad).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        parsed.unpersist()

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def log_usage_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: Optional[int] = None) -> StreamingQuery:
    """Append one usage-log row per arriving request (readable body or not)."""
    requests = request_stream(spark, source, max_files_per_trigger)
    return _run(req.usage_rows(requests), checkpoint, sink, available_now)
