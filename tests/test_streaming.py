"""Streams equal their batch jobs, whatever the micro-batch split, across a stop and restart."""

import uuid

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from mixlab.operators import requests as req
from mixlab.plans import requests as batch
from mixlab.session import shared_dir
from mixlab.sources.tables import score_requests
from mixlab.streaming import requests as streams


def linear_formula():
    """A fixed stand-in regressor over the feature columns."""
    return SQLTransformer(
        statement="SELECT *, 0.1 * Cement - 0.2 * Water + 0.05 * Age + 3.0 * Water_Cement_Ratio AS prediction FROM __THIS__"
    )


def landing_folder(spark, data_dir, parts):
    """Copy the request table into a landing folder as ``parts`` files, repeats and late rows included."""
    folder = f"{shared_dir(spark)}/landing-{uuid.uuid4().hex[:8]}"
    reqs = score_requests(spark, data_dir).withColumn("__p", F.pmod(F.xxhash64("request_id", "received_at"), F.lit(parts)))
    for i in range(parts):
        reqs.filter(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_score_stream_equals_batch_after_restart(spark, small_dir):
    run = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    source = landing_folder(spark, small_dir, 3)
    model = linear_formula()
    first = streams.score_stream(spark, f"{source}/part*", model, f"{run}/sink", f"{run}/ckpt", max_files_per_trigger=1)
    first.awaitTermination()
    # A second run on the same checkpoint finds nothing new and adds no rows.
    again = streams.score_stream(spark, f"{source}/part*", model, f"{run}/sink", f"{run}/ckpt")
    again.awaitTermination()
    got = spark.read.parquet(f"{run}/sink")
    want = batch.score_requests_job(spark, small_dir, model)
    cols = ["request_id", "sample_no", "valid", "predicted_strength"]
    assert got.count() == got.select("request_id", "sample_no").distinct().count()
    assert rows(got, cols) == rows(want, cols)


def test_usage_stream_one_row_per_request(spark, small_dir):
    run = f"{shared_dir(spark)}/usage-{uuid.uuid4().hex[:8]}"
    source = landing_folder(spark, small_dir, 2)
    streams.log_usage_stream(spark, f"{source}/part*", f"{run}/sink", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{run}/sink")
    want = req.usage_rows(score_requests(spark, small_dir).dropDuplicates(["request_id"]))
    assert rows(got, got.columns) == rows(want, got.columns)


def test_audit_stream_routes_rejects_to_quarantine(spark, small_dir):
    run = f"{shared_dir(spark)}/audit-{uuid.uuid4().hex[:8]}"
    source = landing_folder(spark, small_dir, 2)
    streams.audit_stream(spark, f"{source}/part*", f"{run}/sink", f"{run}/quarantine", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{run}/sink")
    rejected = got.filter(~F.col("accepted")).count()
    quarantined = spark.read.parquet(f"{run}/quarantine").filter(F.col("reason") == "rejected_sample").count()
    assert rejected == quarantined
    want = batch.contract(spark, small_dir)
    assert got.count() == want.count()
    assert got.filter(~F.col("accepted") & F.col("warnings").isNotNull()).count() == 0
