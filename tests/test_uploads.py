"""Sheets with their own headers, faulty files, and a usage log that goes on after a stop. All rows are made up."""

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from mixlab.operators import uploads
from mixlab.operators import requests as req
from mixlab.plans import streams, training
from mixlab.session import scratch_path
from mixlab.sources.tables import score_requests

SHEET = {"Cement (kg/m3)": "300", "Slag": "0", "fly_ash": "10", "Water": "150", "SP": "5", "Coarse Aggregate": "1000", "Sand": "700", "Age": "28", "CS": "40"}
LANDED = "file_id long, source_name string"


def raw(spark, sheets):
    return spark.createDataFrame([(f, 1, s) for f, s in sheets], "file_id long, line_no int, fields map<string,string>")


def model():
    return SQLTransformer(statement="SELECT *, Cement / 10 + coalesce(FlyAsh, 0) + CoarseAggregate / 1000 AS prediction FROM __THIS__")


def test_uploads_score_alike_however_columns_are_spelled(spark):
    def spelled(name):
        return {name if k == "fly_ash" else k: v for k, v in SHEET.items()}

    fractions = {k: v for k, v in SHEET.items() if k != "Coarse Aggregate"} | {"NCA 20 Down": "600", "NCA 10 Down": None}
    bad = SHEET | {"Water": "wet", "Slag": "-1"}
    rows = raw(spark, [(1, spelled("Fly Ash")), (2, spelled("fly_ash")), (3, spelled("FLY-ASH")), (4, fractions), (5, bad), (6, {"Cement": "1"})])
    found = uploads.find_inputs(rows)
    got = {r.file_id: r for r in uploads.score_uploads(rows, found, model()).collect()}
    assert [got[i].predicted_strength for i in (1, 2, 3, 4)] == [41.0, 41.0, 41.0, 40.6]
    assert (got[5].violations, got[5].warnings, got[5].predicted_strength) == (["missing_water", "slag_negative"], None, None)
    missing = uploads.incomplete(found).collect()
    assert [(r.file_id, len(r.missing_columns)) for r in missing] == [(6, 7)] and 6 not in got


def test_a_faulty_file_does_not_stop_the_report(spark, small_dir, tmp_path):
    for name in ("lab_sources", "landed_files", "sheet_cells"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = spark.read.parquet(f"{small_dir}/raw_records.parquet")
    broken = rows.agg(F.min("file_id")).first()[0]
    clash = F.map_concat(F.map_filter("fields", lambda k, v: ~k.isin("Cement", "CEMENT")), F.create_map(F.lit("Cement"), F.lit("1"), F.lit("CEMENT"), F.lit("2")))
    rows.withColumn("fields", F.when(F.col("file_id") == broken, clash).otherwise(F.col("fields"))).write.parquet(str(tmp_path / "raw_records.parquet"))
    before = {r.source_name: r.rows_out for r in training.ingest_report(spark, small_dir).collect()}
    after = {r.source_name: r for r in training.ingest_report(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    changed = [s for s, n in before.items() if after[s].rows_out != n]
    faults = spark.read.parquet(str(tmp_path / "out" / "faults")).filter(F.col("file") == str(broken)).collect()
    assert len(changed) == 1 and [(f.source_name, f.reason) for f in faults] == [(changed[0], "several headers for one column")]
    assert after[changed[0]].success_share == sum(r.status == "ok" for r in after.values()) / len(after)


def test_usage_log_goes_on_after_a_stop(spark, small_dir):
    folder, log = scratch_path(spark, "landing"), scratch_path(spark, "usage")
    requests = score_requests(spark, small_dir)
    for part in range(3):
        requests.filter(F.pmod("request_id", F.lit(3)) == part).coalesce(1).write.parquet(f"{folder}/part{part}")
    # A run that is stopped after its first batch.
    from mixlab.streaming.requests import log_usage_stream

    stopped = log_usage_stream(spark, f"{folder}/part*", f"{log}/rows", f"{log}/checkpoint", available_now=False, max_files_per_trigger=1)
    while not stopped.recentProgress:
        stopped.awaitTermination(1)
    stopped.stop()
    want = sorted(req.usage_rows(requests.dropDuplicates(["request_id"])).collect())
    assert sorted(streams.log_usage_job(spark, small_dir, f"{folder}/part*", log).collect()) == want
    # Requests that are delivered again, and one new request.
    again = requests.limit(5).union(requests.limit(1).withColumn("request_id", F.lit(-1).cast("long")))
    again.write.parquet(f"{folder}/part3")
    assert streams.log_usage_job(spark, small_dir, f"{folder}/part*", log).count() == len(want) + 1
