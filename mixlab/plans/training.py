"""End-to-end build of the engineered training table and the ingest report.

From landed sheets and extracted reports to the stored engineered table:
harmonise, merge in catalogue order with row ids, clean (with its funnel
report), clip to fences of the cleaned rows, derive features, store with a
serial id. The combined, cleaned and engineered tables are written to the
shared folder on the way, which also cuts the lineage between stages.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators import clean, features, files, harmonize, reports
from mixlab.plans.landing import harmonize_source_job, written_log
from mixlab.session import scratch_path
from mixlab.sources import store
from mixlab.sources.tables import lab_sources, landed_files, mix_tests, raw_records, sheet_cells

ENGINEERED_COLUMNS = ["id", "row_id", *profile.BASE, profile.LABEL, "Source", *profile.DERIVED]
TRAINING_COLUMNS = ["id", *profile.FEATURES, profile.LABEL]


def harmonised_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize_source_job(spark, data_dir)


def harmonised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    extracted = reports.extract_pdf_mixes(sheet_cells(spark, data_dir), landed_files(spark, data_dir))
    return harmonize.harmonize_reports(extracted)


def combined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets and reports stacked and merged in catalogue order; a source's reports follow its files."""
    sheets = harmonised_sheets(spark, data_dir).withColumns({"kind": F.lit(0), "line": F.col("line_no").cast("long")})
    docs = harmonised_reports(spark, data_dir).withColumns({"kind": F.lit(1), "line": F.col("row_seq").cast("long")})
    stacked = sheets.unionByName(docs, allowMissingColumns=True)
    return harmonize.merge_sources(stacked, lab_sources(spark, data_dir), order=("source_rank", "kind", "file_id", "doc", "line"))


def _written(df: DataFrame, spark: SparkSession, name: str, to: Optional[str]) -> DataFrame:
    path = to or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_training_table(spark: SparkSession, data_dir: str, table_name: str = "engineered_mixes",
                         out_dir: Optional[str] = None) -> DataFrame:
    """Build and store the engineered training table; returns the stored rows."""
    base = out_dir.rstrip("/") if out_dir else None
    to = (lambda n: f"{base}/{n}") if base else (lambda n: None)
    combined = _written(combined_sources(spark, data_dir), spark, "combined", to("combined"))
    funnel = clean.cleaning_funnel(combined, order_col="row_id")
    funnel.write.mode("overwrite").parquet(to("cleaning_funnel") or scratch_path(spark, "cleaning-funnel"))
    cleaned = _written(clean.clean_mixes(combined, order_col="row_id"), spark, "cleaned", to("cleaned"))
    clipped = clean.iqr_clip(cleaned)
    engineered = features.derive_features(clipped).select("row_id", *profile.BASE, profile.LABEL, "Source", *profile.DERIVED)
    engineered = _written(engineered, spark, "engineered", to("engineered"))
    store.write_mix_table(engineered, table_name, "row_id", to("table"))
    return spark.table(table_name).select(*ENGINEERED_COLUMNS)


def write_mix_table_job(spark: SparkSession, data_dir: str, table_name: str = "mix_features") -> DataFrame:
    """Store derive_features over the lab tests as a table with a serial id by test_id."""
    df = features.derive_features(mix_tests(spark, data_dir))
    return store.write_mix_table(df, table_name, "test_id")


def read_training_rows(spark: SparkSession, data_dir: str, table_name: Optional[str] = None) -> DataFrame:
    """The stored table's twelve model features and label, with its id; nothing dropped.

    Without a table name the lab tests' derived features are stored first.
    """
    if table_name is None:
        table_name = "mix_features"
        write_mix_table_job(spark, data_dir, table_name)
    return store.read_table(spark, table_name, TRAINING_COLUMNS)


def ingest_report(spark: SparkSession, data_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Per source: files fetched, usable files, rows harmonised, status; plus the overall success share.

    A file that cannot be used does not stop the others: it is listed in the table of
    faults with the reason, and all rows of usable files are written, by source.
    """
    to = (lambda name: f"{out_dir.rstrip('/')}/{name}") if out_dir else (lambda name: scratch_path(spark, name))
    sources, landed, raw = lab_sources(spark, data_dir), landed_files(spark, data_dir), raw_records(spark, data_dir)
    chosen = files.pick_archive_member(landed, sources).select("file_id", "member")
    fetched = landed.join(chosen, "file_id", "left").withColumn(
        "ok", (F.col("http_status") == 200) & (F.col("members").isNull() | F.col("member").isNotNull())
    )
    log, _ = written_log(spark, data_dir, to("mapping-log"))
    extracted = _written(reports.extract_pdf_mixes(sheet_cells(spark, data_dir), landed), spark, "reports", to("reports"))
    file_faults(fetched, log, extracted).write.mode("overwrite").parquet(to("faults"))
    rows = harmonize.harmonize_source(raw, log).unionByName(harmonize.harmonize_reports(extracted), allowMissingColumns=True)
    path = to("harmonised")
    rows.write.mode("overwrite").partitionBy("Source").parquet(path)
    sheet_rows = spark.read.schema(rows.schema).parquet(path).filter("file_id IS NOT NULL")
    per_source = [
        fetched.groupBy("source_name").agg(F.count("*").alias("files"), F.count_if("ok").alias("ok_files")),
        sheet_rows.groupBy(F.col("Source").alias("source_name")).agg(F.count("*").alias("sheet_rows")),
        extracted.groupBy(F.col("Source").alias("source_name")).agg(F.count("*").alias("doc_rows")),
    ]
    out = sources.select("source_name", "layout")
    for counts in per_source:
        out = out.join(counts, "source_name", "left")
    rows_out = F.when(F.col("layout") == "pdf", F.col("doc_rows")).otherwise(F.col("sheet_rows"))
    counted = out.select("source_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in
                                          {"files": F.col("files"), "ok_files": F.col("ok_files"), "rows_out": rows_out}.items()])
    status = F.when(F.col("rows_out") > 0, "ok").when(F.col("ok_files") > 0, "empty").otherwise("failed")
    # One row per provider of the catalogue, so one task can hold them all.
    share = F.avg((F.col("status") == "ok").cast("double")).over(Window.partitionBy(F.lit(1)))
    return counted.withColumn("status", status).withColumn("success_share", share)


def file_faults(fetched: DataFrame, log: DataFrame, extracted: DataFrame) -> DataFrame:
    """Files and reports that give no rows: ``source_name``, ``file``, ``reason`` and what the reason is about."""
    file_id = F.col("file_id").cast("string").alias("file")
    lost = fetched.filter("http_status <> 200").select("source_name", file_id, F.lit("not fetched").alias("reason"), F.array(F.col("http_status").cast("string")).alias("details"))
    no_table = fetched.filter("http_status = 200 AND NOT ok").select("source_name", file_id, F.lit("archive without a usable table"), "members")
    reason = F.when(F.size("clashing") > 0, "several headers for one column").otherwise("no strength column")
    unreadable = log.filter("NOT usable").select("source_name", file_id, reason, F.when(F.size("clashing") > 0, F.col("clashing")).otherwise(F.col("dropped")))
    reports_left_out = harmonize.clashing_reports(extracted).select("Source", "doc", F.lit("several headers for one column"), "clashing")
    return lost.union(no_table).union(unreadable).union(reports_left_out)
