"""Jobs over tables extracted from PDF lab reports (``sheet_cells``)."""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from mixlab.operators import reports
from mixlab.session import scratch_path
from mixlab.sources.tables import landed_files, sheet_cells


def compact_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compact_cells(sheet_cells(spark, data_dir))


def split_header_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.split_header_rows(sheet_cells(spark, data_dir)).drop("cells")


def fit_to_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fit_to_header(sheet_cells(spark, data_dir)).select("doc", "row_seq", "header_names", "values")


def drop_sparse_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drop_sparse_rows(reports.fit_to_header(sheet_cells(spark, data_dir))).select("doc", "row_seq", "n_numeric")


def stack_fragments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = reports.drop_sparse_rows(reports.fit_to_header(sheet_cells(spark, data_dir)))
    return reports.stack_fragments(kept)


def extract_pdf_mixes_job(spark: SparkSession, data_dir: str, out_path: Optional[str] = None) -> DataFrame:
    """Named text rows of every accepted report, ready to harmonise; written with a folder per report and read back."""
    rows = reports.extract_pdf_mixes(sheet_cells(spark, data_dir), landed_files(spark, data_dir))
    path = out_path or scratch_path(spark, "reports")
    rows.repartition("doc").write.mode("overwrite").partitionBy("doc").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
