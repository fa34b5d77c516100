"""Readers of the typed input tables (one Parquet dataset per table)."""

from pyspark.sql import DataFrame, SparkSession

from mixlab import profile


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lab measurements, one specimen test per row."""
    return read_table(spark, data_dir, "mix_tests")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of landed sheets: raw header text to raw cell text."""
    return read_table(spark, data_dir, "raw_records")


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of tables extracted from PDF reports, as cell arrays."""
    return read_table(spark, data_dir, "sheet_cells")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def lab_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_sources")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def usage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_logs")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


MIX_TEST_COLUMNS = ["test_id", "Source", "Serial_No"] + profile.BASE + [profile.LABEL] + profile.EXTRAS + ["recorded_at"]
