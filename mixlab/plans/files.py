"""Jobs over the landed-file manifest and the source catalogue."""

from pyspark.sql import DataFrame, SparkSession

from mixlab.operators import files
from mixlab.sources.tables import lab_sources, landed_files


def classify_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.classify_files(landed_files(spark, data_dir), lab_sources(spark, data_dir))


def pick_archive_member_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.pick_archive_member(landed_files(spark, data_dir), lab_sources(spark, data_dir))


def pending_sources_job(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    return files.pending_sources(lab_sources(spark, data_dir), landed_files(spark, data_dir), force)
