"""Reading the corpus tables, and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlab.session import scratch_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, kept) keep, as many of each id as it keeps.

    Where an id has several rows, those with the longest texts stay.
    """
    kept = decisions.groupBy("doc_id").agg(F.count_if("kept").alias("kept_"), F.count("*").alias("rows_"))
    joined = docs.join(kept.filter("kept_ > 0"), docs[id_col].eqNullSafe(kept["doc_id"])).select(docs["*"], "kept_", "rows_")
    single = joined.filter("kept_ = rows_")
    order = Window.partitionBy(id_col).orderBy(F.desc(F.length("text")), "text")
    some = joined.filter("kept_ < rows_").withColumn("place_", F.row_number().over(order)).filter("place_ <= kept_")
    return single.union(some.drop("place_")).drop("kept_", "rows_")
