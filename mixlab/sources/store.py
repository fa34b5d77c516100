"""Stored tables: replace a named table with new rows, read it back.

A stored table is an external Parquet table in the session catalogue whose
files live in the shared folder. Writing drops and recreates it, so a second
run replaces the rows instead of appending. Unlike a database bulk load the
replacement is not one transaction: readers during the write may see no table.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlab.operators.numbering import number_rows
from mixlab.session import scratch_path

TEXT_COLUMNS = ("Source", "Serial_No")


def write_mix_table(df: DataFrame, table_name: str, order_col: str, location: Optional[str] = None) -> DataFrame:
    """Replace ``table_name`` with ``df`` plus a serial ``id`` (1, 2, ... by ``order_col``).

    Lineage columns are text, every other column a double with NaN as NULL.
    Returns one row: the table name and its row count.
    """
    spark = df.sparkSession
    typed = []
    for f in df.schema.fields:
        if f.name in TEXT_COLUMNS:
            typed.append(F.col(f.name).cast("string").alias(f.name))
        elif f.name == order_col or f.name == "id":
            typed.append(F.col(f.name))
        elif f.dataType.typeName() in ("double", "float", "integer", "long", "short", "decimal", "byte"):
            typed.append(F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double")).alias(f.name))
        else:
            typed.append(F.col(f.name))
    numbered = df.select(*typed)
    if "id" not in df.columns:
        numbered = number_rows(numbered, [order_col], "id")
    numbered = numbered.select("id", *[c for c in numbered.columns if c != "id"])
    path = location or scratch_path(spark, f"table-{table_name}")
    spark.sql(f"DROP TABLE IF EXISTS `{table_name}`")
    numbered.write.mode("overwrite").option("path", path).saveAsTable(table_name)
    rows = spark.table(table_name).count()
    return spark.createDataFrame([(table_name, rows)], "table_name string, rows bigint")


def read_table(spark: SparkSession, table_name: str, columns=None) -> DataFrame:
    df = spark.table(table_name)
    return df.select(*columns) if columns else df
