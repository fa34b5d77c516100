"""Python steps over Arrow batches as plain lists; integers stay exact where some are null."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step = Callable[[Iterator[list[list]]], Iterator[list[tuple]]]


def map_rows(df: DataFrame, step: Step, schema: str, rows_at_once: int = 1024) -> DataFrame:
    """``df`` through ``step``, which gets some rows at once as a list of columns and yields lists of rows."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, rows_at_once) for b in batches for at in range(0, b.num_rows, rows_at_once))
        for rows in step([c.to_pylist() for c in part.columns] for part in parts):
            columns = list(zip(*rows)) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(run, schema)
