"""Rows of the chosen CSV member inside landed ZIP archives.

Archives are read as ``binaryFile`` rows, one task handles a set of whole
archives, and each archive is opened with the standard ``zipfile`` module
inside ``mapInPandas``; only its chosen member is decompressed and parsed.
The member choice comes from ``operators.files.pick_archive_member``.
"""

import csv
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_SCHEMA = "file_id bigint, member string, line_no int, fields map<string,string>"


def _rows_of(archive: bytes, member: str):
    with zipfile.ZipFile(io.BytesIO(archive)) as zf:
        text = zf.read(member).decode("utf-8-sig", errors="replace")
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if header is None:
        return
    for i, cells in enumerate(reader, start=1):
        cells = (cells + [""] * len(header))[: len(header)]
        yield i, {h: (c if c != "" else None) for h, c in zip(header, cells)}


def _extract(batches):
    for pdf in batches:
        out = {"file_id": [], "member": [], "line_no": [], "fields": []}
        for file_id, member, content in zip(pdf["file_id"], pdf["member"], pdf["content"]):
            if member is None or not member.lower().endswith(".csv"):
                continue
            for line_no, fields in _rows_of(content, member):
                out["file_id"].append(file_id)
                out["member"].append(member)
                out["line_no"].append(line_no)
                out["fields"].append(fields)
        yield pd.DataFrame(out)


def scan_archives(spark: SparkSession, folder: str, chosen: DataFrame, file_id_pattern: str = r"(\d+)\.zip$") -> DataFrame:
    """Rows of each archive's chosen CSV member: (file_id, member, line_no, fields).

    ``chosen`` holds (file_id, member); archives are ``<folder>/...<file_id>.zip``.
    Empty cells read as NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select(
        F.regexp_extract("path", file_id_pattern, 1).cast("long").alias("file_id"), "content"
    )
    work = files.join(chosen.select("file_id", "member").filter(F.col("member").isNotNull()), "file_id")
    return work.mapInPandas(_extract, ROW_SCHEMA)
