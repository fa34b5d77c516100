"""Repair of tables extracted from PDF lab reports.

Input rows are ``(doc, page, table_no, row_no, cells array<string>)``. The
header of a report is found per document (one small aggregation), joined
back, and every row is then cleaned and fitted with array functions, so the
rows themselves are only shuffled by the per-document numbering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import parse_number
from mixlab.functions.text import clean_cell, collapse_spaces
from mixlab.operators.numbering import number_rows

TABLE_KEY = ["doc", "page", "table_no"]
ROW_KEY = TABLE_KEY + ["row_no"]


def compact(cells) -> Column:
    """Non-empty cells in order (later cells shift left), trimmed, line breaks as spaces."""
    kept = F.filter(cells, lambda c: c.isNotNull() & (c != F.lit("")))
    return F.transform(kept, clean_cell)


def compact_cells(cells_df: DataFrame, min_cells: int = profile.REPORT_MIN_CELLS) -> DataFrame:
    """Cleaned cell lists of rows long enough to be data."""
    out = cells_df.select(*ROW_KEY, compact(F.col("cells")).alias("cleaned"))
    out = out.withColumn("n_cells", F.size("cleaned"))
    return out.filter(F.col("n_cells") >= min_cells)


def keyword_row(cells) -> Column:
    """Cells (NULL as empty) joined by spaces, lower-cased, contain a header keyword."""
    text = F.lower(F.array_join(F.transform(cells, lambda c: F.coalesce(c, F.lit(""))), " "))
    hit = F.lit(False)
    for k in profile.HEADER_KEYWORDS:
        hit = hit | text.contains(k)
    return hit


def split_header_rows(cells_df: DataFrame) -> DataFrame:
    """Rows at and after each report's header, labelled header, repeat or data.

    Tables with fewer than 2 rows are ignored. The header is the first keyword
    row on page 0 by (table_no, row_no); a document without one yields nothing.
    """
    sizes = cells_df.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("__rows"))
    kept = cells_df.join(sizes.filter(F.col("__rows") >= 2).drop("__rows"), TABLE_KEY, "left_semi")
    kept = kept.withColumn("__kw", keyword_row(F.col("cells")))
    headers = (
        kept.filter((F.col("page") == 0) & F.col("__kw"))
        .groupBy("doc")
        .agg(F.min(F.struct("table_no", "row_no")).alias("__h"))
        .select("doc", F.col("__h.table_no").alias("h_table"), F.col("__h.row_no").alias("h_row"))
    )
    rows = kept.join(headers, "doc")
    in_header_table = (F.col("page") == 0) & (F.col("table_no") == F.col("h_table"))
    later_table = (F.col("page") > 0) | ((F.col("page") == 0) & (F.col("table_no") > F.col("h_table")))
    after = (in_header_table & (F.col("row_no") >= F.col("h_row"))) | later_table
    role = (
        F.when(in_header_table & (F.col("row_no") == F.col("h_row")), F.lit("header"))
        .when(~in_header_table & F.col("__kw"), F.lit("repeat"))
        .otherwise(F.lit("data"))
    )
    return rows.filter(after).select(*ROW_KEY, role.alias("role"), "cells")


def fit_to_header(cells_df: DataFrame, min_cells: int = profile.REPORT_MIN_CELLS) -> DataFrame:
    """Data rows fitted to their report's header width, with header names and a row sequence.

    Values are the compacted cells without empty strings, padded with '' or
    cut to the header width; rows with only empty values are dropped;
    ``row_seq`` numbers a document's rows by (page, table_no, row_no).
    """
    labelled = split_header_rows(cells_df)
    header = labelled.filter(F.col("role") == "header").select(
        "doc", F.transform("cells", lambda c: collapse_spaces(F.coalesce(c, F.lit("")))).alias("header_names")
    )
    data = labelled.filter(F.col("role") == "data").select(*ROW_KEY, compact(F.col("cells")).alias("cleaned"))
    data = data.filter(F.size("cleaned") >= min_cells)
    fitted = data.join(header, "doc")
    width = F.size("header_names")
    nonblank = F.filter("cleaned", lambda c: c != F.lit(""))
    values = F.slice(F.concat(nonblank, F.array_repeat(F.lit(""), width)), 1, width)
    fitted = fitted.withColumn("values", values).filter(F.exists("values", lambda v: F.trim(v) != F.lit("")))
    numbered = number_rows(fitted, ["doc", "page", "table_no", "row_no"], "row_seq", partition_by=["doc"])
    return numbered.select("doc", "row_seq", "header_names", "values", "page", "table_no", "row_no")


def drop_sparse_rows(fitted: DataFrame) -> DataFrame:
    """Fitted rows with at least floor(width / 2) values that parse as numbers."""
    n_numeric = F.size(F.filter("values", lambda v: parse_number(v).isNotNull()))
    out = fitted.withColumn("n_numeric", n_numeric.cast("int"))
    return out.filter(F.col("n_numeric") >= F.floor(F.size("header_names") / 2))


def stack_fragments(kept: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per document, rows with any parsed value; accepted when more than ``min_rows`` remain."""
    rows = kept.filter(F.col("n_numeric") > 0).groupBy("doc").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return rows.withColumn("accepted", F.col("rows") > min_rows)


def doc_sources(landed: DataFrame) -> DataFrame:
    """Source of each archived document name (the first source name when several list it)."""
    members = landed.filter(F.col("members").isNotNull()).select("source_name", F.explode("members").alias("doc"))
    return members.groupBy("doc").agg(F.min("source_name").alias("Source"))


def extract_pdf_mixes(cells_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Named text rows of every accepted report, with the source that delivered it."""
    fitted = fit_to_header(cells_df)
    kept = drop_sparse_rows(fitted)
    accepted = stack_fragments(kept).filter("accepted").select("doc")
    rows = kept.join(accepted, "doc", "left_semi")
    return rows.join(doc_sources(landed), "doc", "left").select("doc", "row_seq", "Source", "header_names", "values")
