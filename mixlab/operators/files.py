"""Landed-file catalogue operators: names, formats, archive members, pending sources.

All work on the manifest tables (one row per fetched file, one per source);
the source catalogue is a fixed, small table and is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_SUFFIXES = ["csv", "xlsx", "xls", "zip", "pdf"]
# Table formats inside archives, best first.
TABLE_PREFERENCE = ["csv", "xlsx", "xls"]


def disposition_name(header) -> Column:
    """What follows ``filename=`` in a Content-Disposition header: up to the closing quote, or else to the semicolon."""
    key = "filename="
    start = F.instr(F.lower(header), key)
    value = F.ltrim(F.substring(header, start + len(key), F.length(header)))
    quoted = F.get(F.split(value, '"'), F.lit(1))
    name = F.when(value.startswith('"'), quoted).otherwise(F.rtrim(F.substring_index(value, ";", 1)))
    return F.when((start > 0) & (name != ""), name)


def url_tail(url) -> Column:
    """What follows the last slash of a URL's path; NULL for a folder or a bare host."""
    segments = F.split(F.substring_index(url, "?", 1), "/")
    # Scheme, nothing, and host come before the path.
    return F.when(F.size(segments) > 3, F.nullif(F.element_at(segments, -1), F.lit("")))


def suffix_format(name) -> Column:
    lower = F.lower(name)
    out = F.lit(None).cast("string")
    for s in reversed(KNOWN_SUFFIXES):
        out = F.when(lower.endswith("." + s), F.lit(s)).otherwise(out)
    return out


def content_type_format(ct) -> Column:
    lower = F.lower(F.coalesce(ct, F.lit("")))
    return (
        F.when(lower.contains("zip"), "zip")
        .when(lower.contains("pdf"), "pdf")
        .when(lower.contains("excel") | lower.contains("spreadsheet"), "xlsx")
        .when(lower.contains("csv") | lower.contains("text/plain"), "csv")
        .otherwise("unknown")
    )


def classify_files(landed: DataFrame, sources: DataFrame) -> DataFrame:
    """File name from the headers, the URL or the source's base name; format from suffix or content type."""
    # The source catalogue has one row per provider.
    bases = F.broadcast(sources.select("source_name", "base"))
    df = landed.join(bases, "source_name", "left")
    name = F.coalesce(
        disposition_name(F.col("content_disposition")), url_tail(F.col("url")), F.concat(F.col("base"), F.lit(".bin"))
    )
    df = df.withColumn("file_name", name)
    fmt = F.coalesce(suffix_format(F.col("file_name")), content_type_format(F.col("content_type")))
    return df.select("file_id", "source_name", "file_name", fmt.alias("format"))


def pick_archive_member(landed: DataFrame, sources: DataFrame) -> DataFrame:
    """The member to read from each fetched archive, chosen with array functions per row.

    pdf-layout sources take their first ``.pdf`` member (the member filter is
    not applied); others the filtered candidate with the best table suffix
    (csv, then xlsx, then xls), ties by archive order. NULL when nothing qualifies.
    """
    cat = F.broadcast(sources.select("source_name", "layout", "inner_regex"))
    df = landed.filter(F.col("members").isNotNull() & (F.col("http_status") == 200)).join(cat, "source_name", "left")
    indexed = F.transform("members", lambda m, i: F.struct(m.alias("m"), i.alias("i")))
    lower = lambda e: F.lower(e["m"])
    pdfs = F.filter(indexed, lambda e: lower(e).endswith(".pdf"))
    regex_ok = lambda e: F.when(F.col("inner_regex").isNull(), F.lit(True)).otherwise(F.regexp_like(e["m"], F.col("inner_regex")))

    def rank(e):
        r = F.lit(None).cast("int")
        for i, s in reversed(list(enumerate(TABLE_PREFERENCE))):
            r = F.when(lower(e).endswith("." + s), F.lit(i)).otherwise(r)
        return r

    ranked = F.transform(indexed, lambda e: F.struct(rank(e).alias("r"), e["i"].alias("i"), e["m"].alias("m"), regex_ok(e).alias("ok")))
    tables = F.filter(ranked, lambda e: e["r"].isNotNull() & e["ok"])
    best_table = F.array_min(F.transform(tables, lambda e: F.struct(e["r"].alias("r"), e["i"].alias("i"), e["m"].alias("m"))))
    first_pdf = F.array_min(F.transform(pdfs, lambda e: F.struct(e["i"].alias("i"), e["m"].alias("m"))))
    chosen = F.when(F.col("layout") == "pdf", F.struct(first_pdf["m"].alias("m"), first_pdf["i"].alias("i"))).otherwise(
        F.struct(best_table["m"].alias("m"), best_table["i"].alias("i"))
    )
    out = df.withColumn("__c", chosen)
    return out.select("file_id", "source_name", F.col("__c.m").alias("member"), F.col("__c.i").cast("int").alias("member_pos"))


def pending_sources(sources: DataFrame, landed: DataFrame, force: bool = False) -> DataFrame:
    """Catalogue sources with no successfully fetched file (all of them when forced)."""
    cols = ["source_name", "url", "source_rank"]
    if force:
        return sources.select(*cols, F.lit("forced").alias("reason"))
    done = landed.filter(F.col("http_status") == 200).select("source_name").distinct()
    return sources.join(done, "source_name", "left_anti").select(*cols, F.lit("missing").alias("reason"))
