"""Scoring of uploaded sheets and tables that name their columns in their own way.

Each sheet's headers are read once to find its inputs; its lines are then scored like the
samples of a request. A sheet without one of the eight inputs is rejected as a whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import parse_number
from mixlab.functions.text import match_key
from mixlab.operators import requests, rules
from mixlab.operators.harmonize import canonical_of, sheet_headers

LOOSE_NAMES = {c.lower(): c for c in profile.BASE}


def find_inputs(raw: DataFrame) -> DataFrame:
    """Per file: ``header_of`` (input to the first header that names it) and ``missing`` inputs.

    A header names an input by its canonical name, or by its own without spaces, '_' and '-'.
    Two headers for the natural coarse fractions stand for the coarse aggregate, whatever else does.
    """
    wanted = [*profile.BASE, *profile.NCA]
    loose = F.create_map(*[F.lit(x) for pair in LOOSE_NAMES.items() for x in pair])
    named = F.transform(
        "headers", lambda h: F.struct(h.alias("header"), canonical_of(h).alias("canonical"), F.try_element_at(loose, match_key(h)).alias("own"))
    )
    files = sheet_headers(raw).withColumn("named", named)
    first = {c: F.try_element_at(F.filter("named", lambda n: F.coalesce(n["canonical"] == c, F.lit(False)) | F.coalesce(n["own"] == c, F.lit(False))), F.lit(1))["header"] for c in wanted}
    files = files.select("file_id", F.struct(*[first[c].alias(c) for c in wanted]).alias("header_of"))
    fractions = F.col("header_of")[profile.NCA[0]].isNotNull() & F.col("header_of")[profile.NCA[1]].isNotNull()
    lacks = [F.when(F.col("header_of")[c].isNull() & (~fractions if c == "CoarseAggregate" else F.lit(True)), F.lit(c)) for c in profile.BASE]
    return files.select("file_id", "header_of", fractions.alias("fractions"), F.array_compact(F.array(*lacks)).alias("missing"))


def incomplete(found: DataFrame) -> DataFrame:
    """The rejected files with the inputs that they lack."""
    return found.filter(F.size("missing") > 0).select("file_id", F.col("missing").alias("missing_columns"))


def score_uploads(raw: DataFrame, found: DataFrame, model) -> DataFrame:
    """Every line of every complete file with its broken rules, or its warnings and guarded prediction.

    Lines that are delivered twice are scored twice.
    """
    lines = raw.join(found.filter(F.size("missing") == 0), "file_id")
    number = {c: parse_number(F.col("fields")[F.col("header_of")[c]]) for c in [*profile.BASE, *profile.NCA]}
    fractions = F.coalesce(number[profile.NCA[0]], F.lit(0.0)) + F.coalesce(number[profile.NCA[1]], F.lit(0.0))
    number["CoarseAggregate"] = F.when(F.col("fractions"), fractions).otherwise(number["CoarseAggregate"])
    samples = lines.select(
        "file_id", "line_no", "fields", *[number[c].alias(c) for c in profile.BASE],
        F.lit("/predict").alias("endpoint"), F.lit(None).cast("double").alias("true_strength"),
    )
    scored = requests.score_samples(rules.enforce_contract(samples), model)
    return scored.select(
        "file_id", "line_no", "fields", "violations",
        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("warnings", "predicted_strength")],
    )
