"""Scoring request bodies: JSON in, one row per sample out, and back.

Bodies are parsed with ``from_json`` against a fixed schema, once as text to see
which fields are there, and once as numbers: integers, decimals and exponent forms
all load, and anything else (strings, quoted numbers, booleans, objects) becomes NULL.
Field names match exactly, case included. A body that is not an object with
a ``samples`` list of objects is unreadable and goes to quarantine.
"""

from typing import Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab import profile

SAMPLE_FIELDS = profile.BASE + ["true_strength"]


def _bodies(field_type: str) -> Column:
    """The body with its samples' fields as ``field_type``, in a list."""
    fields = ", ".join(f"{c}: {field_type}" for c in SAMPLE_FIELDS)
    # In brackets, text after the object spoils the list instead of being passed over.
    listed = F.concat(F.lit("["), "body", F.lit("]"))
    return F.from_json(listed, f"array<struct<samples: array<struct<{fields}>>>>", {"allowNonNumericNumbers": "false"})


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``__samples`` (NULL when the body is unreadable); repeated deliveries are not removed here."""
    # Bound to a name inside transform, each parsed form is made once, however often it is used.
    forms = F.array(F.struct(_bodies("string").alias("text"), _bodies("double").alias("number")))
    return requests.withColumn("__samples", F.transform(forms, _readable_samples)[0])


def _readable_samples(forms: Column) -> Column:
    samples = forms["text"][0]["samples"]
    readable = (F.size(forms["text"]) == 1) & F.forall(samples, lambda s: s.isNotNull())
    return F.when(readable, F.arrays_zip(samples.alias("text"), forms["number"][0]["samples"].alias("number")))


def unreadable(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: requests whose body is not a JSON object with a samples list of objects."""
    return parsed.filter(F.col("__samples").isNull()).select(
        "request_id", "endpoint", "received_at", "body", F.lit("unreadable_body").alias("reason")
    )


def explode_samples(parsed: DataFrame, keep=("request_id", "endpoint")) -> DataFrame:
    """One row per sample with its 0-based position, numeric fields and the base fields present."""
    rows = parsed.filter(F.col("__samples").isNotNull()).select(
        *keep, F.posexplode("__samples").alias("sample_no", "s")
    )
    present = F.array_compact(F.array(*[F.when(F.col("s")["text"][c].isNotNull(), F.lit(c)) for c in profile.BASE]))
    return rows.select(
        *keep,
        F.col("sample_no").cast("int"),
        *[F.col("s")["number"][c].alias(c) for c in SAMPLE_FIELDS],
        present.alias("present"),
    )


def scan_json_samples(requests: DataFrame) -> Tuple[DataFrame, DataFrame]:
    """Samples of every readable request (repeated deliveries counted once) and the quarantine."""
    parsed = parse_bodies(requests.dropDuplicates(["request_id"]))
    return explode_samples(parsed), unreadable(parsed)


def pack_json_batches(scored: DataFrame) -> DataFrame:
    """One response per request: parallel lists ordered by sample_no.

    A request is one body of bounded size, so each group is small.
    """
    grouped = scored.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("sample_no", "predicted_strength", "warnings"))).alias("__s")
    )
    return grouped.select(
        "request_id",
        F.transform("__s", lambda s: s["sample_no"]).alias("sample_nos"),
        F.transform("__s", lambda s: s["predicted_strength"]).alias("predicted_strengths_MPa"),
        F.transform("__s", lambda s: s["warnings"]).alias("warnings"),
    )


def to_response_json(packed: DataFrame) -> DataFrame:
    """Response bodies as JSON text, one per request."""
    return packed.select(
        "request_id",
        F.to_json(F.struct("predicted_strengths_MPa", "warnings")).alias("response"),
    )
