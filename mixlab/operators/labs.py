"""Comparisons between labs: copied measurements and curing curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import null_nan
from mixlab.operators.clean import MEASUREMENT_KEY
from mixlab.operators.quantiles import group_medians

#: Last day of each age band.
AGE_BANDS = [3, 7, 14, 28, 56, 90, 180, 365]
#: The band that strengths are compared with.
REFERENCE_BAND = 28


def cross_lab_repeats(tests: DataFrame) -> DataFrame:
    """Per ordered pair of labs, how many measurements the second reported after the first.

    A measurement is folded to one short list of labs with their first reports, so its
    rows are never joined with each other, however often it was delivered.
    """
    key = [null_nan(c).alias(c) for c in MEASUREMENT_KEY]
    reports = tests.groupBy(*key, "Source").agg(F.min("test_id").alias("first"))
    labs = reports.groupBy(*MEASUREMENT_KEY).agg(F.array_sort(F.collect_list(F.struct("first", "Source"))).alias("labs")).filter(F.size("labs") > 1)
    later = labs.select("labs", F.posexplode("labs").alias("place", "lab"))
    pairs = later.select(F.col("lab.Source").alias("repeating_source"), F.explode(F.slice("labs", F.lit(1), F.col("place"))).alias("earlier"))
    return pairs.groupBy(F.col("earlier.Source").alias("first_source"), "repeating_source").agg(F.count("*").alias("measurements"))


def strength_gain_by_age(tests: DataFrame) -> DataFrame:
    """Per lab and age band: tests, median strength, and that median relative to the lab's at 28 days."""
    age, strength = null_nan("Age"), null_nan(profile.LABEL)
    band = F.coalesce(*[F.when(age <= end, end) for end in AGE_BANDS])
    counted = tests.dropDuplicates(["test_id"]).filter((strength >= 0) & age.between(profile.AGE_MIN_DAYS, AGE_BANDS[-1]))
    medians = group_medians(counted.select("Source", band.cast("int").alias("age_to"), strength.alias("strength")), ["Source", "age_to"], "strength")
    reference = medians.filter(F.col("age_to") == REFERENCE_BAND).select(F.col("Source").alias("lab"), F.col("median").alias("reference"))
    joined = medians.join(reference, F.col("Source").eqNullSafe(F.col("lab")), "left")
    return joined.select(
        "Source", "age_to", F.col("n").alias("tests"), F.col("median").alias("median_strength"),
        F.try_divide("median", "reference").alias("relative_strength"),
    )
