"""Lab comparisons, drift and importance on made-up rows, against values worked out by hand or by brute force."""

import datetime
import math

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.operators import labs
from mixlab.operators.quantiles import group_medians
from mixlab.plans import modelling

SCHEMA = "test_id long, Source string, " + ", ".join(f"{c} double" for c in [*profile.BASE, profile.LABEL])
DAY = datetime.date(2025, 3, 1)


def row(test_id, source, cement=300.0, age=28.0, strength=40.0, water=150.0):
    return (test_id, source, cement, 0.0, 0.0, water, 5.0, 1000.0, 700.0, age, strength)


def test_repeats_count_once_for_each_later_lab(spark):
    tests = spark.createDataFrame([
        row(1, "a"), row(2, "b"), row(3, "c"), row(4, "a"), row(2, "b"),
        row(5, "b", 310.0, float("nan")), row(6, "a", 310.0, None), row(7, "a", 320.0),
    ], SCHEMA)
    got = {tuple(r) for r in labs.cross_lab_repeats(tests).collect()}
    assert got == {("a", "b", 1), ("a", "c", 1), ("b", "c", 1), ("b", "a", 1)}


def test_strength_bands_and_reference(spark):
    tests = spark.createDataFrame([
        row(1, "a", age=7.0, strength=20.0), row(1, "a", age=7.0, strength=20.0), row(2, "a", age=7.5, strength=30.0),
        row(3, "a", strength=40.0), row(4, "a", strength=60.0), row(5, "a", strength=-1.0), row(6, "a", strength=None),
        row(7, "b", age=365.0, strength=50.0), row(8, "b", age=366.0), row(9, "b", age=0.5), row(10, "c", strength=0.0),
    ], SCHEMA)
    got = {tuple(r) for r in labs.strength_gain_by_age(tests).collect()}
    assert got == {("a", 7, 1, 20.0, 0.4), ("a", 14, 1, 30.0, 0.6), ("a", 28, 2, 50.0, 1.0), ("b", 365, 1, 50.0, None), ("c", 28, 1, 0.0, None)}


def test_group_medians_close_in_on_any_values(spark):
    rng = np.random.default_rng(3)
    groups = {"even": rng.normal(0, 1, 400), "odd": 10.0 ** rng.uniform(-30, 30, 401), "same": np.full(9, 2.5), None: rng.integers(0, 5, 50) * 1.0}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("empty", None), ("empty", float("nan"))]
    got = {r.g: (r.n, r["median"]) for r in group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", buckets=4).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g][0] == len(values) and math.isclose(got[g][1], np.median(values), rel_tol=1e-12)


def samples(spark, rng, n, low, high):
    values = rng.integers(low, high, (n, 8)).astype(float).tolist()
    return spark.createDataFrame([(DAY, *v) for v in values], "month date, " + ", ".join(f"{c} double" for c in profile.BASE))


def formula(text):
    return SQLTransformer(statement=f"SELECT *, {text} AS prediction FROM __THIS__")


@pytest.mark.filterwarnings("ignore:scored without")
def test_foreign_names_and_absent_inputs(spark):
    tests = spark.createDataFrame([row(1, "a"), row(2, "a", cement=None)], SCHEMA)
    model = formula("coalesce(Slag, 3.0) + FineAggregate + coalesce(Binder, 0.0)")
    foreign = tests.select(F.col("FineAggregate").alias("fine_aggregate"), F.col("Cement").alias("cement"), F.lit("x").alias("Odd.name"), "test_id")
    got = modelling.score_foreign_table(spark, foreign, model).orderBy("test_id").collect()
    assert got[0].asDict() == {"fine_aggregate": 700.0, "cement": 300.0, "Odd.name": "x", "test_id": 1, "Predicted_Strength": 1003.0}
    assert got[1].Predicted_Strength == 703.0
    with pytest.raises(ValueError, match="Cement"):
        modelling.score_foreign_table(spark, foreign.withColumn("Cement_", F.lit(1.0)).withColumnRenamed("Odd.name", "x"), model)
