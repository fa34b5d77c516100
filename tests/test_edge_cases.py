"""Hand-computed cases for thresholds, missing values and the order-dependent cleaning steps."""


import pytest

from mixlab.functions.numeric import parse_number
from mixlab.functions.text import camel_case
from mixlab.operators import clean, features, rules
from mixlab import profile

BASE_SCHEMA = "test_id long, Source string, " + ", ".join(f"{c} double" for c in profile.BASE + ["Strength"])
STANDARD = [540.0, 0.0, 0.0, 162.0, 2.5, 1040.0, 676.0, 28.0]


def mixes(spark, rows):
    return spark.createDataFrame(rows, BASE_SCHEMA)


def with_(values, **changes):
    out = dict(zip(profile.BASE, values))
    out.update(changes)
    return [out[c] for c in profile.BASE]


def audit(spark, base_values, strength=None):
    df = mixes(spark, [(1, "lab", *base_values, strength)])
    return rules.audit_warnings(df).select("warnings").first()[0]


def test_standard_mix_features_and_no_warnings(spark):
    df = features.derive_absent_features(mixes(spark, [(1, "lab", *STANDARD, 79.99)]))
    r = df.first()
    assert r.Water_Cement_Ratio == pytest.approx(0.3)
    assert r.Binder == 540.0
    assert r.Fine_to_Coarse_Ratio == pytest.approx(0.65)
    assert r.Total_Material_Mass == 2420.5
    assert audit(spark, STANDARD) == []


def test_cement_zero_fires_three_rules(spark):
    assert audit(spark, with_(STANDARD, Cement=0.0)) == ["no_cement", "no_binder", "wc_low"]


def test_coarse_zero_shows_ratio_as_zero(spark):
    assert audit(spark, with_(STANDARD, CoarseAggregate=0.0)) == ["fine_coarse_range:0.00"]


def test_age_range_ends_pass(spark):
    assert audit(spark, with_(STANDARD, Age=365.0)) == []
    assert audit(spark, with_(STANDARD, Age=366.0)) == ["age_high"]


def test_binder_missing_rules_differ(spark):
    df = mixes(spark, [(1, "lab", *with_(STANDARD, Slag=None), None)])
    assert features.derive_features(df).first().Binder is None
    assert features.derive_absent_features(df).first().Binder == 540.0


def test_unlabelled_batch_features_and_audit(spark):
    rows = [
        (200, 0, 0, 80, 0, 1050, 450, 1, 0.4, 200, 0.428571, 1780, []),
        (250, 1, 1, 100, 1, 950, 550, 2, 0.4, 252, 0.578947, 1853, []),
        (300, 2, 2, 120, 2, 850, 650, 7, 0.4, 304, 0.764706, 1926, []),
        (350, 3, 3, 140, 3, 750, 750, 14, 0.4, 356, 1.0, 1999, []),
        (400, 4, 4, 160, 4, 650, 850, 28, 0.4, 408, 1.307692, 2072, []),
        (500, 5, 5, 180, 5, 550, 950, 90, 0.36, 510, 1.727273, 2195, ["fine_coarse_range"]),
    ]
    df = mixes(spark, [(i, "lab", *[float(v) for v in r[:8]], None) for i, r in enumerate(rows)])
    got = rules.audit_warnings(df).orderBy("test_id").collect()
    for r, g in zip(rows, got):
        assert g.Water_Cement_Ratio == pytest.approx(r[8], abs=1e-6)
        assert g.Binder == pytest.approx(r[9])
        assert g.Fine_to_Coarse_Ratio == pytest.approx(r[10], abs=1e-6)
        assert g.Total_Material_Mass == pytest.approx(r[11])
        assert [w.split(":")[0] for w in g.warnings] == r[12]


def test_message_values_round_half_even_on_binary_value(spark):
    # 60.25 is exact in binary and rounds to even; 2.675 is just below in binary.
    msg = audit(spark, with_(STANDARD, Superplasticizer=60.25))
    assert msg == ["plasticizer_range:60.2"]


def test_number_parsing(spark):
    df = spark.createDataFrame([(t,) for t in ["1e3", " 540.0 ", "1,5", "1d", "NaN", "", "n/a", "-", "?", "1_000", ".5", None]], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1000.0, 540.0, None, None, None, None, None, None, None, None, 0.5, None]


def test_camel_case(spark):
    df = spark.createDataFrame([("fly_ash",), ("CEMENT",), ("Water_Cement_Ratio",), ("fine_Aggregate",), ("cEMENT",)], "n string")
    got = [r[0] for r in df.select(camel_case("n")).collect()]
    assert got == ["FlyAsh", "CEMENT", "WaterCementRatio", "FineAggregate", "CEMENT"]


def test_physical_constraints_cases(spark):
    df = mixes(
        spark,
        [
            (1, "a", *with_(STANDARD, Water=0.0), None),
            (2, "a", *with_(STANDARD, Cement=-1.0), 30.0),
            (3, "a", *with_(STANDARD, Slag=-1.0), 30.0),
            (4, "a", *with_(STANDARD), -5.0),
            (5, "a", *with_(STANDARD, Age=float("nan")), 30.0),
        ],
    )
    got = {r.test_id: r for r in clean.physical_constraints(df).collect()}
    assert set(got) == {1, 3, 4}
    assert got[1].Strength == 0.0
    assert got[3].Slag is None
    assert got[4].Strength == -5.0


def test_iqr_filter_drops_missing_and_keeps_single_value(spark):
    vals = [0.0, 0.0, 0.0, 0.0, 5.0, None]
    df = mixes(spark, [(i, "a", v, *STANDARD[1:], 1.0) for i, v in enumerate(vals)])
    got = sorted(r.Cement for r in clean.iqr_filter(df, "Cement").collect())
    assert got == [0.0, 0.0, 0.0, 0.0]


def test_sequential_fences_use_survivors(spark):
    xs = [1, 2, 3, 4, 5, 6, 100]
    ys = [1, 2, 3, 4, 5, 14, 50]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))], "id long, x double, y double")
    got = clean.iqr_filter_sequential(df, ["x", "y"]).count()
    assert got == 5
    fences = clean.quartile_fences(df, ["x", "y"], 3.0)
    at_once = df.filter(clean.within("x", *fences["x"]) & clean.within("y", *fences["y"])).count()
    assert at_once == 6


def test_clip_keeps_missing_and_floors_at_zero(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    df = mixes(spark, [(i, "a", v, *STANDARD[1:], 1.0) for i, v in enumerate(vals)])
    got = [r.Cement for r in clean.iqr_clip(df).orderBy("test_id").collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 10.0, None]


def test_dedupe_keeps_lowest_id_and_is_idempotent(spark):
    rows = [(5, "b", *STANDARD, 30.0), (3, "a", *STANDARD, 30.0), (7, "c", *with_(STANDARD, Slag=None), 30.0),
            (9, "d", *with_(STANDARD, Slag=float("nan")), 30.0)]
    df = mixes(spark, rows)
    once = clean.dedupe_keep_first(df)
    assert sorted(r.test_id for r in once.collect()) == [3, 7]
    assert sorted(r.test_id for r in clean.dedupe_keep_first(once).collect()) == [3, 7]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from mixlab.sources.tables import mix_tests

    df = mix_tests(spark, small_dir)
    a = clean.clean_mixes(df).select("test_id").orderBy("test_id").collect()
    b = clean.clean_mixes(df.repartition(13)).select("test_id").orderBy("test_id").collect()
    assert a == b


def test_funnel_counts_add_up(spark, small_dir):
    from mixlab.sources.tables import mix_tests

    df = mix_tests(spark, small_dir)
    rows = clean.cleaning_funnel(df).orderBy("step_no").collect()
    assert df.count() - sum(r.rows_removed for r in rows) == rows[-1].rows_left
    assert rows[-1].rows_left == clean.clean_mixes(df).count()
