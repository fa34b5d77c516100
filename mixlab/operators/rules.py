"""Validation and plausibility rules as Column expressions.

A rule is a code plus a predicate; a row's list of broken rules is built with
``array_compact(array(when(predicate, code), ...))`` so the whole audit stays
one generated projection, without Python per row.
"""

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import fixed, null_nan, zero_if_missing
from mixlab.operators.features import derive_absent_features


@dataclass(frozen=True)
class Rule:
    code: str
    predicate: Callable[[Callable[[str], Column]], Column]
    value: Optional[str] = None
    decimals: int = 0

    def fires(self, get) -> Column:
        return F.coalesce(self.predicate(get), F.lit(False))

    def message(self, get) -> Column:
        if self.value is None:
            return F.lit(self.code)
        return F.concat(F.lit(self.code + ":"), fixed(get(self.value), self.decimals))


def _outside(v, lo, hi):
    return (v < F.lit(lo)) | (v > F.lit(hi))


# Plausibility audit, in rule order; evaluated on values with missing as 0.
AUDIT_RULES = [
    Rule("no_cement", lambda g: g("Cement") <= 0),
    Rule("no_water", lambda g: g("Water") <= 0),
    Rule("no_binder", lambda g: g("Binder") <= 0),
    Rule("wc_low", lambda g: g("Water_Cement_Ratio") < profile.WC_RATIO_MIN),
    Rule("wc_high", lambda g: g("Water_Cement_Ratio") > profile.WC_RATIO_MAX),
    Rule("age_low", lambda g: g("Age") < profile.AGE_MIN_DAYS),
    Rule("age_high", lambda g: g("Age") > profile.AGE_MAX_DAYS),
    Rule(
        "mass_range",
        lambda g: _outside(g("Total_Material_Mass"), profile.MASS_MIN, profile.MASS_MAX),
        "Total_Material_Mass",
        0,
    ),
    Rule(
        "fine_coarse_range",
        lambda g: _outside(g("Fine_to_Coarse_Ratio"), profile.FINE_COARSE_MIN, profile.FINE_COARSE_MAX),
        "Fine_to_Coarse_Ratio",
        2,
    ),
    Rule(
        "plasticizer_range",
        lambda g: _outside(g("Superplasticizer"), profile.PLASTICIZER_MIN, profile.PLASTICIZER_MAX),
        "Superplasticizer",
        1,
    ),
]

# Critical rules: a mix without cement or water cannot be scored.
CRITICAL_RULES = [
    Rule("invalid_cement", lambda g: g("Cement") <= 0),
    Rule("invalid_water", lambda g: g("Water") <= 0),
]


def _range_rules():
    rules = [
        Rule("cement_nonpositive", lambda g: g("Cement") <= 0),
        Rule("water_nonpositive", lambda g: g("Water") <= 0),
    ]
    for c in ["Slag", "FlyAsh", "Superplasticizer", "CoarseAggregate", "FineAggregate"]:
        rules.append(Rule(f"{c.lower()}_negative", lambda g, c=c: g(c) < 0))
    rules.append(Rule("age_below_1", lambda g: g("Age") < profile.AGE_MIN_DAYS))
    return rules


# Input range rules of a batch upload; missing values break none.
RANGE_RULES = _range_rules()

# Per-row input validation: the range rules plus a water to cement ratio cap.
ROW_RULES = RANGE_RULES + [
    Rule(
        "wc_above_1",
        lambda g: (g("Cement") > 0) & (F.try_divide(g("Water"), g("Cement")) > profile.WC_RATIO_CAP),
    )
]

# Order in which the batch check reports its rules.
VIOLATION_ORDER = ["cement_nonpositive", "water_nonpositive", "age_below_1"] + [
    f"{c.lower()}_negative" for c in ["Slag", "FlyAsh", "Superplasticizer", "CoarseAggregate", "FineAggregate"]
]


def filled_getter(columns):
    """Column accessor on a copy with every missing or NaN value as 0."""
    cols = set(columns)

    def get(name):
        return zero_if_missing(name) if name in cols else F.lit(0.0)

    return get


def missing_getter(columns):
    """Column accessor where NaN is missing (NULL), so missing breaks no rule."""
    cols = set(columns)

    def get(name):
        return null_nan(name) if name in cols else F.lit(None).cast("double")

    return get


def messages(rules, get) -> Column:
    return F.array_compact(F.array(*[F.when(r.fires(get), r.message(get)) for r in rules]))


def audit_column(columns) -> Column:
    """Warnings list of the plausibility audit; expects the derived features present."""
    return messages(AUDIT_RULES, filled_getter(columns))


def audit_warnings(df: DataFrame, name: str = "warnings") -> DataFrame:
    """Attach the plausibility warnings; no value changes and no row is dropped.

    Derived features the input lacks are computed scoring-style first.
    """
    with_features = derive_absent_features(df)
    return with_features.withColumn(name, audit_column(with_features.columns))


def business_rules(df: DataFrame) -> DataFrame:
    """Add ``critical`` (missing cement or water) and ``valid`` (no critical message)."""
    get = missing_getter(df.columns)
    return df.withColumn("critical", messages(CRITICAL_RULES, get)).withColumn(
        "valid", F.size("critical") == 0
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``errors`` (broken input rules, ratio cap included) and ``valid``."""
    get = missing_getter(df.columns)
    return df.withColumn("errors", messages(ROW_RULES, get)).withColumn("valid", F.size("errors") == 0)


def violation_counts(df: DataFrame) -> DataFrame:
    """Rows breaking each range rule (positive counts only), plus 'any'; one aggregation."""
    get = missing_getter(df.columns)
    by_code = {r.code: r for r in RANGE_RULES}
    present = [c for c in VIOLATION_ORDER if _rule_applies(by_code[c], df.columns)]
    aggs = [F.count_if(by_code[c].fires(get)).alias(c) for c in present]
    any_rule = F.lit(False)
    for c in present:
        any_rule = any_rule | by_code[c].fires(get)
    aggs.append(F.count_if(any_rule).alias("any"))
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations")) for c in present + ["any"]])
        ).alias("r"),
        (F.col("any") == 0).alias("batch_ok"),
    )
    out = stacked.select("r.rule", "r.violations", "batch_ok")
    return out.filter((F.col("violations") > 0) | (F.col("rule") == "any"))


def _rule_applies(rule: Rule, columns) -> bool:
    """A rule over an absent column is skipped."""
    names = {
        "cement_nonpositive": "Cement",
        "water_nonpositive": "Water",
        "age_below_1": "Age",
    }
    col = names.get(rule.code)
    if col is None:
        col = next(c for c in profile.COMPONENTS if c.lower() + "_negative" == rule.code)
    return col in columns


def enforce_contract(samples: DataFrame, endpoint_col: str = "endpoint") -> DataFrame:
    """Apply the request schema per sample.

    Optional components default to 0 when NULL; Cement, Water and Age are
    required; components must not be negative and Age at least 1; evaluation
    samples need a non-negative true_strength. A bad sample rejects only itself.
    """
    defaults = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in profile.REQUEST_OPTIONAL}
    out = samples.withColumns(defaults)
    checks = []
    for c in profile.REQUEST_REQUIRED:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"missing_{c.lower()}")))
    for c in profile.COMPONENTS:
        checks.append(F.when(F.col(c) < 0, F.lit(f"{c.lower()}_negative")))
    checks.append(F.when(F.col("Age") < profile.AGE_MIN_DAYS, F.lit("age_below_1")))
    is_eval = F.col(endpoint_col) == F.lit("/evaluate")
    checks.append(F.when(is_eval & F.col("true_strength").isNull(), F.lit("missing_true_strength")))
    checks.append(F.when(is_eval & (F.col("true_strength") < 0), F.lit("true_strength_negative")))
    out = out.withColumn("violations", F.array_compact(F.array(*checks)))
    return out.withColumn("accepted", F.size("violations") == 0)
