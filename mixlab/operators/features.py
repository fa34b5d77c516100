"""Derived mix features.

Two variants exist on purpose. ``derive_features`` is the training-time form:
a missing binder term makes Binder missing. ``derive_absent_features`` is the
scoring-time form: it computes only derived columns the input lacks and counts
missing binder terms as zero. Both are narrow projections (no shuffle).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import null_nan, safe_ratio, zero_if_missing


def water_cement_ratio():
    return safe_ratio("Water", "Cement")


def fine_coarse_ratio():
    return safe_ratio("FineAggregate", "CoarseAggregate")


def binder_strict():
    """Cement + Slag + FlyAsh; missing when any term is missing."""
    return null_nan("Cement") + null_nan("Slag") + null_nan("FlyAsh")


def binder_lenient():
    """Cement + Slag + FlyAsh with missing terms counted as 0."""
    return zero_if_missing("Cement") + zero_if_missing("Slag") + zero_if_missing("FlyAsh")


def total_mass(columns):
    """Sum of the component columns present, missing counted as 0."""
    present = [c for c in profile.COMPONENTS if c in columns]
    if not present:
        return F.lit(0.0)
    total = zero_if_missing(present[0])
    for c in present[1:]:
        total = total + zero_if_missing(c)
    return total


def derive_features(df: DataFrame) -> DataFrame:
    """Add the four training-time derived features; input columns unchanged."""
    return df.withColumns(
        {
            "Water_Cement_Ratio": water_cement_ratio(),
            "Binder": binder_strict(),
            "Fine_to_Coarse_Ratio": fine_coarse_ratio(),
            "Total_Material_Mass": total_mass(df.columns),
        }
    )


def derive_absent_features(df: DataFrame) -> DataFrame:
    """Scoring-time derived features: only those the input does not supply."""
    wanted = {
        "Water_Cement_Ratio": water_cement_ratio,
        "Binder": binder_lenient,
        "Fine_to_Coarse_Ratio": fine_coarse_ratio,
        "Total_Material_Mass": lambda: total_mass(df.columns),
    }
    absent = {name: make() for name, make in wanted.items() if name not in df.columns}
    return df.withColumns(absent) if absent else df


def add_absent_base(df: DataFrame) -> DataFrame:
    """Add base columns the input lacks, as missing values."""
    absent = {c: F.lit(None).cast("double") for c in profile.BASE if c not in df.columns}
    return df.withColumns(absent) if absent else df


def align_features(df: DataFrame, keep=()) -> DataFrame:
    """Exactly the twelve model features in model order (absent ones as missing), NaN as NULL."""
    cols = [F.col(k) for k in keep]
    for c in profile.FEATURES:
        cols.append((null_nan(c) if c in df.columns else F.lit(None).cast("double")).alias(c))
    return df.select(*cols)
