"""Cleaning operators: de-duplication, physical constraints, outlier fences.

Scale notes
-----------
* De-duplication is one aggregation on the measurement key with a ``min_by``
  per key (sort-based, as its buffer holds the whole row). Partial aggregation
  runs before the shuffle, so a key holding a third of all rows (for instance
  an all-missing measurement) is collapsed map-side and never lands whole in
  one task.
* Quartiles are exact and never gather a column in one task (``quantiles.py``);
  ``approx_quartile_fences`` takes one pass instead of several.
* Only fence constants (two numbers per column) reach the Spark driver; rows never do.
"""

from dataclasses import dataclass
from typing import List, Optional

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab import profile
from mixlab.functions.numeric import clip, null_nan
from mixlab.operators.quantiles import exact_quantiles, quantiles_near, value_sample

MEASUREMENT_KEY = profile.BASE + [profile.LABEL]


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """NaN becomes NULL in the given (default: all double) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_nan(c) for c in present}) if present else df


def dedupe_keep_first(df: DataFrame, order_col: str = "test_id", key=None) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of each identical measurement.

    NaN and NULL are the same missing value in the key; other columns, Source
    included, are not in the key and are returned unchanged from the kept row.
    """
    key = [c for c in (key or MEASUREMENT_KEY) if c in df.columns]
    others = [c for c in df.columns]
    key_cols = [null_nan(c).alias(f"__k_{i}") for i, c in enumerate(key)]
    kept = (
        df.select(*key_cols, F.struct(*[F.col(c) for c in others]).alias("__row"), F.col(order_col).alias("__ord"))
        .groupBy(*[f"__k_{i}" for i in range(len(key))])
        .agg(F.min_by("__row", "__ord").alias("__row"))
    )
    return kept.select("__row.*")


def physical_constraints(df: DataFrame) -> DataFrame:
    """Physical plausibility, in order.

    Negative base values become missing; rows missing Cement, Water or Age are
    dropped; Strength becomes 0 where Cement, Water or Age is 0 (even when it
    was missing); rows still missing Strength are dropped. NaN is missing.
    """
    return physical_constraints_flagged(df).drop("__changed", "__zeroed")


def physical_constraints_flagged(df: DataFrame) -> DataFrame:
    """``physical_constraints`` plus flags telling which kept rows it changed."""
    base = [c for c in profile.BASE if c in df.columns]
    neg_any = F.lit(False)
    for c in base:
        neg_any = neg_any | F.coalesce(null_nan(c) < 0, F.lit(False))
    nulled = {c: F.when(null_nan(c) >= 0, null_nan(c)) for c in base}
    nulled[profile.LABEL] = null_nan(profile.LABEL)
    out = df.withColumn("__changed", neg_any).withColumns(nulled)
    out = out.dropna(subset=["Cement", "Water", "Age"])
    impossible = (F.col("Cement") == 0) | (F.col("Water") == 0) | (F.col("Age") == 0)
    zeroed = impossible & ~F.coalesce(F.col(profile.LABEL) == 0, F.lit(False))
    out = out.withColumn("__zeroed", zeroed).withColumn(
        profile.LABEL, F.when(impossible, F.lit(0.0)).otherwise(F.col(profile.LABEL))
    )
    return out.dropna(subset=[profile.LABEL])


def quartile_fences(df: DataFrame, columns: List[str], factor: float) -> dict:
    """Exact linearly interpolated Q1 and Q3 per column, as fences.

    Returns ``{column: (lo, hi)}``; both are None when the column has no values.
    """
    return {c: _fence(q, factor) for c, q in exact_quantiles(df, columns, (0.25, 0.75)).items()}


def approx_quartile_fences(df: DataFrame, columns: List[str], factor: float, accuracy: int = 10000) -> dict:
    """Fences from ``percentile_approx`` (rank error at most n / accuracy), bounded memory."""
    aggs = [
        F.percentile_approx(null_nan(c), F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias(c) for c in columns
    ]
    row = df.agg(*aggs).collect()[0]
    return {c: _fence(row[c], factor) for c in columns}


def _fence(quartiles, factor):
    if quartiles is None or quartiles[0] is None:
        return (None, None)
    q1, q3 = float(quartiles[0]), float(quartiles[1])
    iqr = q3 - q1
    return (q1 - factor * iqr, q3 + factor * iqr)


def within(column: str, lo, hi) -> Column:
    """Fence predicate; a missing value (or an empty fence) is outside."""
    if lo is None or hi is None:
        return F.lit(False)
    v = null_nan(column)
    # The plain range test is implied by the NaN-safe one; it can be pushed
    # into the Parquet scan to skip row groups by their min/max statistics.
    plain = (F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi))
    return plain & F.coalesce((v >= F.lit(lo)) & (v <= F.lit(hi)), F.lit(False))


def iqr_filter(df: DataFrame, column: str = "Cement", factor: float = profile.FENCE_FACTOR) -> DataFrame:
    """Keep rows whose ``column`` lies inside the interquartile fence of all rows."""
    lo, hi = quartile_fences(df, [column], factor)[column]
    return df.filter(within(column, lo, hi))


def approx_iqr_filter(df: DataFrame, column: str = "Cement", factor: float = profile.FENCE_FACTOR,
                      accuracy: int = 10000) -> DataFrame:
    """``iqr_filter`` with quartiles from a bounded-error estimate, for very large tables."""
    lo, hi = approx_quartile_fences(df, [column], factor, accuracy)[column]
    return df.filter(within(column, lo, hi))


@dataclass
class FenceStep:
    column: str
    lo: Optional[float]
    hi: Optional[float]
    rows_before: int


def sequential_fences(df: DataFrame, columns=None, factor: float = profile.FENCE_FACTOR):
    """Fence columns one after another, each on the survivors of the previous.

    ``df`` should be persisted by the caller: each step takes the quartiles of
    ``df`` filtered by the fences so far. The rows before each step are counted together.
    Returns the steps and the combined predicate.
    """
    columns = columns or MEASUREMENT_KEY
    keep = F.lit(True)
    fences, before = [], []
    # The sample loses the same rows as the table, so it tells where each column's quartiles are.
    sample = value_sample(df, columns)
    empty = False
    for c in columns:
        lo, hi = (None, None) if empty else _fence(quantiles_near(df.filter(keep), [c], (0.25, 0.75), sample)[c], factor)
        fences.append((lo, hi))
        before.append(F.count_if(keep))
        empty = lo is None
        keep = F.lit(False) if empty else keep & within(c, lo, hi)
        if sample is not None and not empty:
            sample = sample[sample[c].between(lo, hi)]
    counts = df.agg(*[n.alias(str(i)) for i, n in enumerate(before)]).first()
    return [FenceStep(c, lo, hi, n) for c, (lo, hi), n in zip(columns, fences, counts)], keep


def iqr_filter_sequential(df: DataFrame, columns=None, factor: float = profile.FENCE_FACTOR) -> DataFrame:
    """Remove outliers column by column; each column's quartiles use only survivors."""
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    _, keep = sequential_fences(base, columns, factor)
    return base.filter(keep)


def fill_rca_zero(df: DataFrame) -> DataFrame:
    present = [c for c in df.columns if "RCA" in c]
    return df.withColumns({c: F.coalesce(null_nan(c), F.lit(0.0)) for c in present}) if present else df


def prepare_for_fences(df: DataFrame, order_col: str = "test_id") -> DataFrame:
    """De-duplicate, enforce constraints, zero-fill RCA: the input of the outlier steps."""
    return fill_rca_zero(physical_constraints(dedupe_keep_first(df, order_col)))


def clean_mixes(df: DataFrame, remove_outliers: bool = True, order_col: str = "test_id") -> DataFrame:
    """Clean lab tests: de-duplicate, constraints, RCA zero-fill, sequential outlier removal.

    NaN is missing throughout and is returned as NULL.
    """
    out = nan_to_null(prepare_for_fences(df, order_col))
    if remove_outliers:
        out = iqr_filter_sequential(out)
    return out


def clip_to_fences(df: DataFrame, columns, factor: float, floor_zero: bool, fences: dict = None) -> DataFrame:
    """Clip each column to its own fence; missing stays missing; no row is dropped."""
    present = [c for c in columns if c in df.columns]
    fences = fences or quartile_fences(df, present, factor)
    exprs = {}
    for c in present:
        lo, hi = fences[c]
        if lo is None:
            exprs[c] = null_nan(c)
            continue
        if floor_zero:
            lo = max(0.0, lo)
        exprs[c] = clip(null_nan(c), lo, hi)
    return df.withColumns(exprs)


def clip_fences(df: DataFrame, columns, factor: float, floor_zero: bool) -> dict:
    present = [c for c in columns if c in df.columns]
    fences = quartile_fences(df, present, factor)
    if floor_zero:
        fences = {c: (None if lo is None else max(0.0, lo), hi) for c, (lo, hi) in fences.items()}
    return fences


def iqr_clip(df: DataFrame, columns=None, factor: float = profile.FENCE_FACTOR) -> DataFrame:
    """Clip base columns to [max(0, Q1 - 3 IQR), Q3 + 3 IQR]; Strength untouched."""
    return clip_to_fences(df, columns or profile.BASE, factor, floor_zero=True)


def iqr_clip_notebook(df: DataFrame, columns=None, factor: float = profile.NOTEBOOK_FENCE_FACTOR) -> DataFrame:
    """Exploration clipping: fence factor 1.5, no zero floor, label clipped too."""
    return clip_to_fences(df, columns or (profile.BASE + [profile.LABEL]), factor, floor_zero=False)


def iqr_outlier_counts(df: DataFrame, columns=None, factor: float = profile.FENCE_FACTOR) -> DataFrame:
    """Per column, values strictly outside the clipping fence (positive counts only)."""
    columns = [c for c in (columns or profile.BASE) if c in df.columns]
    fences = clip_fences(df, columns, factor, floor_zero=True)
    aggs = []
    names = []
    for c in columns:
        lo, hi = fences[c]
        if lo is None:
            continue
        v = null_nan(c)
        aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(c))
        names.append(c)
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, lo double, hi double, outliers bigint")
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(fences[c][0]).cast("double").alias("lo"),
                F.lit(fences[c][1]).cast("double").alias("hi"),
                F.col(c).cast("long").alias("outliers"),
            )
            for c in names
        ]
    )
    return wide.select(F.inline(rows)).filter(F.col("outliers") > 0)


def missing_profile(df: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` columns with most missing values (NULL, or NaN in doubles)."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in doubles:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns]))
    ).filter(F.col("missing") > 0)
    # At most one row per input column reaches this sort.
    ranked = stacked.orderBy(F.col("missing").desc(), F.col("column_name")).limit(top)
    from pyspark.sql import Window

    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("missing").desc(), F.col("column_name"))).cast("int").alias("rank"),
        "column_name",
        "missing",
    )


def cleaning_funnel(df: DataFrame, order_col: str = "test_id", columns=None) -> DataFrame:
    """Rows removed or changed by each cleaning step, with the rows left after it.

    Steps: duplicates, constraints, strength_zeroed, then one outlier step per
    fenced column. Input rows minus the removed rows equals the last rows left.
    """
    spark = df.sparkSession
    columns = columns or MEASUREMENT_KEY
    n_in = df.count()
    deduped = dedupe_keep_first(df, order_col).persist(StorageLevel.MEMORY_AND_DISK)
    n_dedup = deduped.count()
    flagged = fill_rca_zero(physical_constraints_flagged(deduped)).persist(StorageLevel.MEMORY_AND_DISK)
    stats = flagged.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("__changed").alias("changed"), F.count_if("__zeroed").alias("zeroed")
    ).collect()[0]
    n_cons = int(stats["n"])
    base = nan_to_null(flagged.drop("__changed", "__zeroed"))
    steps, keep = sequential_fences(base, columns, profile.FENCE_FACTOR)
    n_final = base.filter(keep).count()
    flagged.unpersist()
    deduped.unpersist()
    rows = [
        (1, "duplicates", n_in - n_dedup, 0, n_dedup),
        (2, "constraints", n_dedup - n_cons, int(stats["changed"]), n_cons),
        (3, "strength_zeroed", 0, int(stats["zeroed"]), n_cons),
    ]
    lefts = [s.rows_before for s in steps[1:]] + [n_final]
    prev = n_cons
    for i, (s, left) in enumerate(zip(steps, lefts)):
        rows.append((4 + i, f"outlier_{s.column}", prev - left, 0, left))
        prev = left
    return spark.createDataFrame(
        rows, "step_no int, step string, rows_removed bigint, rows_changed bigint, rows_left bigint"
    )
