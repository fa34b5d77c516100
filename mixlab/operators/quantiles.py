"""Exact quantiles of columns of any size.

Spark's ``percentile`` and ``percentile_approx`` send a buffer of every column and partition
to one task, which grows with the number of partitions. Here values are counted in ranges
instead: the range that holds a wanted position is cut into finer ones until it holds a
single value. Counts are added up before they are shuffled, so every task stays small.
A small sample tells where to look first, so that one pass mostly finds the value; where the
sample misleads, the search starts from wide ranges.
"""

from functools import reduce
from math import ceil, floor, isfinite, sqrt
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mixlab.functions.numeric import null_nan
from mixlab.session import scratch_path

#: Up to so many rows, each value is counted for itself.
MOST_VALUES = 1 << 18
#: Rows of the sample that tells where the quantiles of a larger table are.
SAMPLE = 20_000
#: First ranges of a larger table for each factor e of magnitude, and finer ranges within one range.
MAGNITUDES, PARTS = 256, 1024


def value_sample(df: DataFrame, columns, most: int = MOST_VALUES) -> pd.DataFrame | None:
    """Some rows of the columns, to tell where their quantiles are; None where ``df`` has up to ``most`` rows."""
    n = df.count()
    if n <= most:
        return None
    return df.select(*[null_nan(c).cast("double").alias(c) for c in columns]).sample(min(1.0, SAMPLE / n), seed=1).toPandas()


def exact_quantiles(df: DataFrame, columns, shares, most: int = MOST_VALUES) -> dict:
    """``{column: [value per share]}``, interpolated linearly over the values present.

    NULL and NaN are missing; a column without values gives None for every share.
    """
    columns = list(columns)
    return quantiles_near(df, columns, shares, value_sample(df, columns, most)) if columns else {}


def quantiles_near(df: DataFrame, columns: list, shares, sample: pd.DataFrame | None) -> dict:
    """``exact_quantiles`` with a ``value_sample`` at hand. The sample only saves time: all values are counted."""
    values = df.select(*[null_nan(c).cast("double").alias(str(i)) for i, c in enumerate(columns)])
    if sample is None:
        held = _held(values, shares, F.col("v"))
    else:
        held = _held_near(values, shares, {str(i): _around(sample[c], shares) for i, c in enumerate(columns)})
        if rest := [c for c in values.columns if c not in {r["column"] for r in held}]:
            held += _held(values.select(*rest), shares, _magnitude(F.col("v")))
    sizes = {r["column"]: r["total"] for r in held}
    ends = {(c, rank) for c, n in sizes.items() for rank in _ranks(n, shares)}
    found, spans = {}, {}
    _place(held, {c: {rank for at, rank in ends if at == c} for c in sizes}, {c: (c, 0) for c in sizes}, found, spans)
    while spans:
        spans = _narrowed(values, spans, found)
    out = {}
    for i, c in enumerate(columns):
        at = [s * (sizes[str(i)] - 1) for s in shares] if str(i) in sizes else []
        out[c] = [_between(found[str(i), floor(p)], found[str(i), ceil(p)], p) for p in at] or [None] * len(shares)
    return out


def _ranks(n: int, shares) -> set:
    """The positions, from 0, next to each share of ``n`` values."""
    return {end(s * (n - 1)) for s in shares for end in (floor, ceil)}


def _held(values: DataFrame, shares, part: Column) -> list:
    """The ranges (equal ``part``) of each column that hold a wanted position, with the column's number of values."""
    listed = values.unpivot([], values.columns, "column", "v").filter("v IS NOT NULL")
    places = [F.lit(float(s)) * (F.col("total") - 1) for s in shares]
    wanted = reduce(or_, [(F.floor(p) < F.col("upto")) & (F.ceil(p) >= F.col("upto") - F.col("n")) for p in places])
    return _ranges(listed, "column", part).withColumn("total", F.sum("n").over(Window.partitionBy("column"))).filter(wanted).collect()


def _around(sample: pd.Series, shares) -> list:
    """Rising spans (low, high) of values that very likely hold the shares' quantiles; none where the sample can't tell."""
    seen = sample.dropna().sort_values().to_numpy()
    spans = []
    for s in sorted(shares) if len(seen) else []:
        place, reach = s * (len(seen) - 1), 5 * sqrt(len(seen) * s * (1 - s)) + 1
        low, high = float(seen[max(0, floor(place - reach))]), float(seen[min(len(seen) - 1, ceil(place + reach))])
        if spans and low <= spans[-1][1]:
            before = spans.pop()
            low, high = before[0], max(high, before[1])
        spans.append((low, high))
    return spans if all(isfinite(high - low) for low, high in spans) else []


def _held_near(values: DataFrame, shares, around: dict) -> list:
    """As ``_held``, from one count of the values in fine ranges within the spans ``around`` the quantiles and between them.

    Columns with a wanted position outside their spans are left out.
    """
    around = {c: spans for c, spans in around.items() if spans}
    if not around:
        return []
    most = max(map(len, around.values()))
    # Spans that only fill up a column's list lie behind its last one and get no values.
    edges = {c: [(low, high, (high - low) or 1.0) for low, high in spans + spans[-1:] * (most - len(spans))] for c, spans in around.items()}
    if len(edges) == 1:
        ((column, own),) = edges.items()
        listed = values.select(F.lit(column).alias("column"), F.col(column).alias("v")).filter("v IS NOT NULL")
        ends = [tuple(map(F.lit, span)) for span in own]
    else:
        names = [[f"{kind}{i}" for kind in ("low", "high", "width")] for i in range(most)]
        table = values.sparkSession.createDataFrame([(c, *sum(own, ())) for c, own in edges.items()], "column string, " + ", ".join(f"{n} double" for n in sum(names, [])))
        listed = values.select(*edges).unpivot([], list(edges), "column", "v").filter("v IS NOT NULL").join(F.broadcast(table), "column")
        ends = [tuple(map(F.col, own)) for own in names]
    part, stride = F.lit(most * (PARTS + 2)), PARTS + 2
    for i, (low, high, width) in reversed(list(enumerate(ends))):
        inside = F.floor((F.col("v") - low) / width * PARTS) + (i * stride + 1)
        part = F.when(F.col("v") < low, F.lit(i * stride)).when(F.col("v") <= high, inside).otherwise(part)
    counts = listed.groupBy("column", part.alias("part")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    # A few thousand ranges per column, however many rows there are.
    ranges = {c: [] for c in edges}
    for r in sorted(counts.collect(), key=lambda r: r["part"]):
        ranges[r["column"]].append(r)
    held = []
    for c, own in ranges.items():
        total, upto, hits = sum(r["n"] for r in own), 0, []
        ranks = _ranks(total, shares) if total else set()
        for r in own:
            if any(upto <= rank < upto + r["n"] for rank in ranks):
                hits.append((r, upto + r["n"]))
            upto += r["n"]
        if all(r["part"] % stride or r["low"] == r["high"] for r, _ in hits):
            held += [Row(column=c, n=r["n"], low=r["low"], high=r["high"], upto=upto, total=total) for r, upto in hits]
    return held


def _between(low: float, high: float, place: float) -> float:
    return low if low == high else (ceil(place) - place) * low + (place - floor(place)) * high


def _magnitude(v: Column) -> Column:
    """A number that rises with ``v`` and is equal for values of nearly the same size."""
    size = F.floor((F.log(F.abs(v)) + 800) * MAGNITUDES + 1)
    return F.when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size)


def _ranges(listed: DataFrame, key: str, part: Column) -> DataFrame:
    """Number, least and largest of the values ``v`` in each part of ``key``, and how many lie in it or below."""
    counts = listed.groupBy(key, part.alias("part")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    return counts.withColumn("upto", F.sum("n").over(Window.partitionBy(key).orderBy("part")))


def _place(held: list, wanted: dict, of: dict, found: dict, spans: dict) -> None:
    """Positions in ranges of a single value go to ``found``, the others to ``spans``.

    ``of`` has the column of each key and how many of its values lie below the key's range.
    ``spans`` maps column, least and largest value and the number of values below to positions.
    """
    for r in held:
        column, below = of[r[0]]
        first = below + r["upto"] - r["n"]
        for rank in wanted[r[0]]:
            if first <= rank < first + r["n"]:
                if r["low"] == r["high"]:
                    found[column, rank] = r["low"]
                else:
                    spans.setdefault((column, r["low"], r["high"], first), set()).add(rank)


def _narrowed(values: DataFrame, spans: dict, found: dict) -> dict:
    """Cut each span into finer ranges; returns those that still hold several values and a wanted position."""
    keys = {str(i): span for i, span in enumerate(spans)}
    inside = values.select(*[F.when(F.col(c).between(low, high), F.col(c)).alias(k) for k, (c, low, high, _) in keys.items()])
    edges = values.sparkSession.createDataFrame([(k, low, high) for k, (_, low, high, _) in keys.items()], "span string, low double, high double")
    listed = inside.unpivot([], inside.columns, "span", "v").filter("v IS NOT NULL").join(F.broadcast(edges), "span")
    # Both ends have the same sign and nearly the same size, so their difference is neither 0 nor infinite.
    part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * PARTS)
    ranges = _ranges(listed.select("span", "v", part.alias("p")), "span", F.col("p"))
    ranks = {k: spans[span] for k, span in keys.items()}
    here = [(F.col("span") == k) & (F.col("upto") > r - keys[k][3]) & (F.col("upto") - F.col("n") <= r - keys[k][3]) for k, rs in ranks.items() for r in rs]
    left = {}
    _place(ranges.filter(reduce(or_, here)).collect(), ranks, {k: (c, below) for k, (c, _, _, below) in keys.items()}, found, left)
    return left


def group_medians(df: DataFrame, keys: list, value: str, buckets: int = 1024) -> DataFrame:
    """Exact median of ``value`` in every group: the keys, ``n`` and ``median``.

    Equal values are counted first. The two middle positions of all groups then close in on
    their values together: each pass counts the values of a group in ``buckets`` equal ranges
    and goes on in the one that holds the position. No task holds the values of a group.
    NULL and NaN are missing; a group without values has no row.
    """
    named = df.select(*keys, null_nan(value).alias("v")).filter("v IS NOT NULL")
    counts = _written(named.groupBy(*keys, "v").agg(F.count("*").alias("c")), "value-counts")
    sizes = counts.groupBy(*keys).agg(F.sum("c").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    middle = F.explode(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)).alias("rank")
    spans = _written(sizes.select(*keys, "n", "low", "high", middle).withColumn("half", F.monotonically_increasing_id()), "medians")
    found = spans.filter("low = high")
    while not (wide := spans.filter("low < high")).isEmpty():
        here = [F.col(f"w.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
        inside = wide.alias("w").join(counts.alias("c"), [*here, F.col("v").between(F.col("low"), F.col("high"))])
        # Halves first: the width of a range may itself be too large for a double.
        part = F.floor((F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * buckets)
        ranges = inside.groupBy("half", "rank", part.alias("part")).agg(
            F.sum("c").alias("c"), F.min("v").alias("low"), F.max("v").alias("high"), *[F.first(F.col(f"w.{k}")).alias(k) for k in keys], F.first("n").alias("n")
        )
        upto = F.sum("c").over(Window.partitionBy("half").orderBy("part"))
        hit = ranges.withColumn("upto", upto).filter("rank <= upto AND rank > upto - c")
        spans = _written(hit.select(*keys, "n", "low", "high", (F.col("rank") - F.col("upto") + F.col("c")).alias("rank"), "half"), "medians")
        found = found.union(spans.filter("low = high"))
    return found.groupBy(*keys).agg(F.first("n").alias("n"), (F.sum(F.col("low") / 2)).alias("median"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
