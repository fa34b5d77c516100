"""The language of web pages, from their text and from what surrounds it.

Four kinds of evidence are fused by Bayes' rule: how likely the text is in each
language by its letters, which language the markup declares, and how often the
languages occur on the page's host and under its address suffix. How far a
declaration can be trusted, and the priors of hosts and suffixes, are counted over all
pages. A host with few pages leans on its suffix, and that on all pages.

Languages are those of the training texts. Null and empty pages have no text evidence
and get the most likely language of their surroundings. Null addresses share one host.
Repeated rows count as often as they occur. Without training texts there is no language
to choose, and the result is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.tables import stored

SLOT_BITS = 16
#: Each letter is in three n-grams, so they count for a third.
GRAM = 3
#: Pages that the prior of a wider group weighs.
LEAN = 5.0
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def slots_of(text: str) -> np.ndarray:
    """The slots of all runs of three bytes of the text, in lower case and with single spaces."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) <= GRAM:
        return np.zeros(0, np.int64)
    mix = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    return (mix >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def count_letters(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` (lang, text), and the log chance of each slot by language."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*batch):
                own = sums.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                np.add.at(own, slots_of(text), 1)
        yield [(lang, int(slot), int(own[slot])) for lang, own in sums.items() for slot in np.flatnonzero(own)]

    table = map_rows(texts.dropna(), step, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), 1 << SLOT_BITS), 0.5)
    counts[table["lang"].map({lang: k for k, lang in enumerate(langs)}).to_numpy(int), table["slot"].to_numpy(int)] += table["n"].to_numpy()
    return langs, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, chances: np.ndarray) -> DataFrame:
    """For ``pages`` (page_id, url, html) the log likelihood of the text by language."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for ids, urls, declared, htmls in batches:
            yield [
                (i, u, d, (chances[:, slots_of(MARKUP.sub(" ", h))].sum(1, dtype=np.float64) / GRAM).tolist())
                for i, u, d, h in zip(ids, urls, declared, htmls)
            ]

    return map_rows(pages, step, "page_id long, url string, declared string, by_text array<double>")


def shares(rows: DataFrame, by: list[str], langs: list[str], wider: Column) -> DataFrame:
    """By group the share of each language among its pages, as an array, leaning on a wider group's."""
    counted = rows.groupBy(*by).agg(*[F.count_if(F.col("guess") == k).alias(f"n{k}") for k in range(len(langs))], F.count("*").alias("n"), F.first("wider").alias("wider"))
    own = [(F.col(f"n{k}") + LEAN * wider[k]) / (F.col("n") + LEAN) for k in range(len(langs))]
    return counted.select(*by, F.array(*own).alias("share"))


def identify(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``page_id``, ``lang`` and its ``confidence`` for ``pages`` (page_id, url, html), with the language by text alone.

    ``texts`` (lang, text) are texts of known languages.
    """
    langs, chances = count_letters(texts)
    if not langs:
        none = F.lit(None)
        return pages.select("page_id", none.cast("string").alias("lang"), none.cast("double").alias("confidence"), none.cast("string").alias("text_lang"))
    html = F.coalesce("html", F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = text_evidence(pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")), declared, html), chances)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]*)", 1))
    best = F.array_position("by_text", F.array_max("by_text")) - 1
    rows = stored(
        seen.withColumn("host", host).withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("guess", best), "page-evidence"
    )
    even = F.array(*[F.lit(1 / len(langs))] * len(langs))
    everywhere = shares(rows.withColumn("wider", even).withColumn("all", F.lit(1)), ["all"], langs, F.col("wider"))
    overall = everywhere.first()
    common = F.array(*map(F.lit, overall["share"])) if overall else even
    by_suffix = shares(rows.withColumn("wider", common), ["suffix"], langs, F.col("wider"))
    with_suffix = rows.select("host", "suffix", "guess").join(by_suffix.withColumnRenamed("share", "wider"), "suffix")
    by_host = shares(with_suffix, ["host"], langs, F.col("wider")).withColumnRenamed("share", "by_host")
    # The chance of a declaration in a language is its pages' share there over that of all pages.
    by_declared = shares(rows.withColumn("wider", common), ["declared"], langs, F.col("wider")).withColumnRenamed("share", "by_declared")
    fused = [F.get("by_text", F.lit(k)) + F.log(F.get("by_host", F.lit(k))) + F.log(F.get("by_declared", F.lit(k)) / common[k]) for k in range(len(langs))]
    names = F.array(*map(F.lit, langs))
    scored = rows.join(by_host, "host").join(by_declared, "declared").withColumn("fused", F.array(*fused)).withColumn("top", F.array_max("fused"))
    total = F.aggregate("fused", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return scored.select(
        "page_id",
        F.get(names, (F.array_position("fused", F.col("top")) - 1).cast("int")).alias("lang"),
        (1 / total).alias("confidence"),
        F.get(names, F.col("guess").cast("int")).alias("text_lang"),
    )
