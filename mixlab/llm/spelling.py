"""Groups of spelling variants: words that differ by one letter, and the common form behind each.

Words are near when one inserted, deleted or replaced code point turns one into the other.
To find such pairs, each word gives its two halves as chunks. One edit leaves a half as it
is, moved by one place at most, so the other word has that half as a positional gram. The
gram side therefore gives, for every length that a partner may have, the grams at the places
where an untouched half can stand. Equal ones meet in a join whose condition compares the
whole words; no other pair leaves the join.

Null texts count as empty, and null ids as the text ``null``. Repeated rows count as often as
they occur. An empty table gives no words. Texts are read whole, whatever their length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def words_of(text: str) -> list[str]:
    """The runs of letters of a text with A-Z in lower case."""
    return LETTERS.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def count_words(docs: DataFrame, least_length: int, least_count: int, misspelt: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: the words of all texts that are long and frequent enough.

    With ``misspelt``, about one in that many of a document's different words loses a letter, chosen by
    the document's id and the word, to measure how well variants are found.
    """

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            total: Counter[str] = Counter()
            for i, text in zip(ids, texts):
                if not text:
                    continue
                found = Counter(words_of(text))
                if misspelt:
                    start = crc32(f"{'null' if i is None else i}:".encode())
                    for word, n in list(found.items()):
                        code = crc32(word.encode(), start)
                        if code % misspelt == 0:
                            at = code % len(word)
                            del found[word]
                            total[word[:at] + word[at + 1 :]] += n
                total.update(found)
            yield [(word, n) for word, n in total.items() if len(word) >= least_length]

    counted = map_rows(docs.select(F.col(id_col).cast("string"), text_col), step, "word string, n long", 8192)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words, each once: ``word``, ``near`` and the count of ``near``."""
    size, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    chunk = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.left("word", half).alias("part")),
        F.struct(F.lit(1).alias("side"), F.substring("word", half + 1, size).alias("part")),
    )).alias("c")
    chunks = words.select("word", size.alias("size"), chunk).select("word", "size", "c.*")

    def grams(shift: int) -> list[Column]:
        """Where the halves of a word longer by ``shift`` stand in this one: at its start and at its end."""
        other = size + shift
        first = F.floor(other / 2).cast("int")
        return [
            F.struct(other.alias("size"), F.lit(0).alias("side"), F.left("word", first).alias("part")),
            F.struct(other.alias("size"), F.lit(1).alias("side"), F.right("word", other - first).alias("part")),
        ]

    gram = F.explode(F.array(*[g for shift in (-1, 0, 1) for g in grams(shift)])).alias("g")
    grammed = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), gram).select("near", "near_n", "g.*")
    # Where both halves are untouched, the pair counts for the first one.
    once = (F.col("side") == 0) | ~F.startswith("near", F.left("word", F.floor(F.col("size") / 2).cast("int")))
    pairs = chunks.join(grammed, ["size", "side", "part"])
    return pairs.filter(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at each word that has one.

    Every pass doubles the steps taken; counts at least double from form to form, so chains are short.
    """
    links = stored(links.toDF("word", "root"), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with its count, the form it is a variant of, and the end of that chain of forms.

    A word's form is its most frequent near word (the first in code point order among equals)
    if that one is at least twice as frequent.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= 2 * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    roots = follow(found.filter("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
