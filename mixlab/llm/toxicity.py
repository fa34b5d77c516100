"""Toxicity scores from subword embeddings and a linear softmax.

A passage of ``PASSAGE_WORDS`` words is the average of the embeddings of its
character n-grams, so a misspelt word still shares most of its vectors with the
known one. A linear softmax over that average tells toxic passages from others, and
a document scores as its worst passage does. Embeddings and softmax are trained
together; the label of a document trains the passage that scores highest.

Null and empty texts have no passage and score by the model's bias alone. Labels
that are null or belong to no document are not learned from; without any labels all
scores are the prior. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mixlab.llm.batches import map_rows

GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
WIDTH = 8
PASSAGE_WORDS = 3
STEPS = 40
#: The largest step of embeddings, softmax and bias.
RATES = (0.5, 0.05, 0.05)
#: Gradients this small end the movement.
FLAT = 1e-5
#: Characters scored at once; longer texts are scored in parts of this length.
BLOCK_CHARS = 1 << 18
WORDS_AT_ONCE = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """The n-grams of some texts: buckets by start position and size, and where words and texts begin."""

    buckets: list[np.ndarray]
    valid: list[np.ndarray]
    starts: np.ndarray
    texts: np.ndarray

    def sums(self, by_bucket: np.ndarray) -> np.ndarray:
        """The sum of a value over the n-grams of each word."""
        out = np.zeros(len(self.starts), np.float32)
        edges = np.append(self.starts, len(self.buckets[0]))
        for at in range(0, len(out), WORDS_AT_ONCE):
            first, last = edges[at], edges[min(at + WORDS_AT_ONCE, len(out))]
            total = np.zeros(last - first, np.float32)
            for buckets, valid in zip(self.buckets, self.valid):
                total += by_bucket[buckets[first:last]] * valid[first:last]
            out[at : at + WORDS_AT_ONCE] = np.add.reduceat(total, self.starts[at : at + WORDS_AT_ONCE] - first)
        return out


def bucket_of(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of every run of ``size`` bytes; all white space at its ends counts as one."""
    n = len(data) - size + 1
    letters = np.where(SPACE[data], np.uint32(32), data)
    mix = np.full(n, size, np.uint32)
    for k in range(size):
        mix = (mix ^ letters[k : k + n]) * np.uint32(0x01000193)
    mix ^= mix >> np.uint32(15)
    mix *= np.uint32(0x85EBCA6B)
    return (mix >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def words_of(texts: list[str]) -> Words:
    """N-grams lie within a word and the white space on its two sides."""
    encoded = [b" " + t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(encoded) + b" " * max(GRAM_SIZES), np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends_of_texts = np.cumsum([len(e) for e in encoded])
    text_of_word = np.searchsorted(ends_of_texts, starts, side="right")
    before = np.concatenate([[0], np.cumsum(space, dtype=np.int32)])
    n = len(data) - max(GRAM_SIZES)
    buckets, valid = [], []
    for size in GRAM_SIZES:
        own = np.empty(n, np.int32)
        for at in range(0, n, BLOCK_CHARS):
            own[at : at + BLOCK_CHARS] = bucket_of(data[at : min(n, at + BLOCK_CHARS) + size - 1], size)
        buckets.append(own)
        valid.append(before[size - 1 : size - 1 + n] == before[1 : 1 + n])
    return Words(buckets, valid, starts, text_of_word)


def passages(words: Words, by_bucket: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The average over the passage that starts at each word, and the word at which it ends."""
    n = len(words.starts)
    total = np.concatenate([[0.0], np.cumsum(words.sums(by_bucket), dtype=np.float64)])
    seen = np.concatenate([[0], np.cumsum(counts)])
    ends = np.minimum(np.arange(n) + PASSAGE_WORDS, np.searchsorted(words.texts, words.texts, side="right"))
    first = np.arange(n)
    return (total[ends] - total[first]) / np.maximum(1, seen[ends] - seen[first]), ends


@dataclass
class Model:
    """What scoring needs: each n-gram bucket's share of the softmax margin, and the bias."""

    margin: np.ndarray
    bias: float

    def worst_passages(self, texts: list[str]) -> np.ndarray:
        """The margin of the worst passage of each text, without the bias; 0 where a text has no word."""
        words = words_of(texts)
        worst = np.zeros(len(texts))
        if len(words.starts):
            averages, _ = passages(words, self.margin, words.sums(np.ones(len(self.margin), np.float32)))
            first = np.flatnonzero(np.diff(words.texts, prepend=-1))
            worst[words.texts[first]] = np.maximum.reduceat(averages, first)
        return worst

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance of each text to be toxic."""
        parts = [(i, t[at : at + BLOCK_CHARS]) for i, t in enumerate(texts) for at in range(0, max(1, len(t)), BLOCK_CHARS)]
        worst = np.full(len(texts), -np.inf)
        while parts:
            size, n = 0, 0
            while n < len(parts) and size < BLOCK_CHARS:
                size, n = size + len(parts[n][1]), n + 1
            np.maximum.at(worst, [i for i, _ in parts[:n]], self.worst_passages([t for _, t in parts[:n]]))
            parts = parts[n:]
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Model:
    """Embeddings and softmax fitted together to labelled texts by gradient descent with momentum."""
    size = 1 << BUCKET_BITS
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not len(toxic) or toxic.min() == toxic.max():
        return Model(np.zeros(size, np.float32), float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(seed)
    words = words_of(texts)
    counts = words.sums(np.ones(size, np.float32))
    first = np.flatnonzero(np.diff(words.texts, prepend=-1))
    labels = toxic[words.texts[first]].astype(np.float32)
    params = [rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32), rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moves = [np.zeros_like(p) for p in params]
    for _ in range(STEPS):
        embeddings, softmax, bias = params
        averages, ends = passages(words, embeddings @ (softmax[:, 1] - softmax[:, 0]), counts)
        top = np.maximum.reduceat(averages, first)
        best = np.flatnonzero(averages == np.repeat(top, np.diff(np.append(first, len(averages)))))
        best = best[np.unique(words.texts[best], return_index=True)[1]]
        rows, buckets = grams_between(words, best, ends[best])
        share = 1 / np.maximum(1, np.bincount(rows, minlength=len(best)))
        mean = np.stack([np.bincount(rows, embeddings[buckets, k], len(best)) for k in range(WIDTH)], 1) * share[:, None]
        logits = mean @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.stack([1 - labels, labels], 1)) / len(best)
        back = (error @ softmax.T) * share[:, None]
        grads = [np.stack([np.bincount(buckets, back[rows, k], size) for k in range(WIDTH)], 1), mean.T @ error, error.sum(0)]
        # Each table moves by RATE at its most. n-grams of a few texts then hardly move,
        # as they would by Adam, which learns single mislabelled texts by heart.
        for p, g, rate, move in zip(params, grads, RATES, moves):
            move *= 0.8
            move += g
            p -= rate * move / (np.abs(move).max() + FLAT)
    embeddings, softmax, bias = params
    return Model((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def grams_between(words: Words, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of some runs of words, each with the number of its run."""
    edges = np.append(words.starts, len(words.buckets[0]))
    begin, length = edges[first], edges[last] - edges[first]
    rows = np.repeat(np.arange(len(first)), length)
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + begin[rows]
    kept = [valid[at] for valid in words.valid]
    return np.concatenate([rows[k] for k in kept]), np.concatenate([b[at][k] for b, k in zip(words.buckets, kept)])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int, sample_chars: int) -> DataFrame:
    """(text, toxic) of at most ``sample_rows`` documents with ``sample_chars`` characters in all, drawn by hashed id."""
    drawn = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    sizes = texts.select("doc_id", F.length("text").alias("n"), F.xxhash64("doc_id").alias("place")).toArrow().to_pandas().sort_values(["place", "doc_id"])
    fitting = sizes["doc_id"][sizes["n"].cumsum() <= sample_chars].unique().tolist()
    few = docs.sparkSession.createDataFrame([(i,) for i in fitting], "doc_id long")
    got = texts.join(F.broadcast(few), "doc_id").repartition(1)
    return got.sortWithinPartitions("doc_id", "toxic", "text").select("text", F.col("toxic").cast("long"))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, sample_chars: int = 12_000_000) -> Model:
    """A model of ``labels`` (doc_id, toxic 0 or 1), trained on a bounded sample of them.

    One task trains; only the finished model reaches the Spark driver.
    """

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        texts, toxic = [], []
        for some, marks in batches:
            texts += some
            toxic += marks
        model = train(texts, np.array(toxic, np.int64))
        yield [(model.margin.tobytes(), model.bias)]

    fitted = map_rows(labelled_sample(docs, labels, sample_rows, sample_chars), step, "margin binary, bias double").collect()
    if not fitted:  # an empty sample may have no task at all
        return train([], np.zeros(0, np.int64))
    return Model(np.frombuffer(fitted[0]["margin"], np.float32), fitted[0]["bias"])


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance of every document to be toxic, from its whole text."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            yield list(zip(ids, model.score(texts).tolist()))

    return map_rows(docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit(""))), step, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose texts are less likely toxic than ``threshold``, in one pass."""

    @pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return docs.filter(chance(F.coalesce(text_col, F.lit(""))) < threshold)
