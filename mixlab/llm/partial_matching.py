"""Language-model scores by prediction by partial matching.

A text is its bytes, A-Z as a-z, and an end. Each byte is predicted from the ``ORDER``
bytes before it, across the borders of words: the model counts how often every byte
followed every context in the corpus and gives up ``DISCOUNT`` of each count. What it gave
up is the chance to escape to the next shorter context, from whose bytes those already seen
are excluded, and so on down to equal chances for all bytes. The chances of all bytes at a place add up to one, and the
code lengths of a text's bytes add up to its score.

Contexts are kept exactly and are never all in one place. Texts are read in blocks; the
distinct contexts of a block go with the bytes after them to the tasks that own their
last bytes, which count them over the corpus and send the block their chances. Only the
counts after up to ``SHORT`` bytes, of which there are at most 2 ** 24, go to all tasks.
Words, which the base needs, are counted in the same way by their 64-bit hashes.

Null and empty texts are an end alone. Without training texts all bytes are equally
likely. Null ids are scored like others; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.hashing import mixed, parts
from mixlab.llm.tables import stored

ORDER, SHORT = 5, 2
DISCOUNT = 0.8
#: The least that bytes not seen after a context can have in all; guards against rounding.
LEAST = 1e-12
#: Stands before and after each text; UTF-8 never has this byte.
END = b"\xff"
BYTES_AT_ONCE = 1 << 20
BLOCK_BYTES = 8 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32, END[0]]] = True


def packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def last_bytes(keys: np.ndarray, number: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * number) - 1)


def places_and_words(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every byte with the ``ORDER`` before it as one key, and every word's hash, each with the number of its text."""
    data = np.frombuffer(b"".join(END * ORDER + t + END for t in texts), np.uint8)
    lengths = np.array([len(t) for t in texts]) + ORDER + 1
    text = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    predicted = np.ones(len(data), bool)
    predicted[(np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER)] = False
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(ORDER, -1, -1):
        keys = keys << np.uint64(8) | data[ORDER - back : len(data) - back]
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return [(keys[predicted[ORDER:]], text[predicted]), (parts(data, edges[::2], edges[1::2]), text[edges[::2]])]


def distinct_with_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, at.astype(np.uint32)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def dealt(keys: np.ndarray, words: int, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by their owner, and where each owner's begin; the last is where they end."""
    owner = mixed(keys if words else last_bytes(keys >> np.uint64(8), SHORT + 1)) % np.uint64(owners)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(owners + 1, dtype=np.uint64))


def chances_after(keys: np.ndarray, counts: np.ndarray, chance: np.ndarray, orders: range) -> np.ndarray:
    """The chance of each key's last byte after contexts of the last of ``orders``.

    Keys with a count were seen in the corpus that often. ``chance`` is that after contexts one
    shorter than the first of ``orders``. A context keeps a part of its chances for the bytes
    that never followed it. They share it in proportion to their chances after the shorter
    context, from which the bytes seen here are excluded.
    """
    learned = counts > 0
    for order in orders if learned.any() else ():
        wanted = last_bytes(keys, order + 1)
        seen, first, at = np.unique(wanted[learned], return_index=True, return_inverse=True)
        n = np.bincount(at, counts[learned])
        contexts, of = np.unique(seen >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(of, n), np.bincount(of)
        others = np.maximum(1 - np.bincount(of, chance[learned][first]), LEAST)
        key = np.minimum(np.searchsorted(seen, wanted), len(seen) - 1)
        context = np.minimum(np.searchsorted(contexts, wanted >> np.uint64(8)), len(contexts) - 1)
        escaped = DISCOUNT * kinds[context] / total[context] * chance / others[context]
        known = contexts[context] == wanted >> np.uint64(8)
        chance = np.where(seen[key] == wanted, (n[key] - DISCOUNT) / total[context], np.where(known, escaped, chance))
    return chance


def read_blocks(docs: DataFrame, owners: int) -> DataFrame:
    """Rows of texts, some at once, and of each block's keys for every owner with their counts in the corpus."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        block, size = TaskContext.get().partitionId() << 32, 0
        waiting, waiting_bytes = [], 0
        found: tuple[list, list] = ([], [])

        def read() -> tuple:
            ids, texts, trains = zip(*waiting)
            for own, (keys, text) in zip(found, places_and_words(texts)):
                learned = np.array(trains)[text]
                for some, weight in ((keys[learned], 1), (keys[~learned], 0)):
                    distinct, n = np.unique(some, return_counts=True)
                    own.append((distinct, n * weight))
            return block, None, list(ids), list(trains), packed(END.join(texts)), None

        def close() -> Iterator[tuple]:
            for words, own in enumerate(found):
                keys, counts = summed(*zip(*own))
                order, edges = dealt(keys, words, owners)
                for owner, (first, last) in enumerate(zip(edges, edges[1:])):
                    if first < last:
                        some = order[first:last]
                        yield block, words * owners + owner, None, None, packed(keys[some].tobytes()), packed(counts[some].tobytes())
                own.clear()

        for batch in batches:
            out = []
            for doc_id, text, train in zip(*batch):
                waiting.append((doc_id, text.encode("utf-8", "surrogatepass").lower(), train))
                waiting_bytes += len(waiting[-1][1]) + ORDER + 1
                if waiting_bytes >= BYTES_AT_ONCE:
                    out.append(read())
                    size += waiting_bytes
                    waiting, waiting_bytes = [], 0
                if size >= BLOCK_BYTES:
                    out += close()
                    block, size = block + 1, 0
            yield out
        last = [read()] if waiting else []
        yield last + (list(close()) if found[0] else [])

    return map_rows(docs, step, "block long, owner int, ids array<long>, trains array<boolean>, data binary, counts binary")


def kind_of(owner: int, owners: int) -> type:
    """Bytes are many and their chances estimates; the counts of words are exact."""
    return np.float32 if owner < owners else np.float64


def short_contexts(places: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All bytes after up to ``SHORT`` others as keys, and how often each occurs in the corpus."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            more = [(last_bytes(unpacked(k, np.uint64), SHORT + 1), unpacked(n, np.int64)) for k, n in zip(*batch)]
            keys, counts = summed(*zip((keys, counts), *more))
        yield list(zip(keys[counts > 0].tolist(), counts[counts > 0].tolist()))

    found = map_rows(places.select("data", "counts"), step, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return found["key"].to_numpy().astype(np.uint64), found["n"].to_numpy()


def score_keys(keys: DataFrame, owners: int, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For each block and owner the log10 chances of its places, or log10 of one more than the counts of its words.

    A row without a block has how many different words an owner has, and how many in all.
    """

    def own(owner: int, rows: list[tuple]) -> list[tuple]:
        blocks, some, counts = zip(*rows)
        distinct, at = np.unique(np.concatenate(some), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts), len(distinct))
        if owner < owners:
            both = np.concatenate([short[0], distinct])
            chance = chances_after(both, np.append(short[1], np.zeros(len(distinct), int)), np.full(len(both), 1 / 256), range(SHORT + 1))
            values = np.log10(chances_after(distinct, n, chance[len(short[0]) :], range(SHORT + 1, ORDER + 1)))
            out = []
        else:
            values = np.log10(n + 1)
            out = [(None, owner, None, int((n > 0).sum()), int(n.sum()))]
        scores = np.split(values.astype(kind_of(owner, owners))[at], np.cumsum([len(k) for k in some])[:-1])
        return out + [(block, owner, s.tobytes(), None, None) for block, s in zip(blocks, scores)]

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        current, rows = None, []
        for batch in batches:
            for owner, block, data, counts in zip(*batch):
                if owner != current and rows:
                    yield own(current, rows)
                    rows = []
                current = owner
                rows.append((block, unpacked(data, np.uint64), unpacked(counts, np.int64)))
        if rows:
            yield own(current, rows)

    by_owner = keys.select("owner", "block", "data", "counts").repartition("owner").sortWithinPartitions("owner", "block")
    return map_rows(by_owner, step, "block long, owner int, scores binary, distinct long, total long")


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the log10 chance of its text by the model, and by add-one word counts as a base.

    The corpus that both learn from is the rows where ``train`` holds.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")), F.coalesce(train, F.lit(False)))
    blocks = stored(read_blocks(named, owners), "blocks")
    keys, texts = blocks.filter("owner IS NOT NULL"), blocks.filter("owner IS NULL")
    scores = stored(score_keys(keys, owners, short_contexts(keys.filter(F.col("owner") < owners))), "scores")
    distinct, total = scores.filter("block IS NULL").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "total"))).first()
    ends = texts.agg(F.coalesce(F.sum(F.size(F.filter("trains", lambda t: t))), F.lit(0))).first()[0]
    tokens = total + ends
    each, end = np.log10(tokens + distinct + (ends > 0) + 1), np.log10(ends + 1)

    def close(chunks: list[tuple], scores: dict[int, np.ndarray]) -> Iterator[tuple]:
        """The rows of a block's texts; its keys are dealt out as before, so the scores need none."""
        values = []
        for words in (0, 1):
            distinct = np.unique(np.concatenate([found[words][0] for _, _, found in chunks]))
            order, _ = dealt(distinct, words, owners)
            own = np.zeros(len(distinct))
            if len(distinct):
                own[order] = np.concatenate([scores[k] for k in sorted(scores) if k // owners == words])
            values.append((distinct, own))
        for ids, trains, found in chunks:
            (score, _), (base, known) = (
                (np.bincount(text, own[at], len(ids)), np.bincount(text, own[at] > 0, len(ids)))
                for own, (_, at, text) in ((own[np.searchsorted(distinct, f[0])], f) for (distinct, own), f in zip(values, found))
            )
            n = np.bincount(found[1][2], minlength=len(ids))
            base = base + end - (n + 1) * each
            yield from zip(ids, [not t for t in trains], (n + 1).tolist(), (known.astype(int) + (ends > 0)).tolist(), [tokens] * len(ids), base.tolist(), score.tolist())

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        current, chunks, scores = None, [], {}
        for batch in batches:
            for block, owner, ids, trains, data in zip(*batch):
                if block != current and chunks:
                    yield list(close(chunks, scores))
                    chunks, scores = [], {}
                current = block
                if owner is not None:
                    scores[owner] = np.frombuffer(data, kind_of(owner, owners))
                    continue
                found = places_and_words(unpacked(data, np.uint8).tobytes().split(END))
                chunks.append((ids, trains, [(*distinct_with_places(k), text) for k, text in found]))
        if chunks:
            yield list(close(chunks, scores))

    none = F.lit(None)
    both = texts.select("block", "owner", "ids", "trains", "data").union(
        scores.filter("block IS NOT NULL").select("block", "owner", none.cast("array<long>"), none.cast("array<boolean>"), "scores")
    )
    return map_rows(
        both.repartition("block").sortWithinPartitions("block"), step,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
