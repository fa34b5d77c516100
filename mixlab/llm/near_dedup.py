"""Near duplicates: HyperMinHash registers propose links, full shingle sets confirm them.

A document is the set of its runs of a few words. Each of ``REGISTERS`` hash functions
keeps the set's smallest value in compressed form, as its leading zeros and the bits
that follow them. Documents whose registers agree in a whole band share a bucket;
at a similarity of 0.8 a pair misses all bands less than once in a million times.
Buckets with the same members are one. In a bucket the registers estimate how similar
two documents are, corrected for registers that agree by accident, and the full sets
decide where the estimate leaves a chance. Documents that are linked already, directly
or through others, are not compared again.

Documents with equal sets are compared as one. A bucket of more than ``block`` sets is
split, and one set joins all its blocks. Where that leaves several components, a second pass
finds the links between them by rare runs: of two similar sets, the larger has one of the
smaller's ninth of rarest runs among its own rarest fifth. Texts that only have a template in
common, however many, thus don't meet again. Sets that do share such a run meet two blocks at a
time; no link is lost.

Documents with fewer words than a run has count as one run; null, empty and blank texts
have none, and are linked with nothing. Of each component the smallest id stays, nulls
last; of repeated rows one stays. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.components import components
from mixlab.llm.hashing import mixed, parts
from mixlab.llm.tables import stored

BANDS, BAND_REGISTERS = 46, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Registers for the estimate, and how far it may lie below the true similarity (over five deviations).
ESTIMATING = 140
MARGIN = 0.18
#: The share of registers of equally large unrelated sets that agree, times 2 ** MANTISSA_BITS.
ACCIDENT = 0.16992
TEXTS_AT_ONCE = 256
SHINGLES_AT_ONCE = 512
#: The blocks of a split bucket are so many times smaller, since all their sets may be unlike; the second pass finds what they miss.
SMALLER = 10
#: Runs are counted by the rest of their hash. Runs that fall together only seem less rare.
SLOTS = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
DRAWN = np.random.default_rng(20)
MULTIPLIERS = DRAWN.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = DRAWN.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def shingle_sets(texts: list[str], words_in_run: int) -> list[np.ndarray]:
    """Each text's sorted distinct runs of words, as 64-bit hashes; A-Z count as a-z."""
    encoded = [t.encode("utf-8", "surrogatepass").lower() + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(encoded), np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = parts(data, starts, ends)
    sets, first = [], 0
    for last in np.searchsorted(starts, np.cumsum([len(e) for e in encoded]), side="right").tolist():
        own, first = words[first:last], last
        runs = np.zeros(max(1, len(own) - words_in_run + 1) if len(own) else 0, np.uint64)
        for k in range(min(words_in_run, len(own))):
            runs = mixed(runs * np.uint64(31) + own[k : k + len(runs)])
        sets.append(np.unique(runs))
    return sets


def registers(shingles: np.ndarray, number: int = REGISTERS) -> np.ndarray:
    """The compressed smallest value of the first hash functions over the set."""
    low = shingles.astype(np.uint32)
    least = np.full(number, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), SHINGLES_AT_ONCE):
        values = low[at : at + SHINGLES_AT_ONCE, None] * MULTIPLIERS[:number] + OFFSETS[:number]
        np.minimum(least, values.min(0), out=least)
    length = np.frexp(least.astype(np.float64))[1].astype(np.uint64)  # without leading zeros
    mantissa = (least.astype(np.uint64) << (np.uint64(33) - length)) >> np.uint64(32 - MANTISSA_BITS)
    return ((np.uint64(32) - length) << np.uint64(MANTISSA_BITS) | mantissa & np.uint64((1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def band_keys(kept: np.ndarray) -> np.ndarray:
    starts = np.arange(BANDS) * BAND_REGISTERS
    numbered = np.insert(kept.astype(np.uint32), starts, np.arange(BANDS))
    starts = np.arange(BANDS) * (BAND_REGISTERS + 1)
    return parts(numbered, starts, starts + BAND_REGISTERS + 1).view(np.int64)


def estimate(kept: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """The similarity of many sets to one, from the share of equal registers less the accidental ones."""
    ratio = sizes / size
    accident = ACCIDENT * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return ((kept == one).mean(1) - accident) / (1 - accident)


def links_within(ids: list[int], groups: list[int], kept: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a block which similar ones connect; sets of one group are joined already."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    has = np.zeros(len(shingles), bool)
    group = np.unique(groups, return_inverse=True)[1]
    links = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        others = others[estimate(kept[others], kept[i], sizes[others], sizes[i]) >= percent / 100 - MARGIN]
        if not len(others):
            continue
        own = shingles[starts[i] : starts[i] + sizes[i]]
        has[own] = True
        for j in others.tolist():
            if group[j] != group[i]:
                common = int(np.count_nonzero(has[shingles[starts[j] : starts[j] + sizes[j]]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        has[own] = False
    return links


def confirmed(blocks: DataFrame, words_in_run: int, percent: int) -> DataFrame:
    """Links (u, v) among the texts of each block of ``blocks`` (bucket, block, node, root, text)."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        current, members = None, {}

        def close() -> list[tuple]:
            if len(members) < 2:
                return []
            roots, sets = zip(*members.values())
            kept = np.stack([registers(s, ESTIMATING) for s in sets])
            return links_within(list(members), roots, kept, sets, percent)

        for batch in batches:
            out = []
            for bucket, block, node, root, text in zip(*batch):
                if (bucket, block) != current:
                    out += close()
                    current, members = (bucket, block), {}
                if node not in members:
                    members[node] = root, shingle_sets([text], words_in_run)[0]
            yield out
        yield close()

    dealt = blocks.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "node")
    return map_rows(dealt, step, "u long, v long")


def named_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with a key that is the same for equal rows only."""
    doc_id, text = F.col(id_col).cast("long"), F.coalesce(text_col, F.lit(""))
    return docs.select(F.xxhash64(F.struct(doc_id), F.struct(text)).alias("node"), doc_id.alias("doc_id"), text.alias("text"))


def signatures(named: DataFrame, words_in_run: int) -> DataFrame:
    """The size of each document's set, a digest of it, and its band keys."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for nodes, ids, texts in batches:
            for at in range(0, len(ids), TEXTS_AT_ONCE):
                sets = shingle_sets(texts[at : at + TEXTS_AT_ONCE], words_in_run)
                yield [
                    (node, doc_id, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), band_keys(registers(s)).tolist())
                    for node, doc_id, s in zip(nodes[at:], ids[at:], sets)
                ]

    return map_rows(named, step, "node long, doc_id long, n_shingles long, digest binary, bands array<long>")


def shared_buckets(nodes: DataFrame, block: int) -> DataFrame:
    """Members of all buckets with more than one, without buckets that repeat another's members."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("first")
    )
    one_each = buckets.filter("n > 1").groupBy("n", "members", "first").agg(F.min("bucket").alias("bucket"))
    blocks = F.when(F.col("n") > block, F.ceil(F.col("n") * SMALLER / block)).otherwise(1).cast("int")
    return members.join(one_each, "bucket").select("bucket", "node", "first", blocks.alias("blocks"))


def in_blocks(members: DataFrame) -> DataFrame:
    """Members dealt to the blocks of their bucket; the first goes to all."""
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    return members.withColumn("block", F.explode(F.when(F.col("node") == F.col("first"), everywhere).otherwise(own)))


def in_pairs_of_blocks(labelled: DataFrame, block: int) -> DataFrame:
    """Members (bucket, node, root, few) dealt so that all pairs meet that may have a new link.

    Such a pair has different roots and a member with ``few``. It is enough that either those members
    or those outside the bucket's largest component meet all others, whichever are fewer.
    Both they and the others are split into blocks, and two blocks meet at a time.
    """
    sizes = labelled.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.count_if("few").alias("few")).groupBy("bucket").agg(
        F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"), F.sum("few").alias("n_few")
    )
    outside = F.col("n") - F.col("largest")["n"]
    leading = F.least(outside, "n_few")
    sizes = sizes.filter(leading > 0).select(
        "bucket", F.col("largest")["root"].alias("largest"), (F.col("n_few") < outside).alias("by_few"),
        F.ceil(leading / block).alias("outer"), F.ceil((F.col("n") - leading) / block).alias("inner"),
    )
    leads, place = F.when(F.col("by_few"), F.col("few")).otherwise(F.col("root") != F.col("largest")), F.xxhash64("node")
    own = F.when(leads, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner"))
    number = F.col("outer") + F.when(leads, F.col("inner")).otherwise(0)
    met = labelled.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), number - 1)))
    pair = F.least("own", "other") * (F.col("outer") + F.col("inner")) + F.greatest("own", "other")
    return met.filter("own <> other").select("bucket", "node", "root", pair.alias("block"))


def sets_by_slot(texts: DataFrame, words_in_run: int) -> np.ndarray:
    """How often the runs of each slot occur in the sets of ``texts`` (text)."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        counts = np.zeros(SLOTS, np.int64)
        for (texts,) in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                runs = np.concatenate(shingle_sets(texts[at : at + TEXTS_AT_ONCE], words_in_run))
                counts += np.bincount((runs % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield list(zip(used.tolist(), counts[used].tolist()))

    counted = map_rows(texts, step, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[counted["slot"]] = counted["n"]
    return counts


def rarest_runs(texts: DataFrame, words_in_run: int, percent: int) -> DataFrame:
    """Each node of ``texts`` (node, text) with its rarest runs, the rarest first.

    They are so many that similar sets share one, which is among the first ``few`` of the smaller set.
    """
    counts = sets_by_slot(texts.select("text"), words_in_run)

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for nodes, texts in batches:
            for at in range(0, len(nodes), TEXTS_AT_ONCE):
                out = []
                for node, runs in zip(nodes[at:], shingle_sets(texts[at : at + TEXTS_AT_ONCE], words_in_run)):
                    # All sets order their runs alike, by count and then by hash.
                    order = np.argsort(counts[(runs % np.uint64(SLOTS)).astype(np.int64)], kind="stable")
                    # What a set has in common with any similar one, and with one that is no smaller.
                    any_size, larger = -(-percent * len(runs) // 100), -(-2 * percent * len(runs) // (100 + percent))
                    out.append((node, len(runs) - larger + 1, runs[order[: len(runs) - any_size + 1]].view(np.int64).tolist()))
                yield out

    return map_rows(texts, step, "node long, few int, runs array<long>")


def sharing_rare_runs(rarest: DataFrame) -> DataFrame:
    """Nodes (bucket, node, few) that share a run which is among the first few of one of them."""
    members = rarest.select("node", F.col("few").alias("first_few"), F.posexplode("runs").alias("place", "bucket"))
    members = members.select("bucket", "node", (F.col("place") < F.col("first_few")).alias("few"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "few")).alias("members"), F.min("node").alias("first"), F.max("few").alias("any_few")
    )
    one_each = buckets.filter("n > 1 AND any_few").groupBy("n", "members", "first").agg(F.min("bucket").alias("bucket"))
    return members.join(one_each.select("bucket"), "bucket")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_in_run: int = 5, percent: int = 80, block: int = 2000
) -> DataFrame:
    """One row per document: the size of its set, its component's smallest id, and whether it stays.

    Links need ``percent`` of the union in common, 80 or more.
    """
    if percent < 80:
        raise ValueError("the bands find pairs of at least 80 percent")
    named = named_rows(docs, id_col, text_col)
    rows = stored(signatures(named, words_in_run).withColumn("row", F.monotonically_increasing_id()), "signatures")
    sets = rows.filter("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("node", "row")).alias("first"))
    sets = stored(sets.select("digest", "first.*"), "sets")
    members = stored(shared_buckets(rows.join(sets.select("row"), "row", "left_semi").select("node", "bands"), block), "members")

    def confirm(dealt: DataFrame, texts: DataFrame, root: Column) -> DataFrame:
        return confirmed(dealt.join(texts, "node").select("bucket", "block", "node", root, "text"), words_in_run, percent)

    links = stored(confirm(in_blocks(members), named.select("node", "text"), F.col("node").alias("root")), "near-links")
    roots = stored(components(links), "roots")
    split = members.filter("blocks > 1")
    if not split.isEmpty():
        labelled = split.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = labelled.groupBy("bucket").agg(F.min("root").alias("one"), F.max("root").alias("other")).filter("one <> other")
        apart = stored(labelled.join(several, "bucket", "left_semi").select("node", "root").distinct(), "apart")
        texts = stored(named.select("node", "text").join(apart, "node", "left_semi").dropDuplicates(["node"]), "texts-apart")
        rare = stored(sharing_rare_runs(stored(rarest_runs(texts, words_in_run, percent), "rarest-runs")), "sharing-rare-runs")
        again = in_pairs_of_blocks(rare.join(apart, "node"), block)
        roots = stored(components(links.union(confirm(again, texts, F.col("root")))), "roots")
    placed = (
        rows.select("row", "doc_id", "n_shingles", "digest")
        .join(sets.select("digest", "node"), "digest", "left")
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("row")))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = placed.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")).alias("stays"))
    return placed.join(smallest, "root").select(
        "doc_id", "n_shingles", F.col("stays")["doc_id"].alias("component_id"), (F.col("row") == F.col("stays")["row"]).alias("kept")
    )
