"""Exact duplicates through an extendible-hash index in the shared folder.

Two texts are equal when they are identical without white space. A text's key is
the start of the digest of its remaining bytes. The index is a table of buckets, each
for the keys with one prefix. Its directory starts as one entry and doubles until no
bucket holds more keys than ``bucket_texts``, or until it has ``2 ** MOST_BITS`` entries;
buckets of a larger corpus grow instead. A bucket belongs to one task, which chains
texts whose keys collide and compares their bytes. Two documents are copies when the
index has their texts in the same place: bucket, key and position in the key's chain.

A task that reads documents hands on each of its texts once, however many copies it
meets. Counts and the row to keep are added up per such text first, and the result goes back
the same way, so the rows of a large group stay spread over the tasks that read them.

Null texts count as empty, and all texts without a visible character are equal.
Repeated rows are copies of each other; where all else ties, any of them stays.
Null ids come last when the row to keep is chosen. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.tables import stored

WHITE_SPACE = b" \t\n\v\f\r"
KEY_BYTES = 8
MOST_BITS = 18
#: Texts that a task remembers to have handed on; beyond these it starts anew.
REMEMBERED = 200_000
TEXTS = "row long, doc_id long, n_chars long, first long, prefix int, key binary, body binary"
PLACE = ["bucket", "key", "chain"]


def squeezed(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, key_bytes: int) -> DataFrame:
    """Every row with a number, and the number of the first row in its task that has the same text.

    Only that first row carries the text's key, its leading ``MOST_BITS`` bits and its bytes.
    """

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        row = TaskContext.get().partitionId() << 33
        seen: dict[bytes, int] = {}
        for ids, texts in batches:
            out = []
            for doc_id, text in zip(ids, texts):
                body = squeezed(text)
                digest = hashlib.sha256(body).digest()
                first = seen.setdefault(digest, row)
                prefix = int.from_bytes(digest[:4], "big") >> (32 - MOST_BITS)
                out.append((row, doc_id, len(text), first, *((prefix, digest[:key_bytes], body) if first == row else (None, None, None))))
                row += 1
            if len(seen) > REMEMBERED:
                seen.clear()
            yield out

    return map_rows(docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit(""))), step, TEXTS)


def grow_directory(keys_by_prefix: dict[int, int], prefix_bits: int, bucket_texts: int) -> list[int]:
    """The bucket of every prefix of the final depth.

    Starts with one entry and doubles while an overfull bucket can be split;
    buckets that need no split keep a shorter prefix and fill several entries.
    """
    depth, directory = 0, [0]
    sums = {0: sum(keys_by_prefix.values())}
    buckets = 1
    while depth < prefix_bits and any(n > bucket_texts for n in sums.values()):
        depth += 1
        directory = [b for b in directory for _ in (0, 1)]
        halves = [0] * len(directory)
        for prefix, n in keys_by_prefix.items():
            halves[prefix >> (prefix_bits - depth)] += n
        for right in range(1, len(directory), 2):
            old = directory[right]
            if sums[old] > bucket_texts and directory[right - 1] == old:
                directory[right] = buckets
                sums[old], sums[buckets] = halves[right - 1], halves[right]
                buckets += 1
    return directory


def build_index(texts: DataFrame, bucket_texts: int) -> DataFrame:
    """The index table: for every text handed on (``first``) its bucket, key, position in the key's chain, and digest."""
    keys = texts.select("prefix", "key").distinct().groupBy("prefix").count()
    directory = grow_directory(dict(keys.toLocalIterator()), MOST_BITS, bucket_texts)
    depth = (len(directory) - 1).bit_length()
    entries = texts.sparkSession.createDataFrame(list(enumerate(directory)), "entry int, bucket int")

    def own(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        current, chain = None, {}
        for batch in batches:
            out = []
            for first, bucket, key, body in zip(*batch):
                if (bucket, key) != current:
                    current, chain = (bucket, key), {}
                # Bytes are compared where their hashes agree.
                place = chain.setdefault(body, len(chain))
                out.append((first, bucket, key, place, hashlib.sha256(body).hexdigest()))
            yield out

    entry = F.shiftright("prefix", MOST_BITS - depth)
    # At most 2 ** MOST_BITS pairs of numbers.
    dealt = texts.withColumn("entry", entry).join(F.broadcast(entries), "entry").select("first", "bucket", "key", "body")
    owned = dealt.repartition("bucket").sortWithinPartitions("bucket", "key")
    return map_rows(owned, own, "first long, bucket int, key binary, chain int, text_sha256 string")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_texts: int = 4_000, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """One row per document: the row of its group that stays, the group's size, and the digest of its text.

    Of equal texts the longest original stays, then the smallest id.
    """
    texts = stored(keyed_texts(docs, id_col, text_col, key_bytes), "keyed-texts")
    index = stored(build_index(texts.filter("body IS NOT NULL").select("first", "prefix", "key", "body"), bucket_texts), "exact-index")
    rows = texts.select("row", "doc_id", "n_chars", "first")
    met = rows.groupBy("first").agg(F.count("*").alias("n"), F.max(F.struct("n_chars", -F.col("doc_id"), "row")).alias("best"))
    groups = met.join(index, "first").groupBy(*PLACE).agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    found = index.join(groups, PLACE).select(
        "first", "group_size", (-F.col("best")["col2"]).alias("keep_id"), F.col("best")["row"].alias("keep_row"), "text_sha256", "bucket", F.hex("key").alias("key"), "chain"
    )
    return rows.join(found, "first").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "bucket", "key", "chain"
    )
