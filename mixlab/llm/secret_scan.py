"""Secrets in texts, told from published examples by who else has them.

Three kinds are always reported: values assigned to names such as ``password`` or
``token``, access key ids, and long hexadecimal strings. Vendor tokens, signed web
tokens and private keys are looked for too, but they are often copied from
documentation. So the hashes of all found values are counted over the corpus: a
value in the texts of few owners and repositories looks live, one that many share
is an example. Of the further kinds only values that look live are reported.

Offsets count code points, the end exclusive. Null and empty texts have no spans.
A null owner or repository counts as none. Repeated rows get the same spans, and
count once. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.tables import stored

KINDS = ["assign", "access", "hex", "vendor", "webtoken", "privatekey"]
ALWAYS = 3
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
VENDOR = re.compile(r"(?:gh[oprsu]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}")
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+")


def spans_of(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Kind, start, end and value of everything in the text that may be a secret."""
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for m in ASSIGNED.finditer(text):
            if len(m[2]) >= 6:
                yield 0, m.start(), m.end(), m[2]
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 20:
                yield 1, m.start(), m.end(), m[0]
    for kind, pattern, sign in ((2, HEX, ""), (3, VENDOR, ""), (4, WEB_TOKEN, "eyJ"), (5, PRIVATE_KEY, "-----BEGIN ")):
        if sign in text:
            for m in pattern.finditer(text):
                yield kind, m.start(), m.end(), m[0]


def find_candidates(rows: DataFrame) -> DataFrame:
    """Spans in ``rows`` (key, text, owner, repository), each with the hash of its value."""

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [
                (key, kind, start, end, hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).digest(), owner, repository)
                for key, text, owner, repository in zip(*batch)
                for kind, start, end, value in spans_of(text)
            ]

    return map_rows(rows, step, "key long, kind int, start long, end long, value binary, owner string, repository string")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def row_key(docs: DataFrame, columns: list[str]) -> Column:
    """The same for rows that are equal in the columns; tells all others apart."""
    return F.xxhash64(*[F.struct(F.col(c)) for c in columns])


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "source",
    most_owners: int = 2, most_repositories: int = 4,
) -> DataFrame:
    """Per document the spans (kind, start, end, live) of its secrets, in order, with its ``key``.

    A value looks live when at most ``most_owners`` owners and
    ``most_repositories`` repositories have it.
    """
    used = [id_col, text_col, owner_col, repository_col]
    key = row_key(docs, list(dict.fromkeys(used)))
    rows = docs.select(
        key, F.coalesce(text_col, F.lit("")), F.col(owner_col).cast("string"), F.col(repository_col).cast("string")
    )
    found = stored(find_candidates(rows), "secret-candidates").distinct()
    places = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    spread = places.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    spans = found.join(spread, "value").withColumn("live", live).filter((F.col("kind") < ALWAYS) | F.col("live"))
    by_row = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return (
        docs.select(F.col(id_col).alias("doc_id"), key.alias("key"))
        .join(by_row, "key", "left")
        .select("doc_id", "key", F.coalesce("spans", none).alias("spans"))
    )


def redact(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "source", mask: str = "*") -> DataFrame:
    """``docs`` with every character of live-looking secrets replaced by ``mask``; published examples stay."""
    used = list(dict.fromkeys(["doc_id", text_col, owner_col, repository_col]))
    found = find_secrets(docs, text_col=text_col, owner_col=owner_col, repository_col=repository_col)
    live = F.filter("spans", lambda s: s["live"])
    masked = found.select("key", live.alias("live_")).filter(F.size("live_") > 0).dropDuplicates(["key"])

    def cover(text: Column, span: Column) -> Column:
        length = (span["end"] - span["start"]).cast("int")
        after = F.substring(text, span["end"].cast("int") + 1, F.length(text))
        return F.concat(F.substring(text, F.lit(1), span["start"].cast("int")), F.repeat(F.lit(mask), length), after)

    text = F.col(text_col)
    covered = F.when(F.col("live_").isNull(), text).otherwise(F.aggregate("live_", text, cover))
    joined = docs.withColumn("key_", row_key(docs, used)).join(masked.withColumnRenamed("key", "key_"), "key_", "left")
    return joined.withColumn(text_col, covered).select(*[F.col(f"`{c}`") for c in docs.columns])
