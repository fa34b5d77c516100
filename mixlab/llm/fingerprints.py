"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases that a Lempel-Ziv dictionary coder would store.
Texts that share long stretches share phrases, as they would help to compress each
other. The phrase set is hashed, and the smallest hash in each of ``SLOTS`` equal
shares of it is kept; two fingerprints are compared by the slots in which they agree.

Null texts count as empty. Equal texts have equal fingerprints, also empty ones.
Slots that no phrase fell in are compared only where the other text has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mixlab.llm.hashing import parts

SLOTS = 128
EMPTY = 0xFFFF
#: Texts of which a task remembers the fingerprints.
RECENT = 16

def phrase_ends(text: str) -> list[int]:
    """Where the phrases of the text end: each is the shortest that no earlier phrase equals."""
    phrases: set[str] = set()
    ends, start, end, n = [], 0, 1, len(text)
    while end <= n:
        phrase = text[start:end]
        if phrase in phrases:
            end += 1
        else:
            phrases.add(phrase)
            ends.append(end)
            start = end
            end += 1
    if start < n:
        ends.append(n)
    return ends


def fingerprint(text: str) -> str:
    """The fingerprint of a text as hexadecimal digits."""
    slots = np.full(SLOTS, EMPTY, np.uint64)
    if text:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.array(phrase_ends(text))
        hashes = parts(points, np.concatenate([[0], ends[:-1]]), ends)
        # Written in falling order, so the smallest hash of a slot stays.
        order = np.argsort(hashes)[::-1]
        slots[(hashes[order] % np.uint64(SLOTS)).astype(np.int64)] = (hashes[order] >> np.uint64(8)) % np.uint64(EMPTY)
    return slots.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of slots in which two fingerprints agree, of those that either fills; 1 for equal ones."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u2") for s in (a, b))
    used = (x != EMPTY) | (y != EMPTY)
    return float(np.mean(x[used] == y[used]))


def compare_texts(df: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprint of a text, and those of other texts in its row with their likeness to it.

    ``others`` maps a name to a text column; the results are ``<name>_fingerprint``
    and ``near_<name>``. Texts that came shortly before are not parsed again.
    """

    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=RECENT)(fingerprint)
        for texts in batches:
            rows = [[known(t) for t in row] for row in zip(*texts)]
            out = {"fingerprint": [r[0] for r in rows]}
            for k, name in enumerate(others, 1):
                out[f"{name}_fingerprint"] = [r[k] for r in rows]
                out[f"near_{name}"] = [likeness(r[0], r[k]) for r in rows]
            yield pd.DataFrame(out)

    schema = ", ".join(["fingerprint string", *(f"{n}_fingerprint string, near_{n} double" for n in others)])
    texts = [F.coalesce(c, F.lit("")) for c in (text_col, *others.values())]
    return df.withColumn("compared", pandas_udf(compare, schema)(*texts)).select(*df.columns, "compared.*")
