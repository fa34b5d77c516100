"""Packing tokenized documents into training sequences of one length.

Documents are cut at multiples of the sequence length; the whole pieces are
sequences already. The remainders are dealt at random over the tasks, and every
task packs them in groups by first-fit decreasing. A tournament tree over the
bins' free room finds the first bin that fits in logarithmic time. Then the
documents of the emptiest bins are cut to close the gaps of the fuller ones, and
what is left of a group becomes sequences whose lengths are powers of two, which
need no padding.

Null texts count as empty; an empty document is its end id alone. Rows that
repeat are packed as often as they occur, null ids are kept, an empty table gives
no rows, and columns other than the two named are not read.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows

ID_BYTES = 4
#: Words whose ids a worker process keeps at once.
KNOWN_WORDS = 600_000
WORDS_AT_ONCE = 1000
TEXTS_AT_ONCE = 256
#: A rare character that is a word with one id.
MARK = "^"
PUNCTUATION = ".,;:!?"
PLAIN_WORD = re.compile(f"([a-zß-öø-ÿ]+)([{PUNCTUATION}]?)")
#: What special tokens begin with; they are only found in their own case.
SPECIAL = "<|"
#: Remainders packed together.
GROUP_PIECES = 4096
#: Gaps shorter than this are padded; closing them would leave scraps of documents.
SHORTEST_CUT = 8

PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def for_letters(tokenizer_json: str) -> str:
    """The same tokenizer for lower-case words of letters alone, which need neither normalizing nor splitting."""
    config = json.loads(tokenizer_json)
    steps = config["pre_tokenizer"]["pretokenizers"]
    config["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"} if s["type"] == "Split" else s for s in steps]
    return json.dumps(config | {"normalizer": None})


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, treat any run of white space as one separator,
    and part letters from punctuation: the ids of a text are then those of its words.
    New words are encoded many at once. Words of letters end where the vocabulary's suffix for
    that is; between others, and in vocabularies without one, stands a word whose id marks the ends. The tasks of one worker process share the words learned.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    whole, letters = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(for_letters(tokenizer_json))
    (mark,) = whole.encode(MARK, add_special_tokens=False).ids
    known: dict[str, bytes] = {}
    suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
    closing = np.zeros(whole.get_vocab_size(), bool)
    if suffix:
        closing[[i for token, i in whole.get_vocab().items() if token.endswith(suffix)]] = True

    def learn_letters(words: list[str]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            (got,) = letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(got.ids, "<u4")
            ends = ((np.flatnonzero(closing[ids]) + 1) * ID_BYTES).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends))))
            else:
                learn(letters, some)

    def learn(tokenizer: Tokenizer, words: list[str]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            (got,) = tokenizer.encode_batch_fast([f" {MARK} ".join(some)], add_special_tokens=False)
            ids = np.array(got.ids, "<u4")
            data, edges = ids.tobytes(), [-1, *np.flatnonzero(ids == mark).tolist(), len(ids)]
            for word, before, end in zip(some, edges, edges[1:]):
                known[word] = data[(before + 1) * ID_BYTES : end * ID_BYTES]

    def add(new: set[str]) -> None:
        plain = {w: m for w in new if (m := PLAIN_WORD.fullmatch(w))}
        learn_letters(list({m[1] for m in plain.values()}.difference(known)))
        learn(whole, [w for w in new if w not in plain and MARK not in w] + list(PUNCTUATION))
        for word in new:
            if word in plain:
                stem, end = plain[word].groups()
                known[word] = known[stem] + known[end] if end else known[stem]
            elif MARK in word:
                known[word] = np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        split = [simple_lower(t).replace("\n", " ").split(" ") for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        found = [list(map(known.get, words)) for words in split]
        missing = [[i for i, ids in enumerate(got) if ids is None] if None in got else [] for got in found]
        add({words[i] for words, at in zip(split, missing) for i in at})
        for words, got, at in zip(split, found, missing):
            for i in at:
                got[i] = known[words[i]]
        return [b"".join(got) for got in found]

    return encode


def simple_lower(text: str) -> str:
    """Latin-1 texts in lower case; others as they are, since their case can depend on context."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if SPECIAL in text else text.lower()


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size: largest first, each into the first bin with room."""
    leaves = 1 << (len(sizes) - 1).bit_length() if sizes else 1
    room = [capacity] * (2 * leaves)  # room[n] is the most below node n
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < sizes[item]:
                node += 1
        bins[item] = node - leaves
        room[node] -= sizes[item]
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_group(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start, length); every token of every item is in one."""
    bins: dict[int, list[tuple[int, int, int]]] = {}
    for item, b in enumerate(first_fit_decreasing(sizes, capacity)):
        bins.setdefault(b, []).append((item, 0, sizes[item]))
    waiting = deque(sorted(bins.values(), key=lambda pieces: -sum(p[2] for p in pieces)))
    out = []
    while waiting:
        pieces = waiting.popleft()
        gap = capacity - sum(p[2] for p in pieces)
        while gap >= SHORTEST_CUT and waiting:
            item, start, length = waiting[-1].pop()
            taken = min(gap, length)
            pieces.append((item, start, taken))
            if taken < length:
                waiting[-1].append((item, start + taken, length - taken))
            elif not waiting[-1]:
                waiting.pop()
            gap -= taken
        out += [pieces] if gap < SHORTEST_CUT else powers_of_two(pieces)
    return out


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces dealt to sequences whose lengths are the binary digits of their sum."""
    left, out = list(reversed(pieces)), []
    total = sum(p[2] for p in pieces)
    for size in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        out.append([])
        while size:
            item, start, length = left.pop()
            taken = min(size, length)
            out[-1].append((item, start, taken))
            if taken < length:
                left.append((item, start + taken, length - taken))
            size -= taken
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Documents as ids with the end id, cut at multiples of ``capacity``."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * ID_BYTES

    def cut(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        encode = word_encoder(tokenizer_json)
        for doc_ids, texts in batches:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                rows = []
                for doc_id, ids in zip(doc_ids[first:], encode(texts[first : first + TEXTS_AT_ONCE])):
                    ids += end
                    rows += [(doc_id, at // ID_BYTES, len(ids) // ID_BYTES, ids[at : at + step]) for at in range(0, len(ids), step)]
                yield rows

    named = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    return map_rows(named, cut, "doc_id long, start long, doc_tokens long, ids binary")


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers; ``sequence_id`` is
    unique over the table, and the offsets of a sequence leave no gaps.
    """

    def pack(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def packed() -> Iterator[tuple]:
            nonlocal next_id
            for sequence in pack_group([len(row[3]) // ID_BYTES for row in waiting], capacity):
                offset = 0
                for item, start, length in sequence:
                    doc_id, before, tokens, ids = waiting[item]
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    yield doc_id, before + start, length, tokens, next_id, offset, part
                    offset += length
                next_id += 1
            waiting.clear()

        for batch in batches:
            out = []
            for row in zip(*batch):
                if len(row[3]) == capacity * ID_BYTES:
                    out.append((row[0], row[1], capacity, row[2], next_id, 0, row[3]))
                    next_id += 1
                else:
                    waiting.append(row)
                if len(waiting) == GROUP_PIECES:
                    out += packed()
            yield out
        yield list(packed())

    # A task that runs again must form the same groups: Spark deals the pieces out
    # by their content, and the sort undoes the order in which they arrive.
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(tasks).sortWithinPartitions(F.xxhash64("doc_id", "start"), "ids")
    return map_rows(dealt, pack, PACKED)
