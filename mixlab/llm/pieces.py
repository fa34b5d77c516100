"""SentencePiece encoding and decoding in batches.

Texts are split where no piece can reach across, and each distinct part is encoded
once. Parts of one length are encoded together as the rows of a matrix: hashes of
all their substrings are looked up in the sorted hashes of the pieces. Unigram models
take the best sum of scores by the Viterbi algorithm, with one maximum over all rows
per place and backpointers to read the pieces off. Models of byte pairs are defined by
merges instead, which the best sum does not reproduce; there one maximum over all rows
finds each row's next merge.

Characters without a piece become byte pieces, or the unknown piece in models without
them. Decoding gives the text back, but for unknown pieces and for U+2581, which stands
for a space. Null texts count as empty, which have no pieces.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.hashing import POWERS, mixed

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BYTE_PAIRS = 1, 2
#: Longer parts are merged one by one.
LONGEST_ROW = 40
ROWS_AT_ONCE = 8192
KNOWN_PARTS = 600_000
#: Leading bits of a hash that rule out most substrings without a search.
LIKELY_BITS = 20
TEXTS_AT_ONCE = 512
NONE = -np.inf


def points_of(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


class Pieces:
    """A vocabulary with scores, and the encoder and decoder that it defines."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool, dummy_prefix: bool = True) -> None:
        self.merges, self.dummy_prefix = merges, dummy_prefix
        words = [(k, p, score) for k, (p, score, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)]
        hashes = np.array([self.hashes(points_of([p])[None])[0, 0, len(p)] for _, p, _ in words], np.uint64)
        order = np.argsort(hashes)
        self.keys = hashes[order]
        self.ids = np.array([k for k, _, _ in words])[order]
        self.scores = np.array([s for _, _, s in words], np.float64)[order]
        self.likely = np.zeros(1 << LIKELY_BITS, bool)
        self.likely[hashes >> np.uint64(64 - LIKELY_BITS)] = True
        self.by_text = {p: (s, k) for k, p, s in words}
        self.longest = max(len(p) for _, p, _ in words)
        self.byte_ids = {int(p[1:-1], 16): k for k, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self.unknown = next((k for k, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN), 0)
        self.bytes = [
            bytes([int(p[1:-1], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() if kind in (NORMAL, USER_DEFINED) else b""
            for p, _, kind in pieces
        ]
        crossing = any(SPACE in p.lstrip(SPACE) for _, p, _ in words) or any("\n" in p for _, p, _ in words)
        self.parts = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.DOTALL)
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def from_model(cls, model: bytes) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.model_type not in (UNIGRAM, BYTE_PAIRS):
            raise ValueError("only unigram and byte-pair models without text normalization are supported")
        return cls(
            [(p.piece, p.score, p.type) for p in proto.pieces], proto.trainer_spec.model_type == BYTE_PAIRS, rules.add_dummy_prefix
        )

    @staticmethod
    def hashes(rows: np.ndarray) -> np.ndarray:
        """For each row the hash of every substring, by start and end."""
        n, length = rows.shape
        POWERS.reach(length + 1)
        sums = np.zeros((n, length + 1), np.uint64)
        np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * POWERS.up[:length], axis=1, out=sums[:, 1:])
        return mixed((sums[:, None, :] - sums[:, :-1, None]) * POWERS.down[:length, None])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score and id of the pieces with these hashes; no score where there is none."""
        scores, ids = np.full(hashes.shape, NONE), np.full(hashes.shape, -1, np.int64)
        likely = np.nonzero(self.likely[hashes >> np.uint64(64 - LIKELY_BITS)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        scores[likely], ids[likely] = np.where(found, self.scores[at], NONE), np.where(found, self.ids[at], -1)
        return scores, ids

    def tables(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece from each start to each end of each row."""
        n, length = rows.shape
        starts, ends = np.triu_indices(length)
        near = ends - starts < self.longest
        starts, ends = starts[near], ends[near] + 1
        scores, ids = np.full((n, length + 1, length + 2), NONE), np.full((n, length + 1, length + 2), -1, np.int64)
        scores[:, starts, ends], ids[:, starts, ends] = self.look_up(self.hashes(rows)[:, starts, ends])
        return scores, ids

    def best_path(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in the segmentation with the highest sum of scores, and the ids by start and end."""
        n, length = rows.shape
        scores, ids = self.tables(rows)
        single = np.arange(length)
        worst = self.scores.min() - 10
        scores[:, single, single + 1] = np.where(ids[:, single, single + 1] < 0, worst, scores[:, single, single + 1])
        best, back = np.zeros((n, length + 1)), np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            first = max(0, end - self.longest)
            sums = best[:, first:end] + scores[:, first:end, end]
            back[:, end] = first + sums.argmax(1)
            best[:, end] = sums.max(1)
        begins = np.zeros((n, length + 1), bool)
        at, all_rows = np.full(n, length), np.arange(n)
        while at.any():
            at = back[all_rows, at]
            begins[all_rows, at] = True
        begins[:, length] = True
        return begins, ids

    def merged(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin after the best-scored neighbours are merged, leftmost first, as long as any can be."""
        n, length = rows.shape
        scores, ids = self.tables(rows)
        after = np.tile(np.arange(1, length + 2), (n, 1))  # the end of the piece that begins at a place
        after[:, length] = length + 1
        before = np.tile(np.arange(-1, length), (n, 1))
        all_rows = np.arange(n)
        two = np.minimum(np.arange(length) + 2, length + 1)
        gain = scores[:, np.arange(length), two]  # of merging the piece at a place with the next
        while len(all_rows):
            at = gain[all_rows].argmax(1)
            all_rows, at = all_rows[keep := gain[all_rows, at] > NONE], at[keep]
            middle = after[all_rows, at]
            end = after[all_rows, middle]
            gain[all_rows, middle] = NONE
            after[all_rows, at] = end
            after[all_rows, middle] = -1
            before[all_rows, np.minimum(end, length)] = np.where(end <= length, at, before[all_rows, length])
            follower = after[all_rows, np.minimum(end, length)]
            gain[all_rows, at] = np.where(end < length, scores[all_rows, at, follower], NONE)
            left = before[all_rows, at]
            has_left = left >= 0
            gain[all_rows[has_left], left[has_left]] = scores[all_rows[has_left], left[has_left], end[has_left]]
        return after > 0, ids

    def merged_alone(self, part: str) -> list[str]:
        """The pieces of one long part, merged as in :meth:`merged`."""
        n = len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < n:
                middle, end = after[at], after[after[at]]
                if end - at <= self.longest and (found := self.by_text.get(part[at:end])):
                    heapq.heappush(queue, (-found[0], at, middle, end))

        for at in range(n):
            offer(at)
        while queue:
            _, at, middle, end = heapq.heappop(queue)
            if after[at] == middle and after[middle] == end:
                after[at], after[middle] = end, -1
                if end < n:
                    before[end] = at
                offer(at)
                offer(before[at])
        return [part[at : after[at]] for at in range(n) if after[at] > 0]

    def fallback(self, text: str) -> list[int]:
        return [self.byte_ids.get(b, self.unknown) for b in text.encode("utf-8", "surrogatepass")] if self.byte_ids else [self.unknown]

    def learn(self, parts: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for part in parts:
            if self.merges and len(part) > LONGEST_ROW:
                ids = [k for p in self.merged_alone(part) for k in ([self.by_text[p][1]] if p in self.by_text else self.fallback(p))]
                self.known[part] = np.array(ids, np.int32)
            else:
                by_length.setdefault(len(part), []).append(part)
        for length, group in by_length.items():
            step = max(1, ROWS_AT_ONCE * 8 // length**2)
            for first in range(0, len(group), step):
                some = group[first : first + step]
                begins, table = (self.merged if self.merges else self.best_path)(points_of(some).reshape(-1, length))
                row, start = np.nonzero(begins[:, :length])
                end = np.append(start[1:], 0)
                end[end == 0] = length
                ids = table[row, start, end].astype(np.int32)
                edges = np.searchsorted(row, np.arange(len(some) + 1))
                unknown = np.zeros(len(some), bool)
                unknown[row[ids < 0]] = True
                for k, (part, a, b) in enumerate(zip(some, edges.tolist(), edges[1:].tolist())):
                    own = ids[a:b]
                    if unknown[k]:
                        own = np.array([x for i, s in zip(own.tolist(), start[a:b].tolist()) for x in ([i] if i >= 0 else self.fallback(part[s]))], np.int32)
                    self.known[part] = own

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        prefix = SPACE if self.dummy_prefix else ""
        split = [self.parts.findall(prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        self.learn(set().union(*split).difference(self.known))
        none = np.zeros(0, np.int32)
        return [np.concatenate([none, *map(self.known.__getitem__, parts)]) for parts in split]

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.bytes.__getitem__, ids))
        return data[self.dummy_prefix and data[:1] == b" " :].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's piece ids, and whether they decode to the same text."""
    model = Path(model_file).read_bytes()

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        pieces = Pieces.from_model(model)
        for doc_ids, texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                some = texts[at : at + TEXTS_AT_ONCE]
                yield [
                    (doc_id, len(ids), ids, pieces.decode(ids.tolist()) == text)
                    for doc_id, text, ids in zip(doc_ids[at:], some, pieces.encode(some))
                ]

    named = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    return map_rows(named, step, "doc_id long, n_pieces long, ids array<int>, round_trip boolean")
