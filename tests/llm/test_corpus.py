"""Corpus operators on small invented rows, against brute force, exact round trips and held-out labels.

All texts, credentials and personal data here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlab.llm import exact_dedup, fingerprints, near_dedup, packing, partial_matching, toxicity
from mixlab.llm.language import identify
from mixlab.llm.pieces import NORMAL, UNKNOWN, Pieces, encode_documents
from mixlab.llm.pseudonyms import pseudonymize
from mixlab.llm.secret_scan import find_secrets, redact
from mixlab.llm.tables import only

SCHEMA = "doc_id long, text string, lang string, source string, row string, extra int"
WORDS = "the of river stone cloud runs under quiet amber field lantern copper window autumn".split()


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def table(spark, texts):
    """Rows with ids from 0, clashing column names, and nulls in the other columns."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i}", "x", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = sentence(1, 30_000)
    texts = [None, "", " \n\t", "word", "Word ", long, long + " end", sentence(2, 60), sentence(2, 60), "É日本 😀 " + sentence(3, 20)]
    rows = table(spark, texts)
    return rows.union(rows.filter("doc_id = 7")).union(rows.filter("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long"))).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_give_back_every_document(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_sequences(odd, tokenizer_file(), 1, capacity=64).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
    for places in sequences.values():
        assert sum(n for _, n in places) <= 64
        assert sorted(o for o, _ in places) == [sum(n for o, n in places if o < p) for p, _ in sorted(places)]
    padding = sum(64 - n for n in (sum(n for _, n in p) for p in sequences.values()) if n & (n - 1))
    assert padding < 0.05 * sum(r.length for r in rows)
    for r in odd.dropDuplicates(["doc_id"]).collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        got = [i for _, ids in sorted(documents[r.doc_id]) for i in ids]
        assert Counter(got) == Counter(want * (2 if r.doc_id == 7 else 1))
        assert r.doc_id == 7 or got == want
    assert packing.pack_sequences(empty, tokenizer_file(), 1).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes = [random.Random(4).randint(1, 100) for _ in range(300)]
    room, want = [], {}
    for i in sorted(range(300), key=sizes.__getitem__, reverse=True):
        b = next((k for k, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [100] * (b == len(room))
        room[b] -= sizes[i]
        want[i] = b
    assert packing.first_fit_decreasing(sizes, 100) == [want[i] for i in range(300)]


@pytest.mark.parametrize("key_bytes", [8, 0])
def test_exact_copies_match_brute_force(odd, empty, key_bytes):
    """With keys of no bytes all texts of a bucket collide, and only their bytes tell them apart."""
    got = exact_dedup.exact_duplicates(odd, bucket_texts=2, key_bytes=key_bytes).collect()
    groups = {}
    for r in odd.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter((i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert only(odd, exact_dedup.exact_duplicates(odd)).count() == len(groups)


def test_a_task_hands_on_each_text_once(spark):
    docs = spark.range(0, 5000, 1, 4).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a copy', CONCAT('text ', id)) AS text")
    texts = exact_dedup.keyed_texts(docs, "doc_id", "text", 8)
    assert texts.filter("body = X'61636F7079'").count() == 4
    index = exact_dedup.build_index(texts.filter("body IS NOT NULL"), 100)
    places = index.groupBy("bucket", "key", "chain").count().collect()
    assert sorted(r["count"] for r in places)[-2:] == [1, 4] and len({r.bucket for r in places}) > 30


def test_directory_doubles_until_buckets_fit():
    counts = {p: 10 if p < 2 else 1 for p in range(16)}
    directory = exact_dedup.grow_directory(counts, 4, 10)
    sums = Counter()
    for prefix, n in counts.items():
        sums[directory[prefix * len(directory) // 16]] += n
    assert max(sums.values()) <= 10 and len(set(directory)) < len(directory)


@pytest.mark.parametrize("block", [2000, 3])
def test_near_copies_match_brute_force(spark, odd, empty, block):
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(80)]
    texts = [" ".join(f"x{draw.randrange(500)}" if draw.random() < share else w for w in base) for share in (0, 0.02, 0.04, 0.06, 0.08) for _ in range(8)]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words_in_run=2, block=block).collect()}
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [got[i].component_id for i in range(len(sets))] == root
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    few = near_dedup.near_duplicates(odd).collect()
    assert {r.doc_id: r.component_id for r in few if r.doc_id in (0, 1, 2, 4, 6)} == {0: 0, 1: 1, 2: 2, 4: 3, 6: 5}
    assert sum(r.kept for r in few if r.component_id == 7) == 1
    assert near_dedup.near_duplicates(empty).count() == 0


def test_texts_that_share_a_template_do_not_meet_again(spark):
    """Any two share 70 percent of their words' pairs; one in fifty has a copy that shares more."""
    template = " ".join(f"t{i}" for i in range(100))
    texts = [f"{template} " + " ".join(f"own{i}x{k}" for k in range(21)) for i in range(1000)]
    texts += [t + " more" for t in texts[::50]]
    docs = table(spark, texts)
    rare = near_dedup.rarest_runs(docs.select(F.col("doc_id").alias("node"), "text"), 2, 80)
    assert near_dedup.sharing_rare_runs(rare).groupBy("bucket").count().agg(F.max("count")).first()[0] == 2
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words_in_run=2, block=100).collect()}
    assert got == {i: i if i < 1000 else (i - 1000) * 50 for i in range(len(texts))}


def test_unlike_sets_of_a_bucket_meet_two_blocks_at_a_time(spark):
    members = spark.range(400).selectExpr("7L AS bucket", "id AS node", "IF(id < 90, 0L, id) AS root", "id % 100 > 0 AS few")
    tasks = {}
    for r in near_dedup.in_pairs_of_blocks(members, 50).collect():
        tasks.setdefault(r.block, set()).add(r.node)
    assert max(map(len, tasks.values())) < 150
    met = {(a, b) for nodes in tasks.values() for a in nodes for b in nodes}
    assert all((a, b) in met for a in range(90, 400) for b in range(400))
    assert near_dedup.in_pairs_of_blocks(members.filter("node < 90"), 50).count() == 0
    met = near_dedup.in_pairs_of_blocks(members.withColumn("few", F.col("node") == 7), 50).groupBy("block").agg(F.collect_set("node").alias("nodes")).collect()
    assert all(7 in r.nodes for r in met) and {n for r in met for n in r.nodes} == set(range(400))


def test_accidental_agreement_of_registers_is_corrected():
    rng = np.random.default_rng(6)
    kept = [near_dedup.registers(rng.integers(0, 1 << 63, 300, dtype=np.uint64)) & np.uint16(0xFFF0) for _ in range(120)]
    pairs = [np.mean(kept[i] == kept[j]) for i in range(120) for j in range(i)]
    expected = near_dedup.ACCIDENT * 2.0 ** -(near_dedup.MANTISSA_BITS - 4)
    assert abs(np.mean(pairs) - expected) < 0.25 * expected


def test_fingerprints_tell_edited_texts_from_others(spark):
    texts = [sentence(i, 200) for i in range(20)]
    edited = [t[: len(t) // 2] + sentence(i + 99, 100) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(zip(texts, edited, [*texts[1:], None])), "text string, edited string, next string")
    got = fingerprints.compare_texts(docs, "text", {"edited": "edited", "next": "next"}).collect()
    assert sum(r.near_edited > r.near_next for r in got) >= 18
    assert all(r.fingerprint == fingerprints.fingerprint(r.text) for r in got)
    assert fingerprints.likeness(fingerprints.fingerprint(""), fingerprints.fingerprint("")) == 1


def test_toxicity_knows_unseen_misspellings(spark, odd):
    draw = random.Random(8)
    bad = [draw.random() < 0.3 for _ in range(400)]
    texts = [sentence(i, 30) + (" you " + draw.choice(["dreadful", "dreadfull", "dreadfuls"]) + " person " if b else " ") + sentence(-i, 30) for i, b in enumerate(bad)]
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad[:300])] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    assert np.mean((model.score(texts[300:]) >= 0.5) == bad[300:]) > 0.95
    assert model.score([sentence(7, 20) + " ddreadful " + sentence(9, 20)])[0] > 0.5
    scores = toxicity.score_documents(odd, model).collect()
    assert len(scores) == odd.count() and all(0 <= r.score < 0.5 for r in scores)
    assert toxicity.fit(odd, labels.limit(0)).score([""])[0] == pytest.approx(0.5)


def test_secrets_shared_by_many_are_examples(spark, odd, empty):
    shared, own = "ghp_" + "a1B2" * 9, "ghp_" + "z9Y8" * 9
    texts = [f"é see {shared} here" for _ in range(6)] + [f"é {own} and password = 'hunter22'", "token=a1"]
    rows = {r.doc_id: r.spans for r in find_secrets(table(spark, texts)).collect()}
    assert all(rows[i] == [] for i in (0, 1, 2, 3, 4, 5, 7))
    assert [(s.kind, s.start) for s in rows[6]] == [(3, 2), (0, texts[6].index("password"))]
    clean = {r.doc_id: r.text for r in redact(table(spark, texts)).collect()}
    assert clean[0] == texts[0] and own not in clean[6] and len(clean[6]) == len(texts[6])
    assert find_secrets(odd).count() == odd.count() and find_secrets(empty).count() == 0


def test_scores_are_chances_and_beat_word_counts(spark, odd):
    texts = [sentence(i, 100) if i % 2 else sentence(i, 100)[::-1] for i in range(60)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "forward").otherwise("backward"))
    rows = partial_matching.score_documents(docs, F.col("doc_id") < 50).collect()
    counts = Counter(w for t in texts[:50] for w in t.split())
    tokens, distinct = sum(counts.values()) + 50, len(counts) + 1
    for r in rows:
        want = sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in texts[r.doc_id].split()) + math.log10(51 / (tokens + distinct + 1))
        assert r.base_score == pytest.approx(want) and r.train_tokens == tokens and r.held_out == (r.doc_id >= 50)
    assert np.mean([r.score > r.base_score for r in rows]) > 0.9
    assert partial_matching.score_documents(odd, F.lit(False)).count() == odd.count()


def test_long_unseen_words_cost_by_their_length(spark):
    """The hexadecimal digits are made up for the test."""
    digits = "".join(random.Random(10).choices("0123456789abcdef", k=800))
    docs = table(spark, [sentence(i, 100) for i in range(20)] + [digits[:n] for n in (40, 400, 800)])
    scores = {r.doc_id: r.score for r in partial_matching.score_documents(docs, F.col("doc_id") < 20).collect()}
    for i, n in ((20, 40), (21, 400), (22, 800)):
        assert scores[i] < -n * math.log10(16)


def test_bytes_after_any_context_sum_to_one():
    (keys, _), _ = partial_matching.places_and_words([" ".join(WORDS).encode(), b"the stone the"])
    seen, n = np.unique(keys, return_counts=True)
    (unseen, _), _ = partial_matching.places_and_words([b"quartz", b"the"])
    contexts = np.concatenate([keys, unseen]) >> np.uint64(8) << np.uint64(8)
    asked = (contexts[:, None] + np.arange(256, dtype=np.uint64)).ravel()
    both, counts = np.append(seen, asked), np.append(n, np.zeros(len(asked), int))
    chances = partial_matching.chances_after(both, counts, np.full(len(both), 1 / 256), range(partial_matching.ORDER + 1))[len(seen) :]
    assert chances.min() > 0 and chances.reshape(-1, 256).sum(1) == pytest.approx(1)


def test_contexts_are_kept_apart_however_many():
    text = "".join(random.Random(11).choices("abcdefghijklmnopqrstuvwxyz ", k=200_000)).encode()
    (keys, _), _ = partial_matching.places_and_words([text])
    order = partial_matching.ORDER
    padded = partial_matching.END * order + text
    contexts = {padded[i : i + order] for i in range(len(text) + 1)}
    assert len(contexts) > 1 << 16 and len(np.unique(keys >> np.uint64(8))) == len(contexts)


def test_scores_are_code_lengths_of_bytes_in_order(spark):
    """Against counts in plain dictionaries; shuffled words cost more than the sentences learned."""
    order, discount = partial_matching.ORDER, partial_matching.DISCOUNT
    line = " ".join(WORDS)
    texts = [line] * 20 + [sentence(i, 30) for i in range(20)] + [line, " ".join(reversed(WORDS)), "", "É日本 quartz"]
    counts = Counter()
    ends = b"\xff"
    coded = [ends * order + t.encode().lower() + ends for t in texts]
    for t in coded[:40]:
        counts.update(t[i - k : i + 1] for i in range(order, len(t)) for k in range(order + 1))
    after = {}
    for key, n in counts.items():
        after.setdefault(key[:-1], {})[key] = n

    @cache
    def chance(key):
        shorter = chance(key[1:]) if len(key) > 1 else 1 / 256
        seen = after.get(key[:-1])
        if not seen or key in seen:
            return (seen[key] - discount) / sum(seen.values()) if seen else shorter
        excluded = sum(chance(k[1:]) if len(k) > 1 else 1 / 256 for k in seen)
        return discount * len(seen) / sum(seen.values()) * shorter / (1 - excluded)

    got = {r.doc_id: r.score for r in partial_matching.score_documents(table(spark, texts), F.col("doc_id") < 40).collect()}
    for i, t in enumerate(coded):
        assert got[i] == pytest.approx(sum(math.log10(chance(t[k - order : k + 1])) for k in range(order, len(t))), rel=1e-5)
    assert got[40] > got[41] + 10


def test_short_addresses_never_run_out(spark):
    """All 676 made-up addresses of one short form get surrogates of their own."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.com" for a in letters for b in letters]
    got = pseudonymize(spark.createDataFrame([(i, f"to {m} now") for i, m in enumerate(mails)], "doc_id long, text string"), "key").collect()
    new = {r.text.removeprefix("to ").removesuffix(" now") for r in got}
    assert len(new) == len(mails) and not new & set(mails) and all(m.endswith(".com") and "@" in m for m in new)


def test_sample_keeps_the_lengths_of_the_corpus(spark):
    docs = table(spark, [sentence(i, 400 if i % 4 == 0 else 10) for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    lengths = [len(r.text) for r in toxicity.labelled_sample(docs, labels, 400, 60_000).collect()]
    assert sum(lengths) <= 60_000 and 0.1 < np.mean([n > 1000 for n in lengths]) < 0.4


def test_pieces_equal_the_library(spark, odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in encode_documents(odd, path).collect():
        assert r.ids == library.encode(texts[r.doc_id]) and r.round_trip


def test_best_path_matches_brute_force():
    draw = random.Random(9)
    vocabulary = {"".join(draw.choices("abc", k=n)): -draw.random() * 5 - 1 for n in (1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 4)} | {"a": -4.0, "b": -4.5, "c": -5.0}
    pieces = Pieces([("<unk>", 0.0, UNKNOWN)] + [(p, s, NORMAL) for p, s in vocabulary.items()], merges=False, dummy_prefix=False)
    names = ["<unk>", *vocabulary]

    def best(word):
        return max((vocabulary[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in vocabulary), default=-np.inf) if word else 0.0

    for word in ("".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(60)):
        found = [names[i] for i in pieces.encode([word])[0]]
        assert "".join(found) == word and sum(vocabulary[p] for p in found) == pytest.approx(best(word))


def test_surrogates_keep_type_format_and_identity(spark, odd):
    texts = ["Mail Ann.7@mail.example.com or +1 (017) 555-7713.", "Call +1 017 555 7713, card 4845168114407329", "Mrs Jane Doe met Mr. Doe at 97.51.17.173", None, "nothing here"]
    rows = {r.doc_id: r for r in pseudonymize(table(spark, texts), "key").collect()}
    assert re.fullmatch(r"Mail [A-Z][a-z]{2}\.\d@[a-z]{4}\.[a-z]{7}\.com or \+\d \(\d{3}\) \d{3}-\d{4}\.", rows[0].text)
    digits = [re.sub(r"\D", "", re.search(r"\+[\d ()-]+", rows[i].text)[0]) for i in (0, 1)]
    assert digits[0] == digits[1] != "10175557713"
    card = [int(d) for d in re.search(r"\d{16}", rows[1].text)[0]]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(card)) % 10 == 0
    assert re.match(r"Mrs [A-Z][a-z]+na [A-Z][a-z]+na met Mr\. [A-Z][a-z]+n at \d+\.\d+\.\d+\.\d+$", rows[2].text)
    assert rows[3].text is None and rows[4].text == texts[4] and rows[4].n_entities == 0
    assert pseudonymize(odd, "key").count() == odd.count()


def test_page_languages_use_text_and_surroundings(spark):
    other = "der die und nicht eine Straße über allen Dächern ist Ruhe".split()
    texts = spark.createDataFrame([("en", sentence(i, 50)) for i in range(9)] + [("de", " ".join(random.Random(i).choices(other, k=50))) for i in range(9)] + [(None, "x")], "lang string, text string")
    german = " ".join(other)
    pages = [(i, f"https://a.example.de/{i}", f"<html lang='de'><p>{german}</p>") for i in range(9)] + [(9, "https://a.example.de/9", "<html lang=de>"), (10, None, None), (11, "http://b.example.com", f"<p>{sentence(3, 40)}</p>")]
    got = {r.page_id: r.lang for r in identify(spark.createDataFrame(pages, "page_id long, url string, html string"), texts).collect()}
    assert all(got[i] == "de" for i in range(10)) and got[11] == "en" and got[10] in ("de", "en")
