"""Spelling variants, clusters and archives on small made-up rows, against brute force and exact round trips."""

import gzip
import hashlib
import json
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlab.llm import clustering, spelling, warc
from mixlab.session import scratch_path

# --- Spelling variants -----------------------------------------------------------------


def one_edit_apart(a, b):
    """Whether deleting a letter of the longer word, or replacing one, gives the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(counts):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit_apart(w, v)]
        best = min(near, default=None)
        form = best if best and -best[0] >= 2 * n else None
        out[w] = (form[1] if form else None, n, len(near), -form[0] if form else None)
    roots = {}
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        roots[w] = root
    return {w: (form, roots[w], *rest) for w, (form, *rest) in out.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([3, 4, 7, 15, 40]) for _ in range(500)}
    words |= {"aaaaa": 100, "aaaaaa": 50, "aaaaaaa": 20, "lonelyword": 3}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == variants_by_hand(words) and len(got) == len(words)


def test_near_pairs_are_found_once(spark):
    words = ["xxabcd", "xabcd", "xxabcde", "xaabcd", "abcdxx", "abcdx"]
    got = [tuple(r)[:2] for r in spelling.near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit_apart(a, b))


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE Éclair éclair ÉCLAIR", "a" * 50_000 + " river rivers 日本river", "river River riVer-river"]
    rows = spark.createDataFrame([(None if i == 3 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = {r.word: r.n for r in spelling.count_words(rows, 5, 1).collect()}
    assert got == {"straße": 1, "strasse": 1, "Éclair": 2, "éclair": 1, "a" * 50_000: 1, "river": 6, "rivers": 1}
    want = Counter()
    for r in rows.collect():
        for w in spelling.words_of(r.text or ""):
            code = crc32(f"{'null' if r.doc_id is None else r.doc_id}:{w}".encode())
            want[w[: code % len(w)] + w[code % len(w) + 1 :] if code % 3 == 0 else w] += 1
    got = {r.word: r.n for r in spelling.count_words(rows, 1, 2, misspelt=3).collect()}
    assert got == {w: n for w, n in want.items() if w and n >= 2}
    assert spelling.spelling_variants(spelling.count_words(rows.limit(0), 5, 3)).count() == 0


# --- Clusters --------------------------------------------------------------------------


def nearest_by_hand(vectors, centroids):
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("width, spread", [(1, 3), (2, 4), (16, 50), (64, 200)])
def test_threshold_walk_equals_all_distances(width, spread):
    rng = np.random.default_rng(width)
    vectors, centroids = rng.integers(-spread, spread, (3000, width)), rng.integers(-spread, spread, (16, width))
    centroids[5] = centroids[2]
    for got, want in zip(clustering.SortedLists(centroids).nearest(vectors), nearest_by_hand(vectors, centroids)):
        assert np.array_equal(got, want)


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    table = [(i, rng.normal(0, 1, 4).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (None, [0.5] * 4), (7, table[7][1])]
    rows = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    got = clustering.cluster_vectors(rows, width=4, count=5, rounds=3).collect()
    kept = [(i, np.floor(64 * np.float32(v).astype(float)).astype(int)) for i, v in table + odd[5:]]
    ids, vectors = [i for i, _ in kept], np.stack([v for _, v in kept])
    first = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"1:{ids[j]}".encode()).hexdigest(), vectors[j].tolist()))[:5]
    centroids = vectors[first]
    for _ in range(3):
        cluster, _ = nearest_by_hand(vectors, centroids)
        centroids = np.stack([vectors[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centroids)])
    cluster, distance = nearest_by_hand(vectors, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, k, d, distance[cluster == k].sum(), distance.sum(), digests[k]) for i, k, d in zip(ids, cluster, distance)]
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *[int(x) for x in rest[:4]], rest[4])) for i, *rest in want)


def test_fewer_vectors_than_centroids(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 1e30])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in clustering.cluster_vectors(rows, width=2).collect()) == [0, 0]
    assert clustering.cluster_vectors(rows.limit(0), width=2).count() == 0


# --- Archives --------------------------------------------------------------------------

PAGES = [(4, "http://a.example/ x\n", "<p>twice</p>"), (2, None, "<p>twice</p>"), (3, "http://b.example", None), (9, "u", ""),
         (5, "v", "É\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n日本"), (6, "w", "long " * 300_000), (None, "n", "<p>twice</p>"), (2, "again", "<p>twice</p>")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)


def test_pages_come_back_from_archives(spark, pages):
    got = warc.archive_pages(pages, archive_bytes=1000).collect()
    assert len(got) == len(PAGES)
    sizes = {i: len((h or "").encode()) for i, _, h in PAGES}
    digests = {i: warc.digest_of((h or "").encode()) for i, _, h in PAGES}
    assert all((r.payload_bytes, r.payload_digest) == (sizes[r.page_id], digests[r.page_id]) for r in got)
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in got)
    assert [k for k in kinds if k[1] == "revisit"] == [("2", "revisit", 2), ("4", "revisit", 2), ("9", "revisit", 3), ("None", "revisit", 2)]
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_every_record_is_a_member_of_its_own(spark, pages):
    folder = scratch_path(spark, "kept-archives")
    warc.archive_pages(pages, folder).collect()
    files, _ = warc.file_system(folder)
    listed = [f.path for f in files.get_file_info(warc.fs.FileSelector(f"{folder}/records")) if f.path.endswith(".index")]
    payloads = []
    for index in listed:
        packed = open(index.removesuffix(".index"), "rb").read()
        entries = [json.loads(line) for line in open(index)]
        assert sum(e["length"] for e in entries) == len(packed)
        for e in entries:
            record = gzip.decompress(packed[e["offset"] : e["offset"] + e["length"]])
            head, http, payload = record.split(b"\r\n\r\n", 2)
            assert head.startswith(b"WARC/1.1\r\n") and f"<urn:page:{'' if e['page_id'] is None else e['page_id']}>".encode() in head
            if b"WARC-Type: response" in head:
                payloads.append(payload.removesuffix(b"\r\n\r\n").decode())
    assert sorted(payloads) == sorted({h or "" for _, _, h in PAGES})


def test_common_payloads_are_found_like_rare_ones(spark):
    records = [(f"a{i % 3}", i, 50 - i, "same" if i % 2 else f"d{i // 4}") for i in range(40)]
    got = {(r.archive, r.place): r.first for r in warc.repeats(spark.createDataFrame(records, "archive string, place long, page_id long, digest string")).collect()}
    least = {d: min(p for *_, p, e in records if e == d) for *_, d in records}
    assert got == {(a, i): least[d] for a, i, p, d in records if p != least[d]}
