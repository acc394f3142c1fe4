"""Decontamination, near duplicates and top-k search against brute force on made-up rows."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from logmeter.llm import decontaminate, simhash, topk
from logmeter.session import shared_root

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    passages = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(5)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)) + [rng.choice(passages)] * rng.randint(0, 2)) for _ in range(n)]


def test_hit_words_and_items(spark, monkeypatch):
    shared_root(spark)
    docs = [(i, t) for i, t in enumerate(made_texts(1, 80))] + [(None, "foo, BAR"), (90, None), (91, "")]
    items = [(i, t) for i, t in enumerate(made_texts(1, 20))] + [(7, "Foo bar"), (None, "bar"), (8, None)]
    expected = {}
    for doc_id, text in docs:
        words, hits, ids = WORD.findall((text or "").lower()), set(), set()
        for item_id, item in items:
            own = WORD.findall((item or "").lower())
            size = min(13, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
            for k in range(len(words) - size + 1 if size else 0):
                if tuple(words[k:k + size]) in windows:
                    hits |= set(range(k, k + size))
                    ids |= {str(item_id)} - {"None"}
        expected[doc_id] = len(words), sorted(hits), sorted(ids)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (decontaminate.BLOCK_CHARS, 1500):  # one block of items and several
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
        found = decontaminate.match_items(*tables).collect()
        assert {r.doc_id: (r.matches.n_words, sorted(r.matches.hits), r.matches.items) for r in found} == expected
    assert decontaminate.match_items(tables[0], tables[1].limit(0)).where("size(matches.hits) > 0").count() == 0


def test_keys_meet_for_every_near_pair():
    rng = np.random.default_rng(1)
    a = rng.integers(-2**63, 2**63 - 1, 3000)
    b = a.copy()
    for _ in range(3):
        b ^= np.int64(1) << rng.integers(0, 64, 3000)
    keys = [[set(k[r == i].tolist()) for i in range(300)] for r, k in map(simhash.fuzzy_keys, (a[:300], b[:300]))]
    assert all(x & y for x, y in zip(*keys))


def test_classes_equal_brute_force(spark, monkeypatch):
    shared_root(spark)
    rng = random.Random(2)
    base = made_texts(3, 6)
    texts = [" ".join(w if rng.random() > 0.02 else "x" for w in rng.choice(base).split()) for _ in range(150)] + ["", None, "One", "one"]
    docs = [(i + 5, t) for i, t in enumerate(texts)] + [(None, texts[0]), (5, texts[0])]
    prints = {}
    for i, t in docs:
        w = (t or "").lower().split()
        shingles = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints if i is not None}
    for _ in least:
        before = dict(least)
        for i in least:
            least[i] = min(least[j] for j in least if (prints[i] ^ prints[j]).bit_count() <= 3)
        if least == before:
            break
    least[None] = least[5]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for bucket in (simhash.BUCKET, 8):  # whole buckets and split ones
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        found = simhash.near_duplicates(table).collect()
        assert len(found) == len(docs)
        assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], least[r.doc_id]) for r in found)


def test_top_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-9, 9, 4).tolist()) for i in range(700)]
    table = spark.createDataFrame([*vectors, (None, [1]), (900, None), vectors[0]], "id long, vector array<long>")
    found = topk.highest_products(table.where(F.col("id") % 50 == 0), table, 3).collect()
    expected = {(q, n, i, s) for q, v in vectors[::50] for n, (s, i) in enumerate(
        sorted(((int(np.dot(v, w)), i) for i, w in vectors if i != q), key=lambda x: (-x[0], x[1]))[:3], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
