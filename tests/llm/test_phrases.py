"""Phrase mining against plain counting of all phrases of small made-up texts."""

import random
import re
from collections import Counter

import pytest

from logmeter.llm import phrases


def expected(docs, top, min_count, absorb):
    out = []
    counts = {}
    for _, lang, text in docs:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                count.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        often = {p: c for p, c in count.items() if len(p) > 1 and c >= min_count}
        inside = {}
        for p, c in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(c, inside.get(p[i:j], 0))
        rows = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) >= absorb * a:
                continue
            score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("block, bits, absorb", [(1_000_000, 27, 100), (50, 4, 60)])
def test_equals_plain_counting(spark, monkeypatch, block, bits, absorb):
    rng = random.Random(7)
    words = "The of, a é Zürich\t x-1 日本 end. THE new\nline y\x0bz \x00".split(" ")
    docs = [(i, rng.choice(["en", "de", None]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60)))) for i in range(150)]
    docs += [(200, "en", None), (201, "en", ""), (202, "fr", "x"), (203, "fr", "!"), (204, "en", "of a a a a a a " * 40)]
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    table = spark.createDataFrame(docs, "doc_id int, lang string, text string")
    found = phrases.collocations(table, 40, min_count=8, absorb_percent=absorb, filter_bits=bits)
    rows = sorted(tuple(r) for r in found.collect())
    assert len(rows) > 60 and rows == expected(docs, 40, 8, absorb)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), 5).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    often = spark.createDataFrame([("en", "a", 1, 10**13), ("en", "b", 1, 3 * 10**12), ("en", "a b", 2, 10**12 + 1)],
                                  "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 7 * 10**14 + 1)], "lang string, total long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (often, totals))
    row = phrases.collocations(often, 5).first()
    assert row.score == 1000 * (10**12 + 1) * (7 * 10**14 + 1) // (3 * 10**25)
