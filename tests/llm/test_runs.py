"""Periodic runs against every stretch of small made-up texts, and whole rows of odd ones."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from logmeter.llm import runs


def all_runs(words):
    """By definition: for each period the longest stretches, unless a smaller period explains them."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + size - p)) for p in range(1, q))
            if size >= max(24, 3 * q) and not smaller:
                found[i, q] = size
            i = j + 1
    return [(start, size, q) for (start, q), size in sorted(found.items())]


def random_text(rng):
    words = []
    while len(words) < rng.choice([5, 40, 120]):
        block = rng.choices("abc", k=rng.randint(1, 20))
        words += block * rng.choice([1, 1, 2, 5, 12]) + block[:rng.randint(0, len(block))]
    return words


def test_runs_equal_the_definition(spark):
    rng = random.Random(4)
    texts = [" ".join(random_text(rng)) for _ in range(400)]
    texts += [None, "", "  ", "a " * 23, "a " * 24, "b\n" + "a\t" * 50 + "c", "x y " * 12, ("q w e " * 9 + "r ") * 4]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, Runs int")
    rows = runs.collapse_runs(docs).withColumn("best", runs.most_repeated(F.col("runs"))).collect()
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 200
    for row in rows:
        words = (row.text or "").split()
        expected = all_runs(words)
        assert [tuple(r) for r in row.runs] == expected, row.text
        gone = {i for start, size, q in expected for i in range(start + q, start + size)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(expected, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert (row.best and tuple(row.best)) == best


def test_long_texts_and_no_rows(spark):
    unit = " ".join(map(str, range(50_000)))
    docs = spark.createDataFrame([(f"start {unit} {unit} {unit} end",), ("z " * 1_500_000,)], "text string")
    found = runs.collapse_runs(docs).select("runs", "collapsed").collect()
    assert [[tuple(run) for run in row.runs] for row in found] == [[(1, 150_000, 50_000)], [(0, 1_500_000, 1)]]
    assert [row.collapsed for row in found] == [f"start {unit} end", "z"]
    assert runs.collapse_runs(docs.limit(0)).count() == 0
