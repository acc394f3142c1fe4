"""Toxicity scores from the nearest labelled examples.

Terms are lower-case words and the beginnings of longer words, so inflected
forms share terms; a beginning that recurs is a term of its own. The index knows the terms that mark the label: those found
significantly more often in examples with it. A text's neighbours are the
examples with the highest cosine of TF-IDF weights over these terms, found
exactly by a block-max inverted index. Each votes by the square of its
cosine, and a prior vote keeps scores near the base rate where few are close.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 5000  # labelled texts in the index, chosen by a hash of their ids
MAX_TERMS = 2000
MIN_CHI2 = 25.0  # association of a term with the label; by chance about one term in two million
NEIGHBOURS = 15
PRIOR_VOTES = 0.5
BLOCK = 64  # examples whose largest weight an index block keeps
STEMS = (4, 5, 6, 7)  # lengths of word beginnings that are terms
OFTEN = 3  # words with one beginning that make a further term

WORD = re.compile(r"[^\W\d_]+")
SCORE_SCHEMA = "score double, evidence array<struct<example:string,similarity:double,label:int>>"


def terms_of(text: str, begins: frozenset[str] | None = None) -> Counter:
    """How often each term occurs; ``begins`` limits the words by their first letters."""
    counts: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        if begins is None or word[:STEMS[0]] in begins:
            counts[word] += n
            for size in STEMS:
                if len(word) > size:
                    counts[word[:size] + "*"] += n
    for term, n in [x for x in counts.items() if x[1] >= OFTEN and x[0][-1] == "*"]:
        counts[term + "*"] = n
    return counts


class ExampleIndex:
    """Block-max inverted index of the examples' normalised TF-IDF weights."""

    def __init__(self, terms: list[str], examples: list[tuple[str, int, dict[int, int]]],
                 documents: int = 0, found_in: dict[int, int] | None = None):
        """``found_in`` tells in how many of all ``documents`` each term occurs."""
        self.terms = {t: i for i, t in enumerate(terms)}
        self.begins = frozenset(t.rstrip("*")[:STEMS[0]] for t in terms)
        self.base = sum(y for _, y, _ in examples) / max(1, len(examples))
        marked = [e for e in examples if e[2]]
        unmarked = [y for _, y, v in examples if not v]
        self.unmarked_score = (sum(unmarked) + PRIOR_VOTES * self.base) / (len(unmarked) + PRIOR_VOTES)
        self.ids, self.labels = [i for i, _, _ in marked], np.array([y for _, y, _ in marked], np.int64)
        found = np.array([(found_in or {}).get(t, 0) for t in range(len(terms))], np.int64)
        self.idf = np.log((1 + documents) / (1 + found)) + 1
        self.blocks = -(-len(marked) // BLOCK)
        postings = []
        for n, (_, _, vector) in enumerate(marked):
            which, weights = self.weights(tuple(vector.items()))
            postings += zip(which.tolist(), [n] * len(which), weights.tolist())
        postings.sort()
        term, example, weight = (np.array(x) for x in zip(*postings)) if postings else (np.zeros(0, np.int64),) * 3
        self.example, self.weight = example, weight
        cell = term * self.blocks + example // BLOCK
        self.cell_from = np.searchsorted(cell, np.arange(len(terms) * self.blocks + 1))
        self.block_max = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.block_max, cell, weight)
        self.block_max = self.block_max.reshape(len(terms), self.blocks)

    def weights(self, vector: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights, normalised to length 1."""
        which, counts = np.array(vector, np.int64).T
        weights = (1 + np.log(counts)) * self.idf[which]
        return which, weights / np.sqrt((weights ** 2).sum())

    def vector(self, text: str) -> dict[int, int]:
        """The counts of the index's terms in a text."""
        if not self.terms:
            return {}
        return {self.terms[t]: n for t, n in terms_of(text, self.begins).items() if t in self.terms}

    def nearest(self, vector: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine and those cosines; ties go to the earlier example."""
        which, weights = self.weights(vector)
        bounds = weights @ self.block_max[which]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip((which * self.blocks + block).tolist(), weights.tolist()):
                cell = slice(self.cell_from[term], self.cell_from[term + 1])
                sums[self.example[cell] - block * BLOCK] += weight * self.weight[cell]
            hit = np.flatnonzero(sums)
            best, cosines = np.append(best, hit + block * BLOCK), np.append(cosines, sums[hit])
            order = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[order], cosines[order]
        return best, cosines

    @lru_cache(maxsize=2000)
    def judged(self, vector: tuple[tuple[int, int], ...]) -> tuple[float, list[dict]]:
        """The score of a vector of term counts and the neighbours that gave it."""
        if not vector:
            return self.unmarked_score, []
        best, cosines = self.nearest(vector)
        votes = cosines ** 2
        score = (votes @ self.labels[best] + PRIOR_VOTES * self.base) / (votes.sum() + PRIOR_VOTES)
        return float(score), [{"example": self.ids[b], "similarity": float(c), "label": int(self.labels[b])}
                              for b, c in zip(best.tolist(), cosines.tolist())]


def _term_counts(examples: DataFrame) -> DataFrame:
    """In how many examples with and without the label each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found[label].update(terms_of(text or "").keys())
        terms = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([found[y][t] for t in terms], pa.int64()) for y in (0, 1))],
            ["term", "without", "with"])

    return (examples.select("text", "label").mapInArrow(count, "term string, without long, with long")
            .groupBy("term").agg(F.sum("without").alias("without"), F.sum("with").alias("with")))


def _document_counts(texts: DataFrame, index: ExampleIndex) -> dict[int, int]:
    """In how many documents each term of the index occurs; under -1, the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found[-1] += batch.num_rows
            for text in batch.column(0).to_pylist():
                found.update(index.vector(text or "").keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                                         ["term", "n"])

    return dict(texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())


def fit(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
        text_column: str = "text") -> ExampleIndex:
    """Build the index from at most ``MAX_EXAMPLES`` rows of ``labels`` that have a document.

    Labels other than 0 and 1 are left out. Without labels every score is 0.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1))
              .select(F.col(id_column).alias("example"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("example"), "example", "label").limit(MAX_EXAMPLES))
    texts = docs.select(F.col(id_column).alias("example"), F.col(text_column).alias("text"))
    examples = texts.join(F.broadcast(chosen), "example").checkpoint()
    sizes = {y: n for y, n in examples.groupBy("label").count().collect()}
    without, marked = sizes.get(0, 0), sizes.get(1, 0)
    a, b, n = F.col("with"), F.col("without"), without + marked
    chi2 = n * (a * (without - b) - b * (marked - a)) ** 2 / (
        (a + b) * (n - a - b) * F.lit(float(max(1, marked) * max(1, without))))
    terms = [r.term for r in _term_counts(examples).where(a * without > b * marked).withColumn("chi2", chi2)
             .where(F.col("chi2") >= MIN_CHI2).orderBy(F.desc("chi2"), "term").limit(MAX_TERMS).collect()]
    index = ExampleIndex(terms, [])
    found_in = _document_counts(texts, index) if terms else {}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, ys = (c.to_pylist() for c in batch.columns)
            found = [index.vector(t or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(ys, pa.int32()),
                 pa.array([list(v) for v in found], pa.list_(pa.int32())),
                 pa.array([list(v.values()) for v in found], pa.list_(pa.int32()))], ["example", "label", "terms", "counts"])

    rows = examples.select(F.col("example").cast("string"), "text", "label").mapInArrow(
        vectors, "example string, label int, terms array<int>, counts array<int>").collect()
    return ExampleIndex(terms, [(r[0], r[1], dict(zip(r[2], r[3]))) for r in sorted(rows)],
                        found_in.get(-1, 0), found_in)


def score(docs: DataFrame, index: ExampleIndex, text_column: str = "text") -> Column:
    """A struct of ``score``, from 0 to 1, and ``evidence``, the neighbours behind it.

    Texts without any marking term, empty and NULL ones too, get the share
    of the label among the examples of that kind, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(SCORE_SCHEMA)
    def judge(column: pa.Array) -> pa.Array:
        own = shared.value
        found = [own.judged(tuple(sorted(own.vector(t).items()))) if t else (own.unmarked_score, [])
                 for t in column.to_pylist()]
        evidence = pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                           pa.array([e for _, e in found], evidence)], ["score", "evidence"])

    return judge(docs[text_column])
