"""Periodic runs in texts: stretches of words that repeat with a fixed period.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so
that equal stretches have equal names; two names of one length make the name
of twice that length. Where a run has period q and the stretch has at least q
words, each of its positions finds the same stretch again exactly q words on.
Such positions follow each other, and so propose the run with its bounds. A
run of three periods or more shows at the first length that isn't below q.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmeter.llm.columns import unused_name

MIN_WORDS = 24
MIN_PERIODS = 3
CHUNK_WORDS = 1_000_000  # texts are searched together up to this many words, to save calls; a longer text is its own chunk

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _names(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    return np.unique(keys, return_inverse=True)[1]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run of ``MIN_PERIODS`` periods and ``MIN_WORDS`` words.

    ``words`` holds equal numbers for equal words, and ``text`` the text of
    each; texts follow each other, and a run never leaves its text. The runs
    come in no particular order.
    """
    empty = np.zeros(0, np.int64)
    found = [(empty, empty, empty)]
    # Only stretches that occur again in their text can grow into ones that do.
    at = np.arange(len(words))
    names = _names(text * (int(words.max(initial=0)) + 1) + words)
    length = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        again = names[order][1:] == names[order][:-1]
        step = np.zeros(len(at), np.int64)  # words up to the next occurrence
        step[order[:-1][again]] = np.diff(at[order])[again]
        step[(step > length) | (2 * step <= length)] = 0  # periods that other lengths find
        near = np.flatnonzero(step)
        # Consecutive positions with one step: a run, with nothing left to extend.
        first = np.ones(len(near), bool)
        first[1:] = (np.diff(at[near]) != 1) | (np.diff(step[near]) != 0)
        begin = near[first]
        end = near[np.append(np.flatnonzero(first)[1:], len(near)) - 1] if len(near) else begin
        period = step[begin]
        size = at[end] - at[begin] + period + length
        long = size >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append((at[begin][long], size[long], period[long]))
        # The next length: pairs of repeated stretches that touch.
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        at, names = at[repeated], names[repeated]
        other = np.searchsorted(at, at + length)
        pair = other < len(at)
        pair[pair] = at[other[pair]] == at[pair] + length
        pair[pair] = text[at[pair]] == text[at[other[pair]]]
        top = int(names.max(initial=0)) + 1
        at, names = at[pair], _names(names[pair] * top + names[other[pair]])
        length *= 2
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _chunk(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, sorted, and the text without repetitions."""
    ids: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbered = np.fromiter((ids.setdefault(w, len(ids)) for t in texts for w in t), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    start, length, period = find_runs(numbered, text)
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    # A word goes if a run holds it after the run's first period.
    depth = np.zeros(len(numbered) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    stays = np.cumsum(depth)[:-1] == 0
    collapsed = []
    for words, a, b in zip(texts, starts.tolist(), (starts + sizes).tolist()):
        keep = stays[a:b]
        collapsed.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]))
    owner = text[start]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(length), pa.array(period)],
                                        fields=list(RUNS.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets), fields).cast(RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())


def _search(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    texts, held = [], 0
    for text in column.cast(pa.binary()):
        words = (text.as_py() or b"").split()
        if texts and held + len(words) > CHUNK_WORDS:
            yield _chunk(texts)
            texts, held = [], 0
        texts.append(words)
        held += len(words)
    if texts:
        yield _chunk(texts)


def _searched(column: pa.Array) -> pa.Array:
    runs, collapsed = zip(*_search(column)) if len(column) else ((pa.array([], RUNS),), (pa.array([], pa.string()),))
    return pa.StructArray.from_arrays([pa.concat_arrays(runs), pa.concat_arrays(collapsed)], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with ``runs`` and ``collapsed``, the text in which each run is cut to its first period.

    Words end at ASCII white space and are compared exactly. A run is a
    stretch of words with a smallest period (words that far apart are equal)
    of at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words that no
    neighbouring word extends. ``runs`` has the number of its first word,
    counted from 0, its length and its period, sorted by start and period.
    ``collapsed`` joins the words that stay by one space. A NULL or empty text
    has no run and collapses to an empty text. Columns named ``runs`` and
    ``collapsed`` are replaced.
    """
    found = unused_name(docs, "runs_found")
    search = F.arrow_udf(_searched, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    # The generator keeps the search from running once for each field.
    return docs.select(*others, F.explode(F.array(search(text_column))).alias(found)).select(
        *others, F.col(found)["runs"].alias("runs"), F.col(found)["collapsed"].alias("collapsed"))


def most_repeated(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first. NULL without runs."""
    return F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
