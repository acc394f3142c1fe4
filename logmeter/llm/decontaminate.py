"""Benchmark decontamination: which documents contain passages of benchmark items.

Every item is cut into windows of ``window`` consecutive words; a shorter
item is one window. A document is searched for windows by a prefix-filtered
set join. A window is a set of short shingles, ordered by how rare each is in
the whole corpus. As a window counts only if it is contained completely, its
necessary prefix is its rarest shingle alone: documents join on that. The
shingle's place in the window then bounds where the window must begin and
end, and the words there are compared.

Items are taken in blocks of ``BLOCK_CHARS`` characters. One block's index is
all that is sent to the executors at a time, however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmeter.llm.columns import unused_name
from logmeter.llm.pieces import CHUNK_CHARS, ragged_take, span_hashes

WINDOW = 13
SHINGLE = 3  # words
BLOCK_CHARS = 4_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MATCH_SCHEMA = "n_words long, hits array<int>, items array<string>"

# Lower-cases A-Z, keeps 0-9, a-z and the bytes of non-ASCII characters, and blanks the rest.
_FOLD = np.zeros(256, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
    _FOLD[_kept] = _kept
_FOLD[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)


class Words:
    """The words of some texts in a row, with a hash for each."""

    def __init__(self, texts: list[bytes]):
        self.folded = _FOLD[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        edge = np.flatnonzero(np.diff(self.folded != 0, prepend=False))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.hashes = span_hashes(self.folded, self.starts, self.ends)
        text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        self.until = np.searchsorted(self.starts, text_ends)  # words up to each text's end

    def shingles(self, size: int) -> np.ndarray:
        """A hash of every ``size`` words in a row; those across two texts match no bounds."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.full(n, size, np.uint64)
        for k in range(size):
            out = (out ^ self.hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def text(self, start: int, count: int) -> list[bytes]:
        """``count`` words from word ``start`` on."""
        return WORD.findall(self.folded[self.starts[start]:self.ends[start + count - 1]].tobytes())


def _chunks(column: pa.Array) -> Iterator[Words]:
    group, size = [], 0
    for text in column.cast(pa.binary()).to_pylist():
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= CHUNK_CHARS:
            yield Words(group)
            group, size = [], 0
    if group:
        yield Words(group)


class Lookup:
    """Positions of hashes in a sorted list, behind a bitmap that turns most others away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a listed hash stands in ``hashes``, and its place in the list."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[place] == hashes[at]
        return at[found], place[found]


class ItemBlock:
    """The windows of some items and the shingles inside them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids = [i for i, _ in items]
        self.words = Words([t.encode() for _, t in items])
        first, length, item = [], [], []
        for i, (a, b) in enumerate(pairwise([0, *self.words.until.tolist()])):
            size = min(window, b - a)
            if size:
                first += range(a, b - size + 1)
                length += [size] * (b - a - size + 1)
                item += [i] * (b - a - size + 1)
        self.first, self.length, self.item = (np.array(x, np.int64) for x in (first, length, item))
        size = np.minimum(SHINGLE, self.length)
        self.sizes = sorted({*size.tolist()})
        per_window = self.length - size + 1
        self.window_of = np.repeat(np.arange(len(first)), per_window)
        self.offset = np.arange(len(self.window_of)) - np.repeat(np.cumsum(per_window) - per_window, per_window)
        hashes = np.zeros(len(self.window_of), np.uint64)
        for s in self.sizes:
            own = size[self.window_of] == s
            hashes[own] = self.words.shingles(s)[(self.first[self.window_of] + self.offset)[own]]
        self.keys, self.key_of = np.unique(hashes, return_inverse=True)

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep of each window only its rarest shingle, by the corpus counts of ``keys``."""
        order = np.lexsort((self.offset, self.key_of, counts[self.key_of], self.window_of))
        best = order[np.append(True, np.diff(self.window_of[order]) > 0)] if len(order) else order
        best = best[np.argsort(self.key_of[best], kind="stable")]
        used, first = np.unique(self.key_of[best], return_index=True)
        self.keys = self.keys[used]
        self.window_of, self.offset = self.window_of[best], self.offset[best]
        self.entries_from = np.append(first, len(best))

    def search(self, lookup: Lookup, docs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window: the word where it begins and the window."""
        text_of = np.repeat(np.arange(len(docs.until)), np.diff(docs.until, prepend=0))
        begins, windows = [], []
        for size in self.sizes:
            at, key = lookup.find(docs.shingles(size))
            entries = np.diff(self.entries_from)[key]
            entry = ragged_take(np.arange(len(self.offset)), self.entries_from[key], entries)
            window, begin = self.window_of[entry], np.repeat(at, entries) - self.offset[entry]
            last = begin + self.length[window] - 1
            inside = (np.minimum(self.length[window], SHINGLE) == size) & (begin >= 0) & (last < len(text_of))
            window, begin, last = window[inside], begin[inside], last[inside]
            inside = text_of[begin] == text_of[last]
            begins.append(begin[inside])
            windows.append(window[inside])
        begin, window = np.concatenate(begins), np.concatenate(windows)
        for k in range(int(self.length.max())):  # by hash first
            long = self.length[window] > k
            same = docs.hashes[begin + np.where(long, k, 0)] == self.words.hashes[self.first[window] + np.where(long, k, 0)]
            begin, window = begin[same], window[same]
        exact = np.fromiter((docs.text(b, self.length[w]) == self.words.text(self.first[w], self.length[w])
                             for b, w in zip(begin.tolist(), window.tolist())), bool, len(begin))
        return begin[exact], window[exact]

    def matches(self, lookup: Lookup, docs: Words) -> Iterator[tuple[int, list[int], list[str]]]:
        """Per text: its words, the numbers of the hit words and the ids of the items found."""
        begin, window = self.search(lookup, docs) if len(self.keys) else (np.zeros(0, np.int64),) * 2
        depth = np.zeros(len(docs.hashes) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + self.length[window], -1)
        hit = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
        order = np.argsort(begin, kind="stable")
        begin, item = begin[order], self.item[window[order]]
        bounds = np.append(0, docs.until)
        hits_at, found_at = np.searchsorted(hit, bounds), np.searchsorted(begin, bounds)
        for i, (a, b) in enumerate(pairwise(bounds.tolist())):
            if hits_at[i] == hits_at[i + 1]:
                yield b - a, [], []
            else:
                ids = {self.ids[k] for k in np.unique(item[found_at[i]:found_at[i + 1]])}
                yield b - a, (hit[hits_at[i]:hits_at[i + 1]] - a).tolist(), sorted(ids - {None})


def _item_blocks(items: DataFrame, window: int) -> Iterator[ItemBlock]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text or ""))
        size += len(block[-1][1])
        if size >= BLOCK_CHARS:
            yield ItemBlock(block, window)
            block, size = [], 0
    yield ItemBlock(block, window)


def _corpus_counts(texts: DataFrame, block: ItemBlock) -> np.ndarray:
    """How often each shingle of a block occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast((block.keys, block.sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes = shared.value
        lookup, totals = Lookup(keys), np.zeros(len(keys), np.int64)
        for batch in batches:
            for words in _chunks(batch.column(0)):
                for size in sizes:
                    totals += np.bincount(lookup.find(words.shingles(size))[1], minlength=len(keys))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["key", "n"])

    counts = np.zeros(len(block.keys), np.int64)
    if len(counts):
        for key, n in texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
            counts[key] = n
    return counts


def _search(shared: Broadcast):
    """The function column that finds one block's items in texts."""
    @F.arrow_udf(MATCH_SCHEMA)
    def search(column: pa.Array) -> pa.Array:
        lookup = Lookup(shared.value.keys)
        rows = [m for words in _chunks(column) for m in shared.value.matches(lookup, words)]
        kinds = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())
        parts = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(list(p), k) for p, k in zip(parts, kinds)],
                                          ["n_words", "hits", "items"])

    return search


def match_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_column: str = "text",
                item_id: str = "item_id", item_text: str = "text", output: str = "matches") -> DataFrame:
    """Add a column ``output`` that says which words of a document belong to benchmark items.

    It is a struct of ``n_words``, ``hits`` (the positions, from 0, of words
    inside an occurrence of an item's window) and ``items`` (the distinct ids,
    as text in text order, of items with such a window). Words are runs of
    ASCII letters and digits and of non-ASCII characters, A-Z in lower case.

    A NULL text has no words, and neither a document nor an item without words
    matches anything. Words of an item whose id is NULL are hits, but it is not
    listed. Items with the same id count as one. All rows and columns stay.
    """
    rows = items.select(F.col(item_id).cast("string"), F.col(item_text))
    texts = docs.select(F.col(text_column))
    found = None
    for block in _item_blocks(rows, window):
        block.keep_rarest(_corpus_counts(texts, block))
        search = _search(docs.sparkSession.sparkContext.broadcast(block))
        if found is None:
            docs, found = docs.withColumn(output, search(text_column)), F.col(output)
        else:  # the block before is done, and its index freed, before the next one goes out
            extra = unused_name(docs, "more")
            docs = docs.checkpoint().withColumn(extra, search(text_column))
            more = F.col(extra)
            docs = docs.withColumn(output, F.struct(
                found["n_words"].alias("n_words"), F.array_union(found["hits"], more["hits"]).alias("hits"),
                F.array_sort(F.array_union(found["items"], more["items"])).alias("items"))).drop(extra)
    return docs
