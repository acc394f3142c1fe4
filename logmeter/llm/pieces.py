"""Vectorised splitting of texts into pre-tokens, and keys for their distinct strings.

Texts are handled in chunks of about half a million characters. A chunk is one
array of code points, so that splitting, hashing and expanding run in numpy;
only strings not seen before reach Python code.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

CHUNK_CHARS = 1 << 19
LONG_PIECE = 256  # longer pieces are keyed by XXH64 of their text
MEMO_ENTRIES = 100_000  # of each of two generations
BREAK, LETTER, NUMBER, SPACE, OTHER = range(5)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


@cache
def _char_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.full(0x110000, OTHER, np.uint8)
    assigned = 0x40000  # no letters, numbers or white space from here on
    table[:assigned] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(assigned)]
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * CHUNK_CHARS)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up[:n], cls.down[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every span, by prefix sums."""
    up, down = _Powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def text_chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive whole texts in groups of about ``CHUNK_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text) + 1
        if size >= CHUNK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def join_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts with one break character after each, its code points and the breaks' positions."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    breaks = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
    return joined, codes, breaks


def split_pieces(codes: np.ndarray, breaks: np.ndarray, attach_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token, in order.

    Both variants split off English contractions ('s 't 're 've 'm 'll 'd)
    that follow no other punctuation, and runs of letters, of numbers and of
    other characters. With ``attach_space`` a single blank joins the run
    after it and the remaining white space forms pieces of its own; without
    it white space is dropped and every number character stands alone.
    """
    cls = _char_classes()[codes]
    cls[breaks] = BREAK
    start = np.ones(len(codes), bool)
    np.not_equal(cls[1:], cls[:-1], out=start[1:])
    start[breaks] = True
    if attach_space:
        first = np.flatnonzero(start[1:] & (cls[:-1] == SPACE) & (cls[1:] != BREAK)) + 1
        start[first - 1] = True
        start[first] = codes[first - 1] != ord(" ")
    else:
        start |= cls == NUMBER
    quotes = np.flatnonzero((codes == ord("'")) & start & (cls != BREAK))
    one, two = codes[quotes + 1], codes.take(quotes + 2, mode="clip")
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    at = np.flatnonzero(start)
    ends = np.append(at[1:], len(codes))
    kept = cls[at] != BREAK
    if not attach_space:
        kept &= cls[at] != SPACE
    return at[kept], ends[kept]


def ragged_take(flat: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[offset:offset + length]`` over all pairs."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(offsets - (ends - lengths), lengths)]


def distinct_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every span the number of its string, and for every such number the first span that has it.

    Equal strings have equal keys. Different strings with one key are told apart.
    """
    index, distinct = pd.factorize(keys)
    first = np.empty(len(distinct), np.int64)
    first[index[::-1]] = np.arange(len(index) - 1, -1, -1)
    lengths, like = ends - starts, first[index]
    differs = lengths != lengths[like]
    compared = np.flatnonzero(~differs & (like != np.arange(len(like))))
    unequal = (ragged_take(codes, starts[compared], lengths[compared])
               != ragged_take(codes, starts[like[compared]], lengths[compared]))
    if unequal.any():
        differs[np.repeat(compared, lengths[compared])[unequal]] = True
    others: dict[bytes, int] = {}
    added = []
    for i in np.flatnonzero(differs).tolist():
        number = others.setdefault(codes[starts[i]:ends[i]].tobytes(), len(first) + len(others))
        if number == len(first) + len(added):
            added.append(i)
        index[i] = number
    return index, np.append(first, np.array(added, np.int64))


class PieceMemo:
    """Results of pre-tokens by string, each computed once per worker.

    ``resolve`` gets the keys and the strings not seen before and returns a
    result for each. When ``entries`` are known they become the older
    generation, whose strings stay only if they occur again. Keys only group
    pieces: strings are compared before they share a result.
    """

    def __init__(self, resolve: Callable[[np.ndarray, list[str]], list], attach_space: bool,
                 entries: int = MEMO_ENTRIES):
        self.resolve, self.attach_space, self.entries = resolve, attach_space, entries
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def look_up(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """The distinct pieces' results, each piece's index among them, and the pieces before each text's end."""
        joined, codes, breaks = join_texts(texts)
        starts, ends = split_pieces(codes, breaks, self.attach_space)
        keys = span_hashes(codes, starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_PIECE):
            keys[i] = xxhash.xxh64_intdigest(joined[starts[i]:ends[i]])
        index, first = distinct_spans(codes, starts, ends, keys)
        strings = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        return self._results(keys[first], strings), index, np.searchsorted(starts, breaks)

    def _results(self, keys: np.ndarray, strings: list[str]) -> list:
        found = list(map(self.known.get, strings))
        unknown = [i for i, x in enumerate(found) if x is None]
        if not unknown:
            return found
        added = [strings[i] for i in unknown]
        results = list(map(self.older.get, added))
        new = [i for i, x in enumerate(results) if x is None]
        if new:
            for i, result in zip(new, self.resolve(keys[unknown][new], [added[i] for i in new])):
                results[i] = result
        for i, result in zip(unknown, results):
            found[i] = result
        if len(self.known) + len(unknown) > self.entries:
            self.older, self.known = self.known, {}
        self.known.update(zip(added, results))
        return found

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and the number of ids before each text's end.

        Results must be bytes of little-endian unsigned 32-bit ids.
        """
        found, index, pieces_until = self.look_up(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offsets = np.cumsum(lengths) - lengths
        ids = ragged_take(np.frombuffer(b"".join(found), "<u4"), offsets[index], lengths[index])
        return ids, np.append(0, np.cumsum(lengths[index]))[pieces_until]


def slices(flat: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of consecutive parts of ``flat`` that end at ``ends``."""
    return [flat[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]
