"""Byte-level BPE encoding and decoding.

Whole pre-tokens that the vocabulary holds are found by a minimal perfect
hash, one vectorised lookup per batch of distinct strings. The others are
merged together, one pair in each per step; only long ones are merged one by
one, with a heap over their linked bytes.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logmeter.llm.pieces import PieceMemo, ragged_take, slices, span_hashes, text_chunks, texts_of

WIDTHS = (8, 16, 32, 64)  # pieces of up to so many bytes are merged together
NO_RANK = np.iinfo(np.int32).max


def _slot(keys: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    mixed = (keys ^ (shift.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))) * np.uint64(0xE7037ED1A0B428DB)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash from distinct 64-bit keys to their values.

    Keys fall into buckets of about four. Every bucket of two or more gets
    the first shift that sends its keys to free slots; buckets of one name a
    remaining free slot directly. There are as many slots as keys.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.size = len(keys)
        buckets = max(1, self.size // 4)
        home = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(buckets + 1))
        sizes = np.diff(bounds)
        self.shift = np.zeros(buckets, np.int64)
        slot_of = np.empty(self.size, np.int64)
        taken = np.zeros(self.size, bool)
        tries = np.arange(64)
        for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            own, first = order[bounds[b]:bounds[b + 1]], 0
            while True:
                slots = _slot(keys[own][None, :], (first + tries)[:, None], self.size)
                ordered = np.sort(slots, axis=1)
                fits = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    at = int(fits.argmax())
                    break
                first += len(tries)
            self.shift[b] = first + at
            slot_of[own] = slots[at]
            taken[slots[at]] = True
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        self.shift[single] = -1 - free
        slot_of[order[bounds[single]]] = free
        self.keys, self.values = np.empty(self.size, np.uint64), np.empty(self.size, np.int64)
        self.keys[slot_of], self.values[slot_of] = keys, values

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, -1 for keys that were not given."""
        if not self.size:
            return np.full(len(keys), -1)
        shift = self.shift[(keys % np.uint64(len(self.shift))).astype(np.int64)]
        slots = np.where(shift < 0, -1 - shift, _slot(keys, np.maximum(shift, 0), self.size))
        return np.where(self.keys[slots] == keys, self.values[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: always merge the leftmost pair of lowest rank."""
    n = len(piece)
    end = [*range(1, n + 1), 0]  # of the symbol that starts here; 0 for none
    before = [*range(-1, n)]  # start of the symbol that ends here
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, right, stop = heapq.heappop(heap)
        if end[left] != right or end[right] != stop:
            continue
        end[left], end[right], before[stop] = stop, 0, left
        if left and (r := ranks.get(piece[before[left]:stop])) is not None:
            heapq.heappush(heap, (r, before[left], left, stop))
        if stop < n and (r := ranks.get(piece[left:end[stop]])) is not None:
            heapq.heappush(heap, (r, left, stop, end[stop]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class PieceMerger:
    """``merge_bytes`` for many short pre-tokens at once.

    The pieces are the rows of a matrix of ids. Every step merges one pair in
    each row, until no neighbours in it form a token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.blank = max(ranks.values()) + 1  # fills rows up; part of no token
        self.of_byte = np.array([ranks.get(bytes([b]), self.blank) for b in range(256)], np.int32)
        pairs = np.array([(a, b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                          if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None],
                         np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.merged = np.append(keys[order], -1), np.append(pairs[order, 2], NO_RANK).astype(np.int32)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.merged[at], NO_RANK)

    def _merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, list[bytes]]:
        """The rows in the order in which they were finished, and their packed ids."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width + 1), self.blank, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, finished, packed = np.arange(len(pieces)), [], []
        while len(rows):
            at = pairs.argmin(axis=1)
            lowest = pairs[np.arange(len(rows)), at]
            unfinished = lowest < NO_RANK
            if not unfinished.all():
                done = ids[~unfinished]
                used = done != self.blank
                packed += slices(done[used].astype("<u4"), np.cumsum(used.sum(axis=1)))
                finished.append(rows[~unfinished])
                rows, ids, pairs, at, lowest = (x[unfinished] for x in (rows, ids, pairs, at, lowest))
            if len(rows):
                each = np.arange(len(rows))
                ids[each, at] = lowest
                kept = np.ones(ids.shape, bool)
                kept[each, at + 1] = False
                ids = ids[kept].reshape(len(rows), -1)
                pairs = pairs[kept[:, 1:]].reshape(len(rows), -1)
                inner = each[at < pairs.shape[1]]
                pairs[inner, at[inner]] = self._pair_ranks(lowest[inner], ids[inner, at[inner] + 1])
                inner = each[at > 0]
                pairs[inner, at[inner] - 1] = self._pair_ranks(ids[inner, at[inner] - 1], lowest[inner])
        return np.concatenate(finished), packed

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        groups = np.searchsorted(WIDTHS, np.fromiter(map(len, pieces), np.int64, len(pieces)))
        for group, width in enumerate(WIDTHS):
            members = np.flatnonzero(groups == group)
            if len(members):
                order, packed = self._merge_rows([pieces[i] for i in members.tolist()], width)
                for i, ids in zip(members[order].tolist(), packed):
                    out[i] = ids
        for i in np.flatnonzero(groups == len(WIDTHS)).tolist():
            out[i] = np.array(merge_bytes(pieces[i], self.ranks), "<u4").tobytes()
        return out


class BytePairCodec:
    """Encoder and decoder for one file of ranks (base64 token, blank, rank)."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        whole, ids = [], []
        for token, rank in self.ranks.items():
            try:
                whole.append(token.decode())
                ids.append(rank)
            except UnicodeDecodeError:
                pass  # part of a character: never a whole pre-token
        codes = np.frombuffer("".join(whole).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in whole])
        keys = span_hashes(codes, np.append(0, ends[:-1]), ends)
        keys, first = np.unique(keys, return_index=True)  # a token with another's key is merged from its bytes
        self.whole = PerfectHash(keys, np.array(ids)[first])
        self.merger = PieceMerger(self.ranks)
        self.memo = PieceMemo(self._resolve, attach_space=True)
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.tokens = by_id
        self.lengths = np.array([len(t) for t in by_id])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def _resolve(self, keys: np.ndarray, strings: list[str]) -> list[bytes]:
        pieces = list(map(str.encode, strings))
        found = [i.to_bytes(4, "little") if i >= 0 and self.tokens[i] == piece else None
                 for i, piece in zip(self.whole.find(keys).tolist(), pieces)]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(others, self.merger.merge([pieces[i] for i in others])):
            found[i] = ids
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [x for chunk in text_chunks(texts) for x in slices(*self.memo.ids(chunk))]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed, "<u4")
        return ragged_take(self.bytes, self.offsets[ids], self.lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> BytePairCodec:
    """The codec of a file, built once per worker."""
    return BytePairCodec(ranks_path)


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers.

    NULL and empty texts give no ids (an empty value). Strings of special
    tokens are ordinary text. The whole text is encoded, however long.
    """
    @F.arrow_udf("binary")
    def encode_texts(column: pa.Array) -> pa.Array:
        return pa.array(codec(ranks_path).encode(texts_of(column)), pa.binary())

    return encode_texts(text)


def decode(token_ids: Column | str, ranks_path: str) -> Column:
    """The bytes behind a column of packed ids; NULL gives an empty value."""
    @F.arrow_udf("binary")
    def decode_ids(column: pa.Array) -> pa.Array:
        return pa.array([codec(ranks_path).decode(x or b"") for x in column.to_pylist()], pa.binary())

    return decode_ids(token_ids)
