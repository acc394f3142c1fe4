"""SimHash near-duplicate classes by Golay-code fuzzy hashing.

A fingerprint of 64 bits has three segments of 22, 21 and 21 bits. If two
fingerprints differ in at most three bits, then in the two segments that are
left after the one with most errors each differs in at most one. The perfect
binary Golay code puts every 23-bit word within three bits of exactly one
codeword. A segment's keys are the codewords of the word itself and, if its
parity is odd, of every word one bit away: two segments that differ in one
bit have different parity, so one lists the other's codeword. Fingerprints
that share the keys of two segments are candidates, and are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmeter.llm.components import smallest_reachable

MAX_BITS = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
SMALL = 8  # buckets up to this size are compared pair by pair
BUCKET = 8192  # fingerprints that one task compares at a time
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code


def _fingerprint(text: bytes, shingle: int) -> int:
    """The majority of the bits of all shingles' XXH64, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    last = ends[min(shingle, len(words)) - 1:]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a signed long.

    A-Z count as lower case and words end at ASCII white space. All shingles
    of ``shingle`` words count, repeats included; a text with fewer words is
    one shingle. NULL and texts without words give 0.
    """
    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or b"", shingle) for t in column.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprints(text)


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error pattern of every remainder."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return np.array([remainder(high << 11) for high in range(4096)]), errors


def codeword(words: np.ndarray) -> np.ndarray:
    """The index, of 12 bits, of the codeword nearest to each 23-bit word."""
    remainders, errors = _golay_tables()
    return (words ^ errors[remainders[words >> 11] ^ (words & 2047)]) >> 11


def _segment_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each segment: the row they belong to and the key."""
    near = np.column_stack([codeword(words), *(codeword(words ^ (1 << b)) for b in range(width))])
    even = np.bitwise_count(words) % 2 == 0
    near[even] = near[even, :1]
    near.sort(axis=1)
    first = np.ones(near.shape, bool)
    first[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(first)[0], near[first]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of all fingerprints: the row they belong to and the key (26 bits)."""
    bits = fingerprints.view(np.uint64)
    keys = []
    for low, width in SEGMENTS:
        words = ((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        row, key = _segment_keys(words, width)
        keys.append((key, np.searchsorted(row, np.arange(len(bits) + 1))))
    rows, out = [], []
    for pair, (a, b) in enumerate(combinations(keys, 2)):
        per_row = np.diff(a[1]) * np.diff(b[1])
        row = np.repeat(np.arange(len(bits)), per_row)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        wide = np.diff(b[1])[row]
        rows.append(row)
        out.append(pair << 24 | a[0][a[1][row] + nth // wide] << 12 | b[0][b[1][row] + nth % wide])
    return np.concatenate(rows), np.concatenate(out)


def _near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= MAX_BITS


def _bucket_links(prints: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what one large bucket joins, without listing all of its pairs.

    Starting from any fingerprint, all that are near to one already reached
    leave the rest and are linked to the start.
    """
    while len(prints) > 1:
        start, reached = nodes[0], prints[:1]
        prints, nodes = prints[1:], nodes[1:]
        while len(reached) and len(prints):
            hit = _near(reached[:64, None], prints[None, :]).any(axis=0)
            if hit.any():
                yield np.full(int(hit.sum()), start), nodes[hit]
            reached = np.append(reached[64:], prints[hit])
            prints, nodes = prints[~hit], nodes[~hit]


def _links(bucket: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of equal ``bucket``."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(starts, len(bucket)))
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        yield from _bucket_links(prints[start:start + size], nodes[start:start + size])
    small = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
    bucket, prints, nodes = bucket[small], prints[small], nodes[small]
    for lag in range(1, SMALL):
        near = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & _near(prints[lag:], prints[:-lag]))
        yield nodes[near], nodes[near + lag]


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each bucket; rows come sorted by bucket, and one may span batches."""
    held = tuple(np.zeros(0, np.int64) for _ in range(3))

    def linked(*columns: np.ndarray) -> pa.RecordBatch:
        pairs = list(_links(*columns)) if len(columns[0]) > 1 else []
        a, b = map(np.concatenate, zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        held = tuple(np.append(h, c.to_numpy(zero_copy_only=False)) for h, c in zip(held, batch.columns))
        whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        yield linked(*(h[:whole] for h in held))
        held = tuple(h[whole:] for h in held)
    yield linked(*held)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for at in range(0, len(prints), 10_000):
            row, key = fuzzy_keys(prints[at:at + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(prints[at:][row]), pa.array(nodes[at:][row])], ["key", "print", "node"])


def _links_of(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the nodes of distinct fingerprints that connect all near ones.

    Buckets of more than ``BUCKET`` fingerprints are split into parts, and
    every two parts form a bucket of their own, so no task holds more.
    """
    keyed = prints.select("print", "node").mapInArrow(_keyed, "key long, print long, node long")
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BUCKET)
             .select("key", F.ceil(F.col("size") / (BUCKET // 2)).alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    paired = (keyed.join(large, "key", "left")
              .select("key", "print", "node", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other")))
    # Bits 26 and up of the bucket number the two parts.
    bucket = (F.col("key") + F.shiftleft(F.least("part", "other"), 26) + F.shiftleft(F.greatest("part", "other"), 44))
    return (paired.select(bucket.alias("bucket"), "print", "node").repartition("bucket")
            .sortWithinPartitions("bucket").mapInArrow(_link_buckets, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``MAX_BITS`` bits;
    a class is all that links connect, named by its smallest id. Texts without
    words, NULL ones too, share the fingerprint 0. A row without an id gets the
    class of its fingerprint, but links no others; repeated rows are kept.
    The fingerprints and each step of the classes are checkpointed.
    """
    prints = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         fingerprint(text_column, shingle).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    reached = smallest_reachable(_links_of(distinct.where(F.col("node").isNotNull())))
    classes = distinct.join(reached, "node", "left").select("print", F.coalesce("least", "node").alias("component_id"))
    return prints.join(classes, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
