"""Phrases whose words keep company, mined set by set.

The occurrences of all frequent phrases of one length form a relation, kept
in text order. Joining it with itself on piece and adjacent position gives
the occurrences one word longer; they are counted by phrase, and only those
of frequent phrases enter the next relation. Rows of a relation hold a block
of texts each, and a piece never leaves its block, so the join needs no
shuffle: only counts per block and phrase travel. Most pairs of frequent words
are rare, so pairs are first counted by a short hash, and by their text only
where that count is high enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logmeter.session import fresh_folder

MIN_COUNT = 100
MAX_WORDS = 5
ABSORB_PERCENT = 100
BLOCK_WORDS = 1_000_000  # words of a block, more only if one text has more
FILTER_BITS = 27  # the filter of frequent phrases takes 2**27 bits, 16 MB, whatever their number
RANKING_SHARES = 32  # shares of a language's phrases that are ranked apart before the last ranking
MAP_BITS = 32768  # bits of one bitmap of bitmap_construct_agg
UNKNOWN_LANGUAGE = "und"

GAP = -1  # stands between pieces, in place of a word's number
PIECE_ENDS = b".,;:!?\x0b\x0c\r"
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLAIN = bytes.maketrans(LETTERS + PIECE_ENDS + b"\t", LETTERS.lower() + b"\n" * len(PIECE_ENDS) + b" ")

BLOCKS = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.list_(pa.binary())), ("items", pa.binary())])
BLOCK_COLUMNS = "lang string, n_words long, words array<binary>, items binary"
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
HASHED = pa.schema([("slot", pa.int32()), ("n", pa.int64())])


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 2
        return number


def _block(lang: str, words: list[bytes], items: np.ndarray) -> pa.RecordBatch:
    """One row of a relation: the block's distinct words and their numbers in text order."""
    row = {"lang": lang, "n_words": int((items != GAP).sum()), "words": words, "items": items.astype("<i4").tobytes()}
    return pa.RecordBatch.from_pylist([row], BLOCKS)


def _reader(block_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the relation of single words: every word of every text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, _Numbers] = {}
        items: dict[str, list[np.ndarray]] = {}
        held = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for lang, parts in items.items():
                yield _block(lang, list(numbers[lang])[2:], np.concatenate(parts))
            numbers.clear()
            items.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                known = numbers.setdefault(lang, _Numbers({b"": -2, b"\n": GAP}))
                words = (b"\n" + (text.as_py() or b"")).translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
                numbered = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                items.setdefault(lang, []).append(numbered[numbered != -2])
                held += len(words)
                if held >= block_words:
                    yield from blocks()
                    held = 0
        yield from blocks()

    return read


def _windows(items: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``length`` words begin, the number of each one's phrase, and a window of each phrase.

    Each turn joins the windows with the word that follows them in their piece.
    """
    at = np.flatnonzero(items != GAP)
    phrase = items[at].astype(np.int64)
    top = int(items.max(initial=0)) + 1
    for k in range(1, length):
        stays = at + k < len(items)
        stays[stays] = items[at[stays] + k] != GAP
        at = at[stays]
        phrase = np.unique(phrase[stays] * top + items[at + k], return_inverse=True)[1]
    first = np.zeros(int(phrase.max(initial=-1)) + 1, np.int64)
    first[phrase[::-1]] = at[::-1]
    return at, phrase, first


def _phrases(words: np.ndarray, items: np.ndarray, first: np.ndarray, length: int) -> list[bytes]:
    return list(map(b" ".join, zip(*(words[items[first + k]].tolist() for k in range(length)))))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lang, words, items in zip(batch["lang"], batch["words"], batch["items"]):
            listed = np.empty(len(words), object)
            listed[:] = words.as_py()
            yield lang.as_py(), listed, np.frombuffer(items.as_py(), "<i4")


def _hashes(lang: str, words: np.ndarray, items: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of each phrase, made from those of its words."""
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(first), xxhash.xxh64_intdigest(lang), np.uint64)
    for k in range(length):
        mixed = (mixed ^ word[items[first + k]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.astype(np.uint32).view(np.int32)


def _has(bitmap: np.ndarray, slots: np.ndarray, bits: int) -> np.ndarray:
    """Which slots are set in a bitmap of 2**bits bits."""
    slots = slots.astype(np.int64) & ((1 << bits) - 1)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _hash_counter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``length`` words of each block by their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, items in _rows(batches):
            _, phrase, first = _windows(items, length)
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(lang, words, items, first, length)),
                                              pa.array(np.bincount(phrase, minlength=len(first)))], schema=HASHED)

    return count


def _counter(length: int, likely: np.ndarray | None, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``length`` words of each block; with ``likely``, those whose hash is in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, items in _rows(batches):
            _, phrase, first = _windows(items, length)
            n = np.bincount(phrase, minlength=len(first))
            if likely is not None:
                kept = _has(likely, _hashes(lang, words, items, first, length), bits)
                first, n = first[kept], n[kept]
            texts = pa.array(_phrases(words, items, first, length), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(first)), texts, pa.array(n)], schema=COUNTS)

    return count


def _selector(length: int, frequent: np.ndarray, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the occurrences of frequent phrases that touch another one; the others can't grow."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, items in _rows(batches):
            at, phrase, first = _windows(items, length)
            seed, digest = xxhash.xxh64_intdigest(lang.encode(), 42), xxhash.xxh64_intdigest
            slots = np.fromiter((digest(p, seed) for p in _phrases(words, items, first, length)), np.uint64, len(first))
            at = at[_has(frequent, slots, bits)[phrase]]
            # Stretches of adjacent occurrences; each keeps its words, and a gap follows it.
            begin = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            size = np.diff(np.append(begin, len(at)))
            begin, size = at[begin[size > 1]], size[size > 1] + length
            ends = np.cumsum(size)
            taken = np.repeat(begin - ends + size, size) + np.arange(int(size.sum()))
            kept = items[np.minimum(taken, len(items) - 1)]
            kept[ends - 1] = GAP
            if len(kept):
                used, numbers = np.unique(kept, return_inverse=True)
                yield _block(lang, words[used[1:]].tolist(), numbers - 1)

    return select


def _filter_of(rows: DataFrame, hashed: Column, bits: int) -> np.ndarray:
    """A bit set for the hash of every row. Other phrases may share the bit; they are counted, and fall then."""
    slot = hashed.cast("long").bitwiseAND(F.lit((1 << bits) - 1))
    maps = (rows.groupBy(F.floor(slot / MAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(slot % MAP_BITS).alias("bits")))
    frequent = np.zeros(max(1 << bits, MAP_BITS) // 8, np.uint8)
    for part, found in maps.toLocalIterator():
        frequent[part * MAP_BITS // 8:][:MAP_BITS // 8] = np.frombuffer(found, np.uint8)
    return frequent


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words found ``min_count`` times, and all words' number, per language.

    Returns ``(lang, phrase, words, n)`` and ``(lang, total)``. The relations
    and counts of each length are written below the shared working folder.
    """
    spark: SparkSession = docs.sparkSession
    folder = fresh_folder(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    occurrences = stored(texts.mapInArrow(_reader(BLOCK_WORDS), BLOCK_COLUMNS), "occurrences-1")
    totals = occurrences.groupBy("lang").agg(F.sum("n_words").alias("total"))
    found = []
    for length in range(1, max_words + 1):
        likely = None
        if length == 2:
            hashed = occurrences.mapInArrow(_hash_counter(length), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            likely = _filter_of(hashed.where(F.col("n") >= min_count), F.col("slot"), filter_bits)
        counts = (occurrences.mapInArrow(_counter(length, likely, filter_bits), "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        found.append(stored(counts, f"phrases-{length}").select("lang", "phrase", F.lit(length).alias("words"), "n"))
        if length == max_words or found[-1].isEmpty():
            break
        select = _selector(length, _filter_of(found[-1], F.xxhash64("lang", "phrase"), filter_bits), filter_bits)
        occurrences = stored(occurrences.mapInArrow(select, BLOCK_COLUMNS), f"occurrences-{length + 1}")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every, totals


def _parts(phrase: Column, words: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    split = F.split(phrase, " ")
    inside = F.transform(F.sequence(F.lit(2), words - 1), lambda size: F.transform(
        F.sequence(F.lit(1), words - size + 1), lambda at: F.array_join(F.slice(split, at, size), " ")))
    return F.array_distinct(F.flatten(inside))


def collocations(docs: DataFrame, top: int, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 absorb_percent: int = ABSORB_PERCENT, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language whose words come together most often for their own frequencies.

    ``docs`` has ``lang`` (NULL counts as 'und') and ``text`` (NULL counts as
    empty). A-Z count as lower case, the characters ``.,;:!?`` and line ends
    bound pieces, and blanks and tabs words. A phrase cut in two parts scores
    1000 times its count times all words, divided by the counts of both parts
    and rounded down; its weakest cut counts, and the first of equal ones. A
    phrase goes if a longer one that holds it has ``absorb_percent`` of its
    count. Counts up to 10**15 are exact. Returns ``lang``, ``rank``,
    ``phrase``, its count ``a``, those of the parts ``l`` and ``r``, the
    number of words ``n`` and ``score``; equal scores go by count and text.
    """
    every, totals = frequent_phrases(docs, min_count, max_words, filter_bits)
    candidates = every.where("words > 1")
    longer = (candidates.where("words > 2")
              .select("lang", F.explode(_parts(F.col("phrase"), F.col("words"))).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    alone = (candidates.join(longer, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("n"))))
    split = F.split("phrase", " ")
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "words",
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    left = every.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = every.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r", "total")}
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .withColumn("upper", F.lit(1000).cast("decimal(4,0)") * (exact["a"] * exact["total"]))
              .withColumn("lower", exact["l"] * exact["r"]).withColumn("score", F.expr("upper DIV lower")))
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The best of each share of a language first, so that no task ranks all phrases of one.
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKING_SHARES))).orderBy(*order)
    best = weakest.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
