"""Token-id files: a corpus as Simple-8b coded ids in document order.

A token store is a Parquet folder. Its rows follow the order of the document
ids from file to file, and each holds one document:

- ``shard`` and ``position``: the range partition that wrote the row and the
  number of ids before the document in it;
- ``doc_id`` and ``n_tokens``, the end id included;
- ``words``: the packed 64-bit words, little-endian;
- ``block_words``: the number of words of each block of 256 ids, so that any
  part of a document decodes by itself;
- ``escapes``: values too large to pack, eight bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from logmeter.llm import simple8b
from logmeter.llm.pieces import PieceMemo, slices, text_chunks, texts_of
from logmeter.llm.tokencount import byte_alphabet

STORE_SCHEMA = ("shard int, position long, doc_id long, n_tokens long, "
                "words binary, block_words array<int>, escapes binary")
LIBRARY_MEMO_ENTRIES = 300_000  # a call of the library for each word costs more than the memory of its ids


class LibraryEncoder:
    """The tokenizers library for one byte-level file, run once per distinct pre-token.

    Texts that hold a special string go through the library as a whole.
    """

    def __init__(self, tokenizer_path: str):
        self.library = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.shown = dict(enumerate(byte_alphabet())) | {0xFF: " "}  # a printable character for each byte
        self.memo = PieceMemo(self._resolve, attach_space=True, entries=LIBRARY_MEMO_ENTRIES)

    def _resolve(self, _: np.ndarray, pieces: list[str]) -> list[bytes]:
        raw = b"\xff".join(map(str.encode, pieces))  # a byte that UTF-8 never holds
        tokens = list(map(self.library.model.tokenize, raw.decode("latin-1").translate(self.shown).split(" ")))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), "<u4")
        return slices(ids, np.cumsum([*map(len, tokens)]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids up to each text's end."""
        if not any(s in t for s in self.special for t in texts):
            return self.memo.ids(texts)
        lists = [np.array(self.library.encode(t, add_special_tokens=False).ids, np.uint32)
                 if any(s in t for s in self.special) else self.memo.ids([t])[0] for t in texts]
        return np.concatenate(lists), np.cumsum([len(x) for x in lists])


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> LibraryEncoder:
    """The encoder of a file, built once per worker."""
    return LibraryEncoder(tokenizer_path)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to a new folder in id order.

    NULL and empty texts hold the end id alone. Rows with equal ids stay
    together in any order, NULL ids come first. Other columns are not stored.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in text_chunks(texts_of(batch.column(1))):
                ids, ends = encoder(tokenizer_path).encode(texts)
                values = np.insert(ids, ends, end_id)
                lengths = np.diff(ends, prepend=0) + 1
                words, block_words, escapes = simple8b.pack(values, lengths)
                last_block = np.cumsum(-(-lengths // simple8b.BLOCK))
                last_word = np.cumsum(block_words)[last_block - 1]
                escaped = np.cumsum(words >> np.uint64(60) == 0)[last_word - 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(texts), shard, np.int32)),
                    pa.array(position + np.cumsum(lengths) - lengths),
                    batch.column(0).slice(done, len(texts)),
                    pa.array(lengths),
                    pa.array(slices(words, last_word), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, last_block).astype(np.int32)),
                                             pa.array(block_words.astype(np.int32))),
                    pa.array(slices(escapes, escaped), pa.binary()),
                ], ["shard", "position", "doc_id", "n_tokens", "words", "block_words", "escapes"])
                done += len(texts)
                position += int(lengths.sum())

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(coded, STORE_SCHEMA).write.parquet(path))


@F.arrow_udf(BinaryType())
def _unpacked(words: pa.Array, n_tokens: pa.Array, escapes: pa.Array) -> pa.Array:
    ids = simple8b.unpack(*(np.frombuffer(b"".join(c.to_pylist()), "<u8") for c in (words, escapes)))
    return pa.array(slices(ids.astype("<u4"), np.cumsum(n_tokens.to_numpy(zero_copy_only=False))), pa.binary())


def token_ids(store: DataFrame) -> Column:
    """The ids of each row of a store, as binary little-endian unsigned 32-bit integers."""
    return _unpacked(store["words"], store["n_tokens"], store["escapes"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store: ``doc_id``, ``start`` (ids before the document in the corpus), ``n_tokens``, ``token_ids``."""
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    # One small row per shard, of which a store has as many as shuffle partitions: the ids in all shards before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return store.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("offset") + F.col("position")).alias("start"), "n_tokens", token_ids(store).alias("token_ids"))
