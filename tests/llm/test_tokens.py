"""Token ids, counts and stores against the tokenizer libraries."""

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from logmeter.llm import bpe, pieces, simple8b, tokencount, tokenstore

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    # Made up for the test: blanks, contractions, scripts, special strings and very long words.
    odd = ["", "a", "'s it's 'story 'll\n'll ''s 've", "  a", "\n\n b", "<|endoftext|> hi<|startoftext|>é", " ", "a b 　c",
           "l'l'l're", "a" * 3000, "ab" * 2500, "日本語 テキスト 123４５", "ΟΔΟΣ İstanbul ẞ", "\x1c\x1d x", "\ua7cb a\ua7dcb \u1e9e"]
    # Two words with one hash, in either order, in one text and in several.
    a, b = "baadcaaaaafadabcbacaea", "acdaabbaecaeabaaaaaaac"
    odd += [a, b, f"{b} {a} {b}", f"{a}\n{b}\n{a}"]
    rng = random.Random(1)
    return odd + ["".join(rng.choice(" \n'strevmldS1.,aé́ \t") for _ in range(rng.randint(0, 60))) for _ in range(3000)]


def test_byte_bpe_equals_library_and_decodes_back():
    codec = bpe.BytePairCodec(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text, packed in zip(texts(), codec.encode(texts())):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_words_with_one_hash_stay_apart():
    words = ["baadcaaaaafadabcbacaea", "acdaabbaecaeabaaaaaaac"]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    assert len(set(pieces.span_hashes(codes, np.array([0, 22]), np.array([22, 44])).tolist())) == 1
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    for order in (words, words[::-1]):
        codec = bpe.BytePairCodec(path)
        assert [codec.decode(codec.encode([w])[0]).decode() for w in order] == order
        assert codec.decode(codec.encode([" ".join(order * 3)])[0]).decode() == " ".join(order * 3)


def test_unknown_words_are_merged_together(monkeypatch):
    codec = bpe.BytePairCodec(tokenizer_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrsthé日", k=rng.randint(1, 40))).encode()[:64] for _ in range(3000)] + [b"a", b"\xa9" * 64]
    expected = [bpe.merge_bytes(word, codec.ranks) for word in words]
    monkeypatch.setattr(bpe, "merge_bytes", None)  # words of up to 64 bytes need no merging of their own
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.merger.merge(words)] == expected


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    found = bpe.PerfectHash(keys, np.arange(5000))
    assert found.size == 5000 and (found.find(keys) == np.arange(5000)).all()
    assert (found.find(keys + np.uint64(1)) == -1).all()


def test_counts_equal_library():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch(texts(), add_special_tokens=False)]
    assert tokencount.WordCounter(path).count(texts()) == expected


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for bits in (0, 1, 8, 16, 40, 64):
        lengths = rng.integers(0, 900, 7)
        values = rng.integers(0, 2**63, int(lengths.sum())).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        values = values >> np.uint64(64 - bits) if bits else values * np.uint64(0)
        words, block_words, escapes = simple8b.pack(values, lengths)
        assert (simple8b.unpack(words, escapes) == values).all()
        assert len(words) == block_words.sum()


@pytest.mark.parametrize("rows", [[], [(i * 7 % 50, t) for i, t in enumerate(texts()[:50])] + [(None, None), (60, None)]])
def test_store_reads_back_in_id_order(spark, rows):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS words")
    file = tokenizer_file("byte_bpe_50k.json")
    tokenstore.write_token_store(docs, path, file, end_id=2)
    library, start = Tokenizer.from_file(file), 0
    found = sorted(tokenstore.read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), found):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_recurring_words_meet_the_library_once():
    encoder, asked = tokenstore.LibraryEncoder(tokenizer_file("byte_bpe_50k.json")), []
    encoder.memo.resolve = lambda keys, words: asked.append(len(words)) or [b"\0\0\0\0"] * len(words)
    for start in [*range(0, 250_000, 25_000)] * 2:
        encoder.encode(["\n".join(f"{i}" for i in range(start, start + 25_000))])
    assert sum(asked) == 250_001  # the numbers and the line break


def test_columns_keep_clashing_names(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([("a b", 1), (None, 2)], "text string, token_ids int")
    found = docs.withColumn("token_ids", bpe.encode("text", ranks)).withColumn("back", bpe.decode("token_ids", ranks)).collect()
    assert [bytes(r.back) for r in found] == [b"a b", b""]
    assert hashlib.sha256(bytes(found[1].token_ids)).hexdigest().startswith("e3b0c442")
