"""Token counts by rank-synchronous merging of whole batches of words.

For tokenizer files of the lower-casing kind: NFC, lower case, white space
dropped, byte-level BPE whose words end in a marked symbol.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmeter.llm.pieces import PieceMemo, text_chunks, texts_of


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordCounter:
    """Counts the tokens of texts for one tokenizer file."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.normalizer = Tokenizer.from_file(tokenizer_path).normalizer
        self.special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self.inner = np.array([vocab[c] for c in byte_alphabet()])
        self.last = np.array([vocab[c + end] for c in byte_alphabet()])
        self.size = max(vocab.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.memo = PieceMemo(lambda _, words: self.count_words(words).tolist(), attach_space=False)

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each symbol; the number of merges for none."""
        none = len(self.merged)
        out = np.full(len(symbols), none)
        pair = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
        out[:-1] = np.where((self.pairs[at] == pair) & (word[:-1] == word[1:]), self.rank[at], none)
        return out

    def count_words(self, words: list[str]) -> np.ndarray:
        """The tokens of each non-empty word.

        All words are one ragged array. Every round merges the lowest-ranked
        pair of each word wherever it occurs in it, and sets aside the words
        without a pair to merge.
        """
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(raw)), sizes)
        counts = sizes.copy()
        while len(symbols):
            ranks = self._ranks(symbols, word)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(ranks, first)
            counts[word[first]] = lengths
            live = np.repeat(lowest < len(self.merged), lengths)
            hit = (ranks == np.repeat(lowest, lengths)) & live
            # In a run of overlapping pairs (a a a) every second one merges.
            at = np.flatnonzero(hit)
            if not len(at):
                break
            opens = np.append(True, np.diff(at) != 1)
            run_start = at[np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            live[at + 1] = False
            symbols, word = symbols[live], word[live]
        return counts

    def normalized(self, text: str) -> str:
        """The text as the file's own normalizer changes it; special strings become white space."""
        for token in self.special:
            text = text.replace(token, "\n")
        if text.isascii():
            return text.lower()
        return self.normalizer.normalize_str(text)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text, special strings counting one each."""
        totals = []
        for chunk in text_chunks(texts):
            found, index, until = self.memo.look_up([self.normalized(t) for t in chunk])
            running = np.append(0, np.cumsum(np.array(found, np.int64)[index]))[until]
            extra = [sum(map(t.count, self.special)) if "<" in t else 0 for t in chunk]
            totals += (np.diff(running, prepend=0) + extra).tolist()
        return totals


@lru_cache(maxsize=2)
def counter(tokenizer_path: str) -> WordCounter:
    """The counter of a file, built once per worker."""
    return WordCounter(tokenizer_path)


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """The number of tokens of a text column; NULL and empty texts have none."""
    @F.arrow_udf("long")
    def count_texts(column: pa.Array) -> pa.Array:
        return pa.array(counter(tokenizer_path).count(texts_of(column)), pa.int64())

    return count_texts(text)
