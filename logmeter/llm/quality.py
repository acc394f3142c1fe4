"""Quality rules for texts, tried as a short-circuit cascade.

A text that breaks one rule needs no further test, so the order of the rules
decides the cost and never the verdict. Each rule is timed on a sample and
its share of rejections counted; the rule that rejects most for its cost
comes first. Everything is built-in functions, evaluated in the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmeter.llm.columns import unused_name

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3  # words of a window that counts as repeated
# Rules are timed on so many texts of at most so many bytes; they set the order of the rules, never a verdict.
SAMPLE_ROWS, SAMPLE_BYTES = 1000, 100_000


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on ``text`` and the columns of ``measure``; texts that meet it are rejected."""

    name: str
    condition: str

    @property
    def rejects(self) -> Column:
        return F.expr(self.condition)


BASE_RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
)
RULES = BASE_RULES + (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"),
    Rule("repeated_lines", r"n_dup_lines > 0.5 * regexp_count(text, r'(?m)^.*\S.*$')"),
    Rule("capitals", r"regexp_count(text, r'\p{Lu}') > 0.5 * regexp_count(text, r'\p{L}')"),
    Rule("no_letters", r"regexp_count(text, r'(?<!\S)[^\s\p{L}]+(?!\S)') > 0.3 * n_words"),
    Rule("cut_lines", r"regexp_count(text, r'(?m)(\.\.\.|…)\s*$') > 0.3 * regexp_count(text, r'(?m)^.*\S.*$')"),
    Rule("exclamations", "regexp_count(text, '[!?]{2}') > 0.1 * n_words"),
)


def _words_covered(starts: Column) -> Column:
    """How many words stand in the windows that begin at ``starts``, in ascending order."""
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, start: F.struct((done["n"] + start + WINDOW - F.greatest(start, done["end"])).alias("n"),
                                     (start + WINDOW).alias("end")),
        lambda done: done["n"])


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows found twice or more; sorting the windows' texts puts equal ones together."""
    windows = F.transform(F.sequence(F.lit(0).cast("long"), (F.size(words) - WINDOW).cast("long")), lambda i: F.struct(
        F.concat_ws(" ", *[F.get(words, (i + k).cast("int")) for k in range(WINDOW)]).alias("text"), i.alias("start")))

    def repeated(by_text: Column) -> Column:
        return F.filter(by_text, lambda w, i: (w["text"] == F.get(by_text, i - 1)["text"])
                        | (w["text"] == F.get(by_text, i + 1)["text"]))

    # Arrays of one element name a value that is computed once and used often.
    found = F.transform(F.array(F.sort_array(windows)), repeated)[0]
    return _words_covered(F.sort_array(F.transform(found, lambda w: w["start"])))


def measure(docs: DataFrame, text_column: str = "text", index_bits: int = 24) -> DataFrame:
    """The rows with the measures that rules use, all of type long.

    ``n_words`` and ``word_chars`` (code points) count words between ASCII
    white space, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in windows of three words found twice or more. A NULL text
    counts as empty; columns of these names are replaced.

    Windows are sorted as one number each: some bits of their hash above
    ``index_bits`` of their position. Where different windows share the hash
    bits, or positions need more bits, the text's windows themselves are sorted.
    """
    names = ["text_words", "text_lines", "text_windows", "text_repeats"]
    words, lines, windows, repeats = (unused_name(docs, name) for name in names)
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    mask = (1 << index_bits) - 1

    def word(key: Column, k: int) -> Column:
        return F.get(words, (key.bitwiseAND(F.lit(mask)) + k).cast("int"))

    def same_hash(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b).between(0, mask)

    def key(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
        return hashed.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))

    def clash(a: Column, i: Column) -> Column:
        b = F.get(repeats, i - 1)
        return same_hash(a, b) & ~((word(a, 0) == word(b, 0)) & (word(a, 1) == word(b, 1)) & (word(a, 2) == word(b, 2)))

    n_words = F.size(words)
    step = docs.withColumns({
        words: F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")),
        lines: F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")})
    step = step.withColumn(windows, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(n_words, F.lit(WINDOW)) - WINDOW), key)))
    step = step.withColumn(repeats, F.filter(windows, lambda a, i: same_hash(a, F.get(windows, i - 1))
                                             | same_hash(a, F.get(windows, i + 1))))
    unsure = (n_words > mask) | (F.size(F.filter(repeats, clash)) > 0)
    starts = F.sort_array(F.transform(repeats, lambda a: a.bitwiseAND(F.lit(mask))))
    measures = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(n_words < WINDOW, 0).when(unsure, _repeated_words(F.col(words)))
                           .otherwise(_words_covered(starts)),
    }
    # The generator keeps a filter on a measure from computing all of them twice.
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in measures]
    return step.select(*kept, F.inline(F.array(F.struct(*[v.cast("long").alias(n) for n, v in measures.items()]))))


def by_rejections_per_cost(rules: Sequence[Rule], rejected: Sequence[int], seconds: Sequence[float]) -> list[Rule]:
    """The rules, first those that reject most texts a second; ties keep their order."""
    rates = [n / max(cost, 1e-4) for n, cost in zip(rejected, seconds)]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates[i])]


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Time each rule on the first ``sample_rows`` texts and put the rules in the order of the cascade.

    The few texts pass through the Spark driver, since a limit inside a
    larger plan would measure as many rows in every partition.
    """
    texts = docs.select("text").where(F.octet_length("text") <= SAMPLE_BYTES).take(sample_rows)
    sample = measure(docs.sparkSession.createDataFrame(texts, "text string")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sample.count()
        rejected, seconds = [], []
        for test in [F.lit(False), *(rule.rejects for rule in rules)]:
            runs = []
            for _ in range(2):  # the first run compiles
                begin = time.perf_counter()
                hits = sample.agg(F.count_if(test)).first()[0]
                runs.append(time.perf_counter() - begin)
            rejected.append(hits)
            seconds.append(min(runs))
    finally:
        sample.unpersist()
    return by_rejections_per_cost(rules, rejected[1:], [s - seconds[0] for s in seconds[1:]])


def passes(rules: Sequence[Rule]) -> Column:
    """Whether a measured text breaks none of ``rules``; those after the first broken one aren't evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects, False)
    return verdict.otherwise(True) if rules else F.lit(True)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows with their measures and ``kept``: whether the text breaks no rule.

    ``docs`` has a column ``text``. Empty and NULL texts have too few words
    and go; equal texts get equal verdicts.
    """
    return measure(docs).withColumn("kept", passes(order_rules(docs, rules)))
