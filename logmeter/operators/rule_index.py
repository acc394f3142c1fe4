"""Matching requests against thousands of URL rules.

Trying every pattern on every request, as one expression does, is fine for
tens of rules. Most patterns require some literal text, though. All those
literals make one regular expression in the form of a trie, which finds the
longest literal at each position of a request in one pass; only rules whose
literal occurs are then tried. Everything runs as built-in expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPTIONAL = re.compile(r"[?*]|\{0?,|\{0\}")
REPEATED = re.compile(r"[?*+]|\{[0-9,]+\}")
PLAIN_ESCAPE = re.compile(r"\\([^A-Za-z0-9])")


def _group_end(pattern: str, at: int) -> int:
    """The position after the group or character class that opens at ``at``."""
    depth, in_class = 0, 0
    while at < len(pattern):
        c = pattern[at]
        if c == "\\":
            at += 1
        elif c == "[":
            in_class += 1
        elif c == "]" and in_class:
            in_class -= 1
        elif not in_class:
            depth += (c == "(") - (c == ")")
        at += 1
        if depth == 0 and not in_class:
            return at
    return len(pattern)


def required_literal(pattern: str) -> str | None:
    """The longest text that every match of a Java pattern contains, as far as a simple reading shows.

    Groups, classes and optional characters end a stretch of literal text.
    None where alternatives, flags or quoting leave no certain text.
    """
    if "(?i" in pattern or "(?x" in pattern or "\\Q" in pattern or re.search(r"\(\?[a-zA-Z]*[ixu]", pattern):
        return None
    runs, run, at = [], "", 0
    while at < len(pattern):
        char, escape = None, PLAIN_ESCAPE.match(pattern, at)
        if escape:
            char, end = escape[1], at + 2
        elif pattern[at] == "|":
            return None
        elif pattern[at] == "\\":
            end = at + 2
            if pattern[at + 1:at + 2] not in "bBdDsSwWAzZ":  # other escapes may go on
                return None
        elif pattern[at] in "([":
            end = _group_end(pattern, at)
        else:
            char, end = (None if pattern[at] in ".^$" else pattern[at]), at + 1
        count = REPEATED.match(pattern, end)
        if char and not (count and OPTIONAL.match(pattern, end)):
            run += char
        if not char or count:
            runs.append(run)
            run = ""
        while count:
            end = count.end()
            count = REPEATED.match(pattern, end)
        at = end
    return max([*runs, run], key=len) or None


def trie_pattern(literals: list[str]) -> str:
    """A pattern that finds the longest of ``literals`` at a position."""
    def node(words: list[str]) -> str:
        by_first: dict[str, list[str]] = {}
        for word in words:
            if word:
                by_first.setdefault(word[0], []).append(word[1:])
        branches = [re.sub(r"([^A-Za-z0-9_\s])", r"\\\1", first) if first.isascii() else first for first in by_first]
        out = "|".join(branch + node(rest) for branch, rest in zip(branches, by_first.values()))
        return f"(?:{out})" + "?" * ("" in words) if out else ""

    return node(sorted(set(literals)))


def first_match(requests: DataFrame, rules: DataFrame, request_column: str = "request") -> DataFrame:
    """The requests that some rule matches, with ``rule``, the lowest number of a rule that does.

    ``rules`` has ``rule`` and ``pattern``, a Java regular expression searched
    anywhere in the request; those that don't compile never match. The rules
    are configuration and pass through the driver. Each distinct request is
    tried once, whatever the number of its rows.
    """
    spark = requests.sparkSession
    compiler = spark.sparkContext._jvm.java.util.regex.Pattern
    indexed, others = [], []
    for rule, pattern in rules.select("rule", "pattern").where("rule IS NOT NULL AND pattern IS NOT NULL").collect():
        try:
            compiler.compile(pattern)
        except Exception:  # not a Java pattern
            continue
        literal = required_literal(pattern)
        (indexed if literal else others).append((literal, rule, pattern))
    texts = requests.select(F.col(request_column).alias("_text")).distinct()
    literals = {literal for literal, _, _ in indexed}
    # A literal that was found also contains those that it begins with.
    begins = {found: [found[:n] for n in range(1, len(found) + 1) if found[:n] in literals] for found in literals}
    by_literal: dict[str, list] = {}
    for literal, rule, pattern in indexed:
        by_literal.setdefault(literal, []).append((rule, pattern))
    index = [(found, rule, pattern) for found in literals for part in begins[found] for rule, pattern in by_literal[part]]
    schema = "_literal string, rule long, pattern string"
    found = F.lit(None).cast("array<string>")
    if literals:
        found = F.regexp_extract_all("_text", F.lit(f"(?=({trie_pattern(list(literals))}))"), F.lit(1))
    parts = texts.select("_text", F.explode(F.array_distinct(F.concat(F.coalesce(found, F.array().cast("array<string>")),
                                                                     F.array(F.lit(""))))).alias("_literal"))
    index += [("", rule, pattern) for _, rule, pattern in others]
    tried = parts.join(spark.createDataFrame(index, schema), "_literal").where(F.expr("_text RLIKE pattern"))
    best = tried.groupBy("_text").agg(F.min("rule").alias("rule"))
    return requests.join(best, requests[request_column] == best["_text"]).drop("_text")
