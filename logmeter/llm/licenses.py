"""License scans: how much of known license texts a document contains, by patience alignment.

The templates are the files of ``license_texts``, one per SPDX identifier:
names, usual notices and whole texts. Words in double braces tell a license
from its sisters and must stand in the document as they are; for the rest a
share of the template's words is enough.

A notice is looked for where its first words in braces stand, a whole text
where enough runs of four words are the same. There it is aligned with the
document: words that occur exactly once in both are anchors, the longest run
of anchors in the same order is kept, and the gaps between them are aligned in
the same way. The share of the template's words that found a partner is its
coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W\d_]+|\d+|(?<=\d)\+")
SAME = {"licence": "license", "licenced": "licensed", "licences": "licenses", "v": "version"}
RUN = 4  # words
SHORT = 20  # words; a shorter template without braces is matched as a whole


def read_templates() -> dict[str, tuple[str, ...]]:
    """The templates of every license, by SPDX identifier; names of our own start with LicenseRef."""
    folder = files("logmeter.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): tuple(f.read_text(encoding="utf-8").strip().split("\n%%\n"))
            for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


TEMPLATES = read_templates()
FOUND_SCHEMA = "array<struct<license:string,coverage:double,start:int,end:int>>"


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise; the first ones already do."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [b]
        last[pile:pile + 1] = [n]
    out, n = [], last[-1] if last else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Patience alignment: positions of equal words in both lists, rising in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if count_b[w] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if count_a[w] == 1 and w in place])
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


class Template(NamedTuple):
    """The words of a template, and the spans of those that must match exactly."""

    name: str
    words: list[str]
    marks: list[tuple[int, int]]


def _words(text: str) -> list[str]:
    found = WORD.findall(text.lower())
    return list(map(SAME.get, found, found))


def _template(name: str, text: str) -> Template:
    words, marks = [], []
    for n, part in enumerate(re.split(r"\{\{|\}\}", text)):
        found = _words(part)
        if n % 2:
            marks.append((len(words), len(words) + len(found)))
        words += found
    if not words:
        raise ValueError(f"template of {name} has no words")
    return Template(name, words, marks or [(0, len(words))] * (len(words) < SHORT))


class LicenseScanner:
    """Finds the given templates in texts."""

    def __init__(self, templates: dict[str, tuple[str, ...]], min_coverage: float):
        self.min_coverage = min_coverage
        self.templates = [_template(name, text) for name, texts in templates.items() for text in texts]
        self.phrases: dict[str, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        self.runs: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for n, (_, words, marks) in enumerate(self.templates):
            if marks and len(words) < 10 * SHORT:
                phrase = tuple(words[slice(*marks[0])])
                self.phrases[phrase[0]][phrase].append(n)
            else:
                for place, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
                    self.runs[run].append((n, place))

    def _fit(self, n: int, pairs: list[tuple[int, int]]) -> tuple | None:
        """The match that an alignment makes, best ones first in order, if it is one."""
        name, words, marks = self.templates[n]
        coverage = len(pairs) / len(words)
        if coverage < self.min_coverage:
            return None
        partner = dict(pairs)
        for a, b in marks:
            if a not in partner or any(partner.get(i) != partner[a] + i - a for i in range(a, b)):
                return None
        return len(words) - 2 * len(pairs), -coverage, pairs[0][1], pairs[-1][1] + 1, name

    def _notices(self, words: list[str]) -> list[tuple]:
        found = []
        if self.phrases.keys().isdisjoint(words):
            return found
        for at, word in enumerate(words):
            for phrase, users in self.phrases[word].items() if word in self.phrases else ():
                after = at + len(phrase)
                if tuple(words[at:after]) != phrase:
                    continue
                for n in users:
                    _, template, ((a, b), *_) = self.templates[n]
                    slack = 1 + len(template) // 8
                    start, end = max(0, at - a - slack), after + len(template) - b + slack
                    pairs = [(i, start + j) for i, j in align(template[:a], words[start:at])] if a else []
                    pairs += [(a + i, at + i) for i in range(b - a)]
                    pairs += [(b + i, after + j) for i, j in align(template[b:], words[after:end])] if b < len(template) else []
                    found.append(self._fit(n, pairs))
        return found

    def _texts(self, words: list[str]) -> list[tuple]:
        hits = defaultdict(list)
        runs = [*zip(*(words[k:] for k in range(RUN)))]
        if self.runs.keys().isdisjoint(runs):
            return []
        for at, run in enumerate(runs):
            for n, place in self.runs.get(run, ()):
                hits[n].append(at - place)
        found = []
        for n, starts in hits.items():
            template = self.templates[n].words
            # A word without a partner breaks RUN runs at most, so a fifth of such words leaves a fifth of the runs.
            least, width = max(1, len(template) // 20), max(RUN, len(template) // 8)
            while len(starts) >= least:
                top = Counter(s // width for s in starts).most_common(1)[0][0]
                near = [s for s in starts if abs(s // width - top) <= 1]
                starts = [s for s in starts if s // width != top]
                if len(near) >= least:
                    start = max(0, min(near) - width)
                    window = words[start:max(near) + len(template) + width]
                    if (Counter(template) & Counter(window)).total() >= self.min_coverage * len(template):
                        found.append(self._fit(n, [(i, start + j) for i, j in align(template, window)]))
        return found

    def scan(self, text: str) -> list[dict]:
        """The licenses found, each stretch of text with its best one, in text order.

        ``start`` and ``end`` are character positions of the first and behind
        the last aligned word.
        """
        lowered = text.lower() if text.isascii() else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = _words(lowered)
        found = [match for match in self._notices(words) + self._texts(words) if match]
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(lowered)]
        chosen: list[tuple[int, int, str, float]] = []
        taken = bytearray(len(words))
        for _, coverage, start, end, name in sorted(found):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                chosen.append((start, end, name, -coverage))
        return [{"license": name, "coverage": coverage, "start": spans[a][0], "end": spans[b - 1][1]}
                for a, b, name, coverage in sorted(chosen)]


@lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, tuple[str, ...]], ...], min_coverage: float) -> LicenseScanner:
    return LicenseScanner(dict(templates), min_coverage)


def scan_licenses(text: Column | str, templates: dict[str, tuple[str, ...]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> Column:
    """The license notices in a text column, in text order, with coverage and character span.

    NULL and empty texts have none; a notice that recurs is listed each time.
    """
    known = tuple((templates or TEMPLATES).items())

    @F.arrow_udf(FOUND_SCHEMA)
    def scan_texts(column: pa.Array) -> pa.Array:
        scanner = _scanner(known, min_coverage)
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([scanner.scan(t or "") for t in column.to_pylist()], pa.list_(kind))

    return scan_texts(text)
