"""Quality measures against plain Python, and the cascade's laws, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from logmeter.llm import quality

WORDS = "a b cd # |x &é 日本 ... TO"
ODD = [None, "", " ", "\n\n", "a", "a b", "a a a", "a a a a", "x y z\nx y z\n\n x y z", "x  y\tz x y z", "   ", "a\x0bb\x0cc\rd"]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(WORDS.split()) + rng.choice([" ", "  ", "\n"]) for _ in range(n)) for n in range(200)]
    texts += ["one very long text " * 100_000]
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "id int, text string, N_WORDS int")


@pytest.mark.parametrize("index_bits", [24, 61, 6])  # 61 leaves hashes that clash, 6 too few positions
def test_measures_equal_plain_python(docs, index_bits):
    rows = quality.measure(docs.where("id < 212 OR 24 = " + str(index_bits)), index_bits=index_bits).collect()
    assert len(rows) in (212, 213)
    for row in rows:
        assert [*row][2:] == measures(row.text), row.text


def test_every_order_of_the_rules_gives_the_same_verdicts(docs):
    measured = quality.measure(docs).persist()
    verdicts = [measured.where(quality.passes(rules)).select("id").collect() for rules in (quality.RULES, quality.RULES[::-1])]
    assert verdicts[0] == verdicts[1]
    assert quality.judge(docs).where("kept").select("id").collect() == verdicts[0]


def test_cheap_rules_that_reject_much_come_first():
    rules = [quality.Rule(name, "true") for name in "abcd"]
    order = quality.by_rejections_per_cost(rules, [10, 0, 90, 10], [0.1, 0.01, 0.9, 0.01])
    assert [r.name for r in order] == ["d", "a", "c", "b"]


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    prose = ["\n".join(" ".join(rng.choices(plain, k=12)) for _ in range(20)) for _ in range(20)]
    junk = [p.upper() for p in prose[:5]] + [p.replace(" ", " | ") for p in prose[:5]] + ["the " * 90, "too short"]
    rows = [(i, t, i < len(prose)) for i, t in enumerate(prose + junk)]
    judged = quality.judge(spark.createDataFrame(rows, "id int, text string, good boolean"))
    assert judged.where("kept <> good").count() == 0
    assert quality.judge(spark.createDataFrame([], "text string")).count() == 0
