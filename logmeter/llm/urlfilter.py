"""URL filters: explicit rules first, then gradient-boosted trees on lexical features.

All of it is DataFrame functions and Spark's own ML library; no Python code
runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_URLS = 20_000  # labelled URLs that the trees are fitted on, chosen by hash
TREES, DEPTH = 10, 4
SUFFIX_PRIOR = 5.0  # rows of average outcome added to each suffix
LEXICAL = ("length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for NULL and without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features named in ``LEXICAL``; 0 for an empty URL."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def surprise(total: Column, character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    parameters = F.regexp_extract(text, r"\?([^#]*)", 1)
    return {
        "length": F.length(text),
        "host_length": F.length(host),
        "depth": _occurrences(path, "/"),
        "labels": _occurrences(host, "."),
        "hyphens": _occurrences(host, "-"),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), surprise),
        "parameters": F.when(parameters == "", 0).otherwise(_occurrences(parameters, "&") + 1),
    }


def with_features(urls: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Add the lexical features as doubles, and the host's last two labels as ``suffix``."""
    features = lexical_features(F.col(url), F.col(host), F.col(path))
    return urls.withColumns({name: features[name].cast("double") for name in LEXICAL}
                            | {"suffix": F.substring_index(host, ".", -2)})


def _assembled(rows: DataFrame, suffixes: DataFrame, average: float) -> DataFrame:
    rows = rows.join(suffixes, "suffix", "left").fillna(average, ["suffix_rate"])
    return VectorAssembler(inputCols=[*LEXICAL, "suffix_rate"], outputCol="features").transform(rows)


class UrlModel:
    """Boosted trees and the suffix statistics they use; a constant if all labels agree."""

    def __init__(self, labelled: DataFrame):
        """Fit on rows with features and a double ``label``: 1 to block, 0 to allow."""
        sizes = labelled.agg(F.count("label"), F.avg("label")).first()
        total, self.average = sizes[0], sizes[1] or 0.0
        self.trees: GBTClassificationModel | None = None
        self.suffixes = labelled.groupBy("suffix").agg(
            ((F.sum("label") + SUFFIX_PRIOR * self.average) / (F.count("label") + SUFFIX_PRIOR)).alias("suffix_rate"))
        if 0 < self.average < 1:
            self.suffixes = self.suffixes.checkpoint()
            one_in = -(-total // MAX_TRAINING_URLS)
            chosen = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(one_in)) == 0)
            training = _assembled(chosen, self.suffixes, self.average).select("features", "label").checkpoint()
            self.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)

    def add_prediction(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: 1 to block, 0 to allow."""
        if self.trees is None:
            return rows.withColumn("prediction", F.lit(float(self.average >= 0.5 and self.average > 0)))
        return self.trees.transform(_assembled(rows, self.suffixes, self.average))


def judge(pages: DataFrame, rules: list[Rule], url_column: str = "url", id_column: str = "page_id") -> DataFrame:
    """Block or allow every URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A URL that fits a rule gets its verdict and is a labelled example; the
    trees learn from these and judge the rest. If the labels all agree the
    rest gets that verdict; without any label everything is allowed. Rows
    with a NULL URL or id, and repeated rows, are judged like others.
    """
    host, path = url_parts(F.col("url"))
    rows = (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
            .select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    rows = with_features(rows, "url", "host", "path")
    labelled = rows.where(F.col("found").isNotNull()).select(
        "page_id", *LEXICAL, "suffix", (F.col("found.verdict") == "block").cast("double").alias("label"))
    judged = UrlModel(labelled).add_prediction(rows)
    verdict = F.coalesce("found.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
