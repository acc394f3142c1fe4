"""Classifying requests into services by ordered URL rules.

Each rule's ``prefix`` is a Java regular expression searched anywhere in the
request, query string included, case-sensitively. The lowest positive
``service_id`` whose rule matches wins; rule 0 is the fallback, tried last;
a request no rule matches is rejected as 'no_service'. A rule that does not
compile never matches and is reported when the rules are loaded.

The rules are a small configuration table, so they are collected once and
turned into one ``coalesce(when(request RLIKE p1, 1), ...)`` expression.
That needs no join and no shuffle, ``coalesce`` stops at the first match,
and the patterns are compiled once per task by the JVM.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_JAVA_VALID: dict[str, bool] = {}


@dataclass(frozen=True)
class ServiceRules:
    """Compiled view of the services table."""

    positive: tuple[tuple[int, str], ...]
    fallback: str | None
    invalid: tuple[tuple[int, str, str], ...]

    def match(self, request: Column) -> Column:
        """service_id of the first matching rule, else NULL."""
        branches = [F.when(request.rlike(pattern), F.lit(sid)) for sid, pattern in self.positive]
        if self.fallback is not None:
            branches.append(F.when(request.rlike(self.fallback), F.lit(0)))
        if not branches:
            return F.lit(None).cast("bigint")
        return F.coalesce(*branches).cast("bigint")


def _python_guess(pattern: str) -> bool:
    try:
        import regex
        regex.compile(pattern)
        return True
    except Exception:
        return False


def _java_compiles(spark: SparkSession, patterns: list[str]) -> dict[str, bool]:
    """Ask the JVM which patterns compile, with as few tiny jobs as possible."""
    todo = [p for p in dict.fromkeys(patterns) if p not in _JAVA_VALID]
    if todo:
        likely = [p for p in todo if _python_guess(p)]
        unlikely = [p for p in todo if p not in likely]
        if likely:
            try:
                spark.range(1).select(*[F.lit("").rlike(p).alias(f"r{i}")
                                        for i, p in enumerate(likely)]).collect()
                _JAVA_VALID.update({p: True for p in likely})
            except Exception:
                unlikely += likely
        for p in unlikely:
            try:
                spark.range(1).select(F.lit("").rlike(p)).collect()
                _JAVA_VALID[p] = True
            except Exception:
                _JAVA_VALID[p] = False
    return {p: _JAVA_VALID[p] for p in patterns}


def load_rules(services: DataFrame) -> ServiceRules:
    """Collect and check the rules of a services table (a small dimension)."""
    rows = (services.where(F.col("service_id").isNotNull() & F.col("prefix").isNotNull())
            .select("service_id", "name", "prefix").collect())
    valid = _java_compiles(services.sparkSession, [r.prefix for r in rows])
    invalid = tuple((r.service_id, r.name, r.prefix) for r in rows if not valid[r.prefix])
    for sid, name, pattern in invalid:
        log.warning("service rule %s (%s) does not compile and never matches: %r", sid, name, pattern)
    positive = tuple(sorted((int(r.service_id), r.prefix) for r in rows
                            if r.service_id > 0 and valid[r.prefix]))
    fallback = next((r.prefix for r in rows if r.service_id == 0 and valid[r.prefix]), None)
    return ServiceRules(positive=positive, fallback=fallback, invalid=invalid)


def invalid_rules(services: DataFrame) -> DataFrame:
    """The rules that do not compile, as a DataFrame for reports."""
    rules = load_rules(services)
    spark = services.sparkSession
    return spark.createDataFrame([(sid, name, p) for sid, name, p in rules.invalid],
                                 "service_id bigint, name string, prefix string")


def as_rules(services_or_rules) -> ServiceRules:
    return services_or_rules if isinstance(services_or_rules, ServiceRules) else load_rules(services_or_rules)


def classify_service(requests: DataFrame, services_or_rules, request_col: str = "request") -> DataFrame:
    """Add ``service_id`` and drop requests that no rule claims."""
    rules = as_rules(services_or_rules)
    return (requests.withColumn("service_id", rules.match(F.col(request_col)))
            .where(F.col("service_id").isNotNull()))
