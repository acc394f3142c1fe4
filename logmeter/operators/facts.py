"""The request fact table, its rejects and per-file bookkeeping.

``accepted_requests`` is the table every rollup and report reads: one row per
accepted log line. Lines that are not accepted go to the rejects table with
the first reason that applies, so that accepted plus rejected lines are
exactly the distinct lines read.

Copies of a line are dropped *after* the row-wise parse and filters: the
dedup shuffle then carries only the rows and columns still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions.fence import fence
from .classify import ServiceRules, as_rules
from ..sources.logs import spread_lines
from .parse import distinct_lines, parse_access_log
from .tokens import resolve_tokens

FACT_COLUMNS = ("file_name", "line_number", "line_checksum", "time_local", "utc_offset",
                "remote_addr", "remote_user", "method", "request", "protocol", "status",
                "body_bytes_sent", "http_referer", "http_user_agent", "service_id", "unit",
                "token_id", "log_date")

MEASURE_COLUMNS = ("file_name", "line_number", "time_local", "remote_addr", "service_id", "unit",
                   "body_bytes_sent", "token_id", "log_date")

REQUEST_COLUMNS = ("time_local", "utc_offset", "remote_addr", "remote_user", "method", "request", "protocol", "status",
                   "body_bytes_sent", "http_referer", "http_user_agent", "service_id", "unit", "token")

LINES_TOGETHER = 1_000_000
PLACE = ("log_date", "file_name", "_block")
LINES_AT_A_PLACE = 250_000


def line_outcomes(log_lines: DataFrame, services_or_rules, strict: bool = False,
                  keep_line: bool = False) -> DataFrame:
    """Every line (copies included) parsed and classified, with ``outcome``:
    'accepted' or the first reject reason of malformed, status, static,
    no_service. ``service_id`` is set for accepted lines only."""
    rules: ServiceRules = as_rules(services_or_rules)
    parsed = parse_access_log(spread_lines(log_lines), strict=strict, keep_line=keep_line)
    service = F.when(F.col("reject_reason").isNull(), rules.match(F.col("request")))
    return fence(parsed.withColumn("service_id", service)
                 .withColumn("outcome", F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                             .when(F.col("service_id").isNull(), "no_service")
                             .otherwise("accepted")))


def classified_requests(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Well-formed, successful, non-static requests with their service, deduplicated."""
    out = line_outcomes(log_lines, services_or_rules).where(F.col("outcome") == "accepted")
    return distinct_lines(out.select("file_name", "line_number", "request", "service_id"))


def accepted_requests(log_lines: DataFrame, services_or_rules, tokens: DataFrame) -> DataFrame:
    """The request fact table: one typed, classified, token-resolved row per accepted line."""
    return facts_from_outcomes(line_outcomes(log_lines, services_or_rules, keep_line=True), tokens)


def _by_date(rows: DataFrame) -> DataFrame:
    """Place rows with a ``log_date`` together by date; adds ``_block``.

    The unit is a date's share of a million lines of one file, so neither a
    busy day nor a long file ends up in one task.
    """
    block = F.floor(F.col("line_number") / LINES_TOGETHER).alias("_block")
    return rows.select("*", block).repartition(*PLACE)


def _distinct_by_date(rows: DataFrame, place=_by_date) -> DataFrame:
    """``distinct_lines`` of rows with a ``log_date``, which afterwards lie together by date.

    One shuffle serves both the dedup and a table partitioned by date. A
    checksum crosses it as 16 bytes, half of its text.
    """
    if "line_checksum" not in rows.columns:
        return distinct_lines(place(rows)).drop("_block")
    short = rows.withColumn("line_checksum", F.unhex("line_checksum"))
    return distinct_lines(place(short)).drop("_block").withColumn("line_checksum", F.lower(F.hex("line_checksum")))


def line_records(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Every line (copies included) with its outcome, date, checksum and what is stored of it:
    the request fields of an accepted line, the text of any other."""
    out = line_outcomes(log_lines, services_or_rules, keep_line=True)
    accepted = F.col("outcome") == "accepted"
    return out.select("file_name", "line_number", lf.line_checksum(F.col("line")).alias("line_checksum"),
                      F.to_date("time_local").alias("log_date"), "outcome", F.when(~accepted, F.col("line")).alias("line"),
                      *[F.when(accepted, F.col(c)).alias(c) for c in REQUEST_COLUMNS])


def distinct_records(records: DataFrame) -> DataFrame:
    """One of ``line_records`` for each line, lying together by date.

    A date has one place for each started quarter million lines, whatever
    files they are from: a table written from them has few files, and a busy
    day is still split over tasks. The dates are counted first, so set the
    records aside beforehand.
    """
    counted = records.groupBy("log_date").agg(F.ceil(F.count(F.lit(1)) / LINES_AT_A_PLACE)).collect()  # one row per date
    places = F.lit(1)
    for date, n in counted:
        if n > 1:
            places = F.when(F.col("log_date").eqNullSafe(F.lit(date)), F.lit(n)).otherwise(places)

    def place(rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("file_name", "line_number"), places).alias("_block")
        return rows.select("*", block).repartition("log_date", "_block")

    return _distinct_by_date(records, place)


def missing_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """``distinct_records`` of the lines that ``stored`` lacks (file_name, line_number, line_checksum, log_date).

    Stored lines are placed next to incoming ones, so that one shuffle serves
    the look-up, the dedup and a table partitioned by date.
    """
    both = _by_date(records.withColumn("_new", F.lit(True)).unionByName(
        stored.withColumn("_new", F.lit(False)), allowMissingColumns=True))
    copies = Window.partitionBy(*PLACE, "line_number", "line_checksum").orderBy("_new")
    first = both.withColumn("_copy", F.row_number().over(copies))  # a stored line comes before its copies
    return first.where("_new AND _copy = 1").select(*records.columns)


def facts_from_records(records: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fact rows of distinct ``line_records``, each where its record lies."""
    return resolve_tokens(records.where(F.col("outcome") == "accepted"), tokens).select(*FACT_COLUMNS)


def rejects_from_records(records: DataFrame) -> DataFrame:
    """Reject rows of distinct ``line_records``, each where its record lies."""
    return records.where(F.col("outcome") != "accepted").select(
        "file_name", "line_number", "line", F.col("outcome").alias("reject_reason"), "log_date")


def facts_from_outcomes(outcomes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fact rows from ``line_outcomes(..., keep_line=True)`` rows, lying together by date."""
    out = outcomes.where(F.col("outcome") == "accepted")
    out = out.withColumns({"line_checksum": lf.line_checksum(F.col("line")), "log_date": F.to_date("time_local")})
    out = _distinct_by_date(out.drop("line", "outcome", "reject_reason"))
    return resolve_tokens(out, tokens).select(*FACT_COLUMNS)


def request_measures(log_lines: DataFrame, services_or_rules, tokens: DataFrame) -> DataFrame:
    """The narrow projection of the fact table that rollups need.

    Only these columns cross the dedup shuffle, not the request, referer or
    agent texts, which can be several kilobytes.
    """
    out = line_outcomes(log_lines, services_or_rules).where(F.col("outcome") == "accepted")
    out = distinct_lines(out.select("file_name", "line_number", "time_local", "remote_addr",
                                    "service_id", "unit", "body_bytes_sent", "token"))
    out = resolve_tokens(out, tokens)
    return out.withColumn("log_date", F.to_date("time_local")).select(*MEASURE_COLUMNS)


def resolved_tokens(log_lines: DataFrame, services_or_rules, tokens: DataFrame) -> DataFrame:
    """Per classified request: its token text and resolved token id."""
    out = line_outcomes(log_lines, services_or_rules).where(F.col("outcome") == "accepted")
    out = distinct_lines(out.select("file_name", "line_number", "time_local", "token"))
    return resolve_tokens(out, tokens).select("file_name", "line_number", "token", "token_id")


def rejected_lines(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Every line not accepted, raw text unchanged, with the first reason that applies."""
    return rejects_from_outcomes(line_outcomes(log_lines, services_or_rules, keep_line=True))


def rejects_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Reject rows from ``line_outcomes(..., keep_line=True)`` rows, lying together by date;
    a malformed line has none."""
    out = outcomes.where(F.col("outcome") != "accepted")
    return _distinct_by_date(out.select("file_name", "line_number", "line", F.col("outcome").alias("reject_reason"),
                                        F.to_date("time_local").alias("log_date")))


def reject_reason_counts(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Lines per file and outcome ('accepted' or a reject reason), zero counts omitted."""
    out = line_outcomes(log_lines, services_or_rules).select("file_name", "line_number", "outcome")
    return (distinct_lines(out).groupBy("file_name", F.col("outcome").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def file_fingerprints(log_lines: DataFrame) -> DataFrame:
    """Per file: distinct lines and checksums of its first and last line.

    The line-number bounds come from a hash aggregation on numbers only;
    the two boundary lines of each file are then picked out where they lie,
    by that per-file table. Only numbers of lines are shuffled.
    """
    bounds = (log_lines.groupBy("file_name")
              .agg(F.count_distinct("line_number").alias("lines"),
                   F.min("line_number").alias("_lo"), F.max("line_number").alias("_hi")))
    sums = log_lines.select("file_name", "line_number", F.unhex(lf.line_checksum(F.col("line"))).alias("_md5"))
    edges = (sums.join(F.broadcast(bounds.select("file_name", "_lo", "_hi")), "file_name")  # one row per file is few
             .where((F.col("line_number") == F.col("_lo")) | (F.col("line_number") == F.col("_hi")))
             .select("file_name", "line_number", "_lo", "_hi", F.lower(F.hex("_md5")).alias("_md5")).distinct())
    sums = (edges.groupBy("file_name")
            .agg(F.max(F.when(F.col("line_number") == F.col("_lo"), F.col("_md5"))).alias("first_line_checksum"),
                 F.max(F.when(F.col("line_number") == F.col("_hi"), F.col("_md5"))).alias("last_read_line_checksum")))
    return bounds.join(sums, "file_name").select("file_name", "lines", "first_line_checksum",
                                                 "last_read_line_checksum")


def fingerprint_lines(log_lines: DataFrame) -> DataFrame:
    """MD5 of every distinct line, and the file's identity: the MD5 of its first line."""
    firsts = file_fingerprints(log_lines).select("file_name", "first_line_checksum")
    lines = distinct_lines(log_lines).select("file_name", "line_number",
                                            lf.line_checksum(F.col("line")).alias("line_checksum"))
    return lines.join(firsts, "file_name")


def file_manifest(log_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per file: lines read, lines accepted, first/last checksums and accepted time range."""
    files = file_fingerprints(log_lines)
    accepted = (facts.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("lines_valid"),
                     F.min("time_local").alias("first_time"),
                     F.max("time_local").alias("last_time")))
    return (files.join(accepted, "file_name", "left")
            .select("file_name", "first_line_checksum", "last_read_line_checksum",
                    F.col("lines").alias("lines_read"),
                    F.coalesce("lines_valid", F.lit(0).cast("bigint")).alias("lines_valid"),
                    "first_time", "last_time"))
