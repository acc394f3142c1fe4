"""Parsing raw access-log lines into typed requests.

A log line may arrive more than once (a re-delivered copy has the same file,
line number and text); every function that reports per line counts a
(file_name, line_number) pair once. The same text on two line numbers is two
requests and stays two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions.fence import fence

REJECT_REASONS = ("malformed", "status", "static", "no_service")


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_number).

    Rows with the same file and line number are copies, identical in every
    column, and every other column here is derived from the line itself; so
    a distinct over all columns keeps exactly one row per key. It runs as a
    hash aggregation, where dropping duplicate keys would sort every row
    (``first`` over text columns has no hash-based form).
    """
    return log_lines.distinct()


def unwrap_repeated(log_lines: DataFrame) -> DataFrame:
    """Strip syslog's 'message repeated N times: [ X]' wrapper, one row per line.

    The inner request is one request: ``repeat_count`` is kept as information
    and never multiplies any count.
    """
    line = F.col("line")
    return distinct_lines(log_lines).select(
        "file_name", "line_number",
        lf.unwrapped(line).alias("line"),
        line.rlike(lf.REPEATED_WRAPPER).alias("was_wrapped"),
        lf.repeat_count(line).alias("repeat_count"))


def _split_fields(log_lines: DataFrame, keep: list[str]) -> DataFrame:
    """Unwrap, match once and split into fields; adds ``_f``, ``_time`` and ``_matched``."""
    text = F.col("_text")
    step = log_lines.select("file_name", "line_number", *keep,
                            lf.unwrapped(F.col("line")).alias("_text"))
    step = step.select("file_name", "line_number", *keep,
                       text.rlike(lf.ACCESS_LINE).alias("_matched"),
                       F.when(text.rlike(lf.ACCESS_LINE), lf.access_fields(text)).alias("_f"))
    return fence(step.withColumn("_time", lf.wall_clock_time(F.col("_f"))))


def parse_access_log(log_lines: DataFrame, strict: bool = False, keep_line: bool = False) -> DataFrame:
    """Parse every line (copies included) into request fields and a reject reason.

    Lenient by default. ``strict`` adds the bulk importer's tests: an IPv4
    address, a '+' offset and at least one billing field; a line failing
    them is 'malformed' as well. A malformed line has NULL in every parsed
    field. Otherwise the reason is 'status' for a non-2xx status, 'static'
    for a static asset, else NULL. Deduplicate downstream, after filtering,
    so that the shuffle carries as few bytes as possible.
    """
    keep = ["line"] if keep_line else []
    f = F.col("_f")
    step = _split_fields(log_lines, keep)
    well_formed = F.col("_matched") & F.col("_time").isNotNull()
    if strict:
        well_formed = (well_formed
                       & lf.field(f, 1).rlike(lf.IPV4_TEXT)
                       & lf.field(f, 9).startswith("+")
                       & lf.has_billing(lf.field(f, 17)))
    step = step.select("file_name", "line_number", *keep, "_time",
                       F.when(well_formed, f).alias("_f"))
    ok = f.isNotNull()

    def when_ok(value: Column) -> Column:
        return F.when(ok, value)

    status = lf.field(f, 13).try_cast("int")
    request = lf.field(f, 11)
    rest = lf.field(f, 17)
    return fence(step.select(
        "file_name", "line_number", *keep,
        lf.field(f, 1).alias("remote_addr"),
        lf.dash_null(lf.field(f, 2)).alias("remote_user"),
        when_ok(F.col("_time")).alias("time_local"),
        lf.field(f, 9).alias("utc_offset"),
        lf.field(f, 10).alias("method"),
        request.alias("request"),
        lf.field(f, 12).alias("protocol"),
        status.alias("status"),
        when_ok(F.coalesce(lf.field(f, 14).try_cast("bigint"), F.lit(0).cast("bigint"))).alias("body_bytes_sent"),
        lf.dash_null(lf.field(f, 15)).alias("http_referer"),
        lf.dash_null(lf.field(f, 16)).alias("http_user_agent"),
        when_ok(lf.billed_units(rest)).alias("unit"),
        when_ok(lf.billed_token(rest)).alias("token"),
        F.when(~ok, "malformed")
         .when(~status.between(200, 299), "status")
         .when(request.rlike(lf.STATIC_ASSET), "static")
         .alias("reject_reason")))


def parse_log_lines(log_lines: DataFrame, strict: bool = False) -> DataFrame:
    """One parsed row per distinct (file_name, line_number)."""
    return distinct_lines(parse_access_log(log_lines, strict=strict))


def extract_billing(log_lines: DataFrame) -> DataFrame:
    """Billed units, token and a has-billing flag for every well-formed line."""
    step = _split_fields(log_lines, [])
    step = step.where(F.col("_matched") & F.col("_time").isNotNull())
    rest = lf.field(F.col("_f"), 17)
    return distinct_lines(step.select(
        "file_name", "line_number",
        lf.billed_units(rest).alias("unit"),
        lf.billed_token(rest).alias("token"),
        lf.has_billing(rest).alias("has_billing")))
