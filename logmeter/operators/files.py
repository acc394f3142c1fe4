"""Import bookkeeping: which files and lines are new, and what a run would overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import check_level, ntz_literal, period_end, period_start
from .facts import file_fingerprints
from .parse import distinct_lines, parse_access_log
from .ranking import positions

LINE_KEY = ["file_name", "line_number"]


def dated_lines(log_lines: DataFrame) -> DataFrame:
    """Distinct well-formed lines with their wall-clock time and log date."""
    parsed = parse_access_log(log_lines, keep_line=True).where(F.col("reject_reason").isNull()
                                                               | (F.col("reject_reason") != "malformed"))
    return distinct_lines(parsed.select("file_name", "line_number", "line", "time_local",
                                        F.to_date("time_local").alias("log_date")))


def select_new_complete_days(log_lines: DataFrame, mark, today) -> DataFrame:
    """Lines dated on or after ``mark`` and before ``today``, whatever their status.

    A NULL ``mark`` means nothing is stored yet: every day before ``today``.
    Malformed lines have no date and are never selected.
    """
    out = dated_lines(log_lines)
    date = F.col("log_date")
    cond = date < F.lit(as_date(today))
    if mark is not None:
        cond = cond & (date >= F.lit(as_date(mark)))
    return out.where(cond).select("file_name", "line_number", "log_date")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    return value


def skip_stored_lines(incoming: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Incoming accepted rows whose (file, line, checksum) is not stored yet, each once.

    The log date is part of the key: a line's date follows from its text, so
    the anti join can prune the stored facts to the incoming dates.
    """
    keys = ["file_name", "line_number", "line_checksum", "log_date"]
    stored = stored_facts.select(*keys)
    return distinct_lines(incoming.join(stored, keys, "left_anti"))


def log_file_order(log_lines: DataFrame, mark) -> DataFrame:
    """Files ordered by the time of their lowest-numbered well-formed line."""
    firsts = (dated_lines(log_lines).groupBy("file_name")
              .agg(F.min_by("time_local", "line_number").alias("first_time")))
    ranked = positions(firsts, ["first_time", "file_name"])
    return ranked.select("file_name", "first_time", "position",
                         (F.col("first_time") < ntz_literal(mark)).alias("before_mark"))


def files_on_hand(log_lines: DataFrame) -> DataFrame:
    return file_fingerprints(log_lines).select("file_name", "lines", "first_line_checksum")


def import_status_report(log_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare files on hand with the manifest: new, partial, complete, reused or gone."""
    hand = files_on_hand(log_lines).withColumn("_hand", F.lit(True))
    m = manifest.select("file_name", F.col("first_line_checksum").alias("_m_first"),
                        "lines_read", "tail", F.lit(True).alias("_known"))
    j = hand.join(m, "file_name", "full")
    read = F.coalesce(F.col("lines_read"), F.lit(0))
    status = (F.when(F.col("_hand").isNull(), "gone")
              .when(F.col("_known").isNull(), "new")
              .when(F.col("_m_first").isNull() | (F.col("_m_first") != F.col("first_line_checksum")), "reused")
              .when(read < F.col("lines"), "partial")
              .otherwise("complete"))
    pending = (F.when(F.col("status") == "partial", F.col("lines") - read)
               .when(F.col("status").isin("new", "reused"), F.col("lines"))
               .otherwise(F.lit(0)))
    return (j.withColumn("status", status)
            .select("file_name", "status", "lines", "lines_read",
                    pending.cast("bigint").alias("pending"), "tail"))


def new_log_files(log_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files whose (name, first-line checksum) pair is not in the manifest."""
    hand = files_on_hand(log_lines)
    known = manifest.select("file_name", "first_line_checksum").where(F.col("first_line_checksum").isNotNull())
    fresh = hand.join(known, ["file_name", "first_line_checksum"], "left_anti")
    names = manifest.select("file_name").distinct().withColumn("_named", F.lit(True))
    return (fresh.join(names, "file_name", "left")
            .select("file_name", "first_line_checksum",
                    F.coalesce(F.col("_named"), F.lit(False)).alias("reused"), "lines"))


def unread_lines(log_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines after the manifest's ``lines_read`` of known files, and all lines of
    unknown or reused files (a file is known by name and first-line checksum)."""
    hand = files_on_hand(log_lines).select("file_name", "first_line_checksum")
    known = manifest.select("file_name", "first_line_checksum",
                            F.coalesce("lines_read", F.lit(0)).alias("_read"))
    offsets = hand.join(known, ["file_name", "first_line_checksum"], "left").select(
        "file_name", F.coalesce("_read", F.lit(0)).alias("_read"))
    return (log_lines.join(offsets, "file_name")
            .where(F.col("line_number") > F.col("_read")).drop("_read"))


def advance_manifest(manifest: DataFrame, log_lines: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Manifest after reading every line on hand: lines_read, checksums and
    counts of accepted lines move forward for the files read."""
    files = file_fingerprints(log_lines)
    accepted = (new_facts.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("_valid"), F.min("time_local").alias("_t0"),
                     F.max("time_local").alias("_t1")))
    same = manifest.select("file_name", F.col("first_line_checksum").alias("_m_first"),
                           F.col("lines_valid").alias("_m_valid"), F.col("first_time").alias("_m_t0"),
                           F.col("last_time").alias("_m_t1"))
    j = files.join(accepted, "file_name", "left").join(same, "file_name", "left")
    keep_old = F.col("_m_first").isNotNull() & (F.col("_m_first") == F.col("first_line_checksum"))
    fresh = j.select(
        "file_name", "first_line_checksum", "last_read_line_checksum",
        F.col("lines").alias("lines_read"),
        (F.when(keep_old, F.coalesce("_m_valid", F.lit(0))).otherwise(F.lit(0))
         + F.coalesce("_valid", F.lit(0))).cast("bigint").alias("lines_valid"),
        F.when(keep_old, F.least("_m_t0", "_t0")).otherwise(F.col("_t0")).alias("first_time"),
        F.when(keep_old, F.greatest("_m_t1", "_t1")).otherwise(F.col("_t1")).alias("last_time"))
    untouched = manifest.join(files.select("file_name"), "file_name", "left_anti")
    return untouched.select(*fresh.columns).unionByName(fresh)


def import_overlap_report(facts: DataFrame, stored_rollup: DataFrame,
                          levels=("hour", "day", "month")) -> DataFrame:
    """Per file and level, stored rollup rows whose period holds the file's
    first-hour start (lower bound) or last-hour end (upper bound).

    The bounds are truncated to each level, which turns the containment test
    into an equi join on the period start.
    """
    bounds = (facts.groupBy("file_name")
              .agg(F.min("time_local").alias("_t0"), F.max("time_local").alias("_t1"))
              .select("file_name", period_start(F.col("_t0"), "hour").alias("lower_bound"),
                      period_end(period_start(F.col("_t1"), "hour"), "hour").alias("upper_bound")))
    counts = (stored_rollup.groupBy("period_level", "period_start_date")
              .agg(F.count(F.lit(1)).alias("_rows")))
    out = None
    for level in levels:
        check_level(level)
        lvl = counts.where(F.col("period_level") == level)
        b = bounds.select("file_name", "lower_bound", "upper_bound", F.lit(level).alias("level"),
                          period_start(F.col("lower_bound"), level).alias("_lo"),
                          # The upper bound is an exclusive end: the period holding the
                          # instant just before it is the one that ends at or after it.
                          period_start(F.col("upper_bound") - F.expr("INTERVAL 1 MICROSECOND"), level).alias("_hi"))
        lo = lvl.select(F.col("period_start_date").alias("_lo"), F.col("_rows").alias("rows_at_lower"))
        hi = lvl.select(F.col("period_start_date").alias("_hi"), F.col("_rows").alias("rows_at_upper"))
        part = (b.join(lo, "_lo", "left").join(hi, "_hi", "left")
                .select("file_name", "level", "lower_bound", "upper_bound",
                        F.coalesce("rows_at_lower", F.lit(0)).cast("bigint").alias("rows_at_lower"),
                        F.coalesce("rows_at_upper", F.lit(0)).cast("bigint").alias("rows_at_upper")))
        out = part if out is None else out.unionByName(part)
    return out


def split_logs_by_day(log_lines: DataFrame) -> DataFrame:
    """Well-formed lines by their own log date, text unchanged (wrapper included)."""
    return dated_lines(log_lines).select("log_date", "file_name", "line_number", "line")
