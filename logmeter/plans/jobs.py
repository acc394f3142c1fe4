"""Import jobs: the whole batch import, the daily increment and period refresh.

All jobs read and write a ``Store``. Facts are written first, rollups are
derived from the stored facts (reading only the columns they need), and the
manifest is written last. Jobs that change a filled store note the dates they
touch beforehand, so that the next run finishes what an interrupted one left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions.periods import LEVELS, period_label
from ..operators import facts as FX
from ..operators import files as FL
from ..operators import rollups as R
from ..operators.classify import as_rules
from ..session import set_aside
from ..sources.store import Store


def build_rollups(store: Store, facts: DataFrame, endpoints: DataFrame, levels=LEVELS,
                  replace_periods: bool = False) -> None:
    """Write the address, endpoint and token rollups of ``facts``.

    The hourly base is computed once and set aside for the three rollups; it
    is far smaller than the facts. Read from files and not from a cache, its
    shuffles are shared by all levels of a rollup.
    """
    hourly = set_aside(R.hourly_usage(facts.select(*FX.MEASURE_COLUMNS)))
    store.write_rollup("ip_rollup", R.stored_ip_rollup(hourly, levels), replace_periods, placed=True)
    store.write_rollup("endpoint_rollup", R.stored_endpoint_rollup(hourly, endpoints, levels), replace_periods, placed=True)
    store.write_rollup("token_rollup", R.stored_token_rollup(hourly, levels), replace_periods, placed=True)


def bulk_import(log_lines: DataFrame, services: DataFrame, tokens: DataFrame,
                endpoints: DataFrame, store: Store) -> DataFrame:
    """Import every line: facts, rejects, the three rollups, then the manifest.

    Copies of a line count once. The result depends only on the set of
    distinct lines, so any order or split of the files gives the same
    tables, and a rerun rewrites identical tables. Returns the manifest.
    """
    rules = as_rules(services)
    store.write_facts(FX.accepted_requests(log_lines, rules, tokens), placed=True)
    store.write_rejects(FX.rejected_lines(log_lines, rules), placed=True)
    facts = store.facts()
    build_rollups(store, facts, endpoints)
    store.write_manifest(FX.file_manifest(log_lines, facts))
    return store.manifest()


OWNERS = {"endpoint_rollup": ("endpoint_id", "service_id"), "token_rollup": ("token_id", "service_id"),
          "ip_rollup": ("ip", "service_id", "token_used")}
LABELS = {"day": "%Y-%m-%d", "month": "%Y-%m", "year": "%Y"}


def refresh_days(store: Store, days: Iterable[dt.date], endpoints: DataFrame) -> None:
    """Recompute exactly the periods holding ``days`` in all three rollups.

    Hour and day rows of those days come from the stored facts of those
    days (partition-pruned); month rows are sums of the day rows of the
    touched months and year rows sums of the touched years' month rows.
    Only the partitions of touched periods are rewritten, and those without
    any request are emptied. Each rollup is written once, the address rollup
    last, so its day totals tell whether a date's refresh was finished.
    """
    days = sorted(set(days))
    if not days:
        return
    labels = {level: sorted({d.strftime(text) for d in days}) for level, text in LABELS.items()}
    touched = {("hour", day) for day in labels["day"]} | {(level, p) for level in labels for p in labels[level]}
    facts = store.facts().where(F.col("log_date").isin(days))
    hourly = set_aside(R.hourly_usage(facts.select(*FX.MEASURE_COLUMNS)))
    levels = ("hour", "day")
    fresh = {"endpoint_rollup": R.stored_endpoint_rollup(hourly, endpoints, levels),
             "token_rollup": R.stored_token_rollup(hourly, levels), "ip_rollup": R.stored_ip_rollup(hourly, levels)}
    for name, keys in OWNERS.items():
        rows = set_aside(fresh[name])
        for source, target in (("day", "month"), ("month", "year")):
            others = store.rollup(name, source, labels[target]).where(
                ~period_label(F.col("period_level"), F.col("period_start_date")).isin(labels[source]))
            sums = R.coarsen(rows.unionByName(others), keys, source, target, placed=True).select(*rows.columns)
            rows = rows.unionByName(set_aside(sums))
        label = period_label(F.col("period_level"), F.col("period_start_date"))
        filled = {tuple(r) for r in rows.select("period_level", label).distinct().collect()}
        store.write_rollup(name, rows, replace_periods=True, emptied=touched - filled, placed=True)


def stale_days(store: Store) -> list[dt.date]:
    """Dates on which the stored facts and the day totals of the address rollup differ."""
    facts = store.facts().groupBy("log_date").agg(
        F.count(F.lit(1)).alias("cnt_requests"), F.sum("unit").alias("cnt_units"),
        F.sum("body_bytes_sent").alias("cnt_body_bytes_sent"))
    totals = store.rollup("ip_rollup", "day").where("ip IS NULL AND service_id IS NULL AND token_used").select(
        F.to_date("period_start_date").alias("log_date"), *R.MEASURES)
    both = facts.unionByName(totals).groupBy("log_date", *R.MEASURES).count().where("count <> 2")
    return sorted(r[0] for r in both.select("log_date").distinct().collect())


def _stored_lines(store: Store, dates: Column) -> DataFrame:
    """The lines that facts and rejects hold. A line's date follows from its
    text, so a stored copy lies in the partitions that ``dates`` selects."""
    keys = ["file_name", "line_number", "line_checksum", "log_date"]
    rejects = store.rejects().withColumn("line_checksum", lf.line_checksum(F.col("line")))
    return store.facts().where(dates).select(*keys).unionByName(
        rejects.where(dates | F.col("log_date").isNull()).select(*keys))


def _import_missing(log_lines: DataFrame, services, tokens: DataFrame, endpoints: DataFrame, store: Store,
                    dates: Column | None = None, check_all: bool = False) -> list[dt.date]:
    """Add the lines that the store lacks and bring rollups and manifest in line.

    ``dates`` restricts the import to some values of ``log_date``; malformed
    lines have none and are always taken. New rows are appended, so a stop
    can't lose stored ones, and a line is looked up before it is added, so a
    further run can't double it. Before that, the dates and files at hand
    are noted in the store; the note goes once all tables agree. ``check_all``
    also finds dates and files that fall behind without a note. Returns the
    dates whose rollups were refreshed.
    """
    records = FX.line_records(log_lines, services)
    if dates is not None:
        records = records.where(dates | (F.col("outcome") == "malformed"))
    missing = set_aside(FX.missing_records(records, _stored_lines(store, F.lit(True) if dates is None else dates)))
    accepted_on = F.when(F.col("outcome") == "accepted", F.col("log_date")).alias("log_date")
    store.note_pending(missing.select(accepted_on, "file_name").distinct())
    store.append("facts", FX.facts_from_records(missing, tokens), placed=True)
    store.append("rejects", FX.rejects_from_records(missing), placed=True)
    pending = store.pending().checkpoint(eager=True)
    days = {r[0] for r in pending.select("log_date").distinct().collect()} - {None}
    if check_all:
        days.update(stale_days(store))
    refresh_days(store, days, endpoints)
    files = (log_lines if check_all else pending.where("file_name IS NOT NULL")).select("file_name").distinct()
    fresh = FX.file_manifest(log_lines.join(files, "file_name", "left_semi"), store.facts().join(files, "file_name", "left_semi"))
    kept = store.manifest().join(files, "file_name", "left_anti")
    store.write_manifest(kept.unionByName(fresh).checkpoint(eager=True))
    store.clear_pending()
    return sorted(days)


def import_new_days(log_lines: DataFrame, services: DataFrame, tokens: DataFrame, endpoints: DataFrame, store: Store,
                    today: dt.date, late_days: int | None = None) -> DataFrame:
    """Daily increment: import the complete days before ``today``, refresh the
    touched periods and advance the manifest.

    Lines already stored are skipped, so a rerun changes nothing, a run that
    was interrupted is finished by the next one, and a line that was logged
    late still counts on its own day. With ``late_days``, lines dated more
    than that many days before the high-water mark of the stored rollup are
    left alone; it saves looking them up when ``log_lines`` holds old files.
    Returns the stored address rollup.
    """
    window = F.col("log_date") < F.lit(FL.as_date(today))
    if late_days is not None:
        mark = R.high_water_mark(store.rollup("ip_rollup", "day")).first()["first_day_to_import"]
        unfinished = store.pending().agg(F.min("log_date")).first()[0]
        if mark is not None:
            first = min(FL.as_date(mark) - dt.timedelta(late_days), unfinished or dt.date.max)
            window = window & (F.col("log_date") >= F.lit(first))
    _import_missing(log_lines, as_rules(services), tokens, endpoints, store, window)
    return store.rollup("ip_rollup")


def repair_import(log_lines: DataFrame, services: DataFrame, tokens: DataFrame, endpoints: DataFrame,
                  store: Store) -> DataFrame:
    """Finish an import that stopped anywhere: afterwards all tables equal those of a full import.

    Returns each date that lacked requests or rollup rows, with the requests
    stored before and those added. A further run finds none.
    """
    def requests(alias: str) -> DataFrame:
        return store.facts().groupBy("log_date").agg(F.count(F.lit(1)).alias(alias))

    before = requests("stored_requests").checkpoint(eager=True)
    days = _import_missing(log_lines, as_rules(services), tokens, endpoints, store, check_all=True)
    stored = F.coalesce("stored_requests", F.lit(0)).cast("bigint")
    return requests("now").where(F.col("log_date").isin(days)).join(before, "log_date", "left").select(
        "log_date", stored.alias("stored_requests"), (F.col("now") - stored).alias("added_requests"))


def _replace_lines(store: Store, name: str, rows: DataFrame, dates: Iterable[dt.date | None]) -> None:
    """Rewrite some dates of a line table from rows read from it, which lie together by date as stored."""
    store.replace_dates(name, rows.checkpoint(eager=True), dates, placed=True)


def _on(dates: Iterable[dt.date | None]) -> Column:
    """Whether a row's log_date is one of ``dates``, of which one may be None."""
    known = [d for d in dates if d]
    return F.coalesce(F.col("log_date").isin(known), F.lit(None in dates))


def withdraw_files(files: DataFrame, endpoints: DataFrame, store: Store) -> DataFrame:
    """Take the log files named in ``files`` (``file_name``) out of all stored tables.

    Only dates with lines of these files are rewritten; a period without any
    request left has no row. Returns the requests removed and remaining on
    each date; withdrawing the same files again changes nothing.
    """
    files = files.select("file_name").distinct().withColumn("_gone", F.lit(True)).checkpoint(eager=True)
    gone = F.coalesce("_gone", F.lit(False))  # one row per file is few, and stored rows stay together by date
    marked = {name: rows.join(F.broadcast(files), "file_name", "left").withColumn("_gone", gone)
              for name, rows in (("facts", store.facts()), ("rejects", store.rejects()))}
    report = (marked["facts"].groupBy("log_date")
              .agg(F.count_if("_gone").alias("removed_requests"), F.count_if(~F.col("_gone")).alias("remaining_requests"))
              .where("removed_requests > 0").checkpoint(eager=True))
    store.note_pending(report.select("log_date", F.lit(None).cast("string").alias("file_name")))
    for name, rows in marked.items():
        dates = {r[0] for r in rows.where("_gone").select("log_date").distinct().collect()}
        if dates:
            _replace_lines(store, name, rows.where(_on(dates) & ~F.col("_gone")).drop("_gone"), dates)
    days = {r[0] for r in store.pending().select("log_date").distinct().collect()} - {None}
    refresh_days(store, days, endpoints)
    store.write_manifest(store.manifest().join(files, "file_name", "left_anti").checkpoint(eager=True))
    store.clear_pending()
    return report


def backfill_endpoints(store: Store, new_endpoints: DataFrame) -> DataFrame:
    """Give newly registered endpoints their history from the stored hourly
    address rollup, without recomputing other endpoints.

    The new endpoints' rows (all levels, per service and subtotal) are
    computed from the stored tokenless hour rows of their addresses, then
    merged into the stored endpoint rollup by rewriting only the partitions
    that gain rows. Returns the added rows.
    """
    ip_hours = R.ip_hours_as_hourly(store.rollup("ip_rollup", "hour"))
    added = R.stored_endpoint_rollup(ip_hours, new_endpoints).checkpoint(eager=True)
    label = period_label(F.col("period_level"), F.col("period_start_date"))
    touched = added.select("period_level", label.alias("_part")).distinct()
    stored = store.rollup("endpoint_rollup").withColumn("_part", label)
    kept = (stored.join(F.broadcast(touched), ["period_level", "_part"], "left_semi").drop("_part")
            .join(new_endpoints.select("endpoint_id"), "endpoint_id", "left_anti"))
    store.write_rollup("endpoint_rollup", kept.unionByName(added).checkpoint(eager=True), replace_periods=True)
    return added


def reclassify(log_lines: DataFrame, services: DataFrame, tokens: DataFrame, endpoints: DataFrame,
               store: Store) -> DataFrame:
    """Bring a store in line with corrected service rules, without importing its log again.

    Stored requests are matched anew, and of the rejects those that no rule
    claimed. Log lines are read only for requests that lose their service, as
    rejects keep the raw text. Returns the lines whose service changed;
    a second run finds none and writes nothing.
    """
    rules = as_rules(services)
    keys = ["file_name", "line_number"]
    facts, rejects = store.facts(), store.rejects()
    moved = (facts.withColumn("_new", rules.match(F.col("request")))
             .where(~F.col("service_id").eqNullSafe(F.col("_new"))).checkpoint(eager=True))
    unclaimed = rejects.where(F.col("reject_reason") == "no_service").select(*keys, "line")
    outcomes = FX.line_outcomes(unclaimed, rules, keep_line=True)
    gained = FX.facts_from_outcomes(outcomes, tokens).checkpoint(eager=True)
    old, new = F.col("service_id"), F.col("_new")
    changes = moved.select(*keys, old.alias("old_service_id"), new.alias("new_service_id")).unionByName(
        gained.select(*keys, F.lit(None).cast("bigint").alias("old_service_id"), old.alias("new_service_id")))
    if changes.isEmpty():
        return changes
    lost = moved.where(new.isNull()).select(*keys)
    changed_files = F.broadcast(lost.select("file_name").distinct())
    lost_lines = log_lines.join(changed_files, "file_name", "left_semi").join(lost, keys, "left_semi")
    new_rejects = FX.distinct_lines(lost_lines.select(*keys, "line")).join(
        moved.select(*keys, "log_date"), keys).withColumn("reject_reason", F.lit("no_service"))
    dates = {r[0] for r in moved.select("log_date").union(gained.select("log_date")).distinct().collect()}
    store.note_pending(moved.select("log_date").union(gained.select("log_date")).distinct()
                       .withColumn("file_name", F.lit(None).cast("string")))
    matched = facts.where(_on(dates)).withColumn("service_id", rules.match(F.col("request"))).where("service_id IS NOT NULL")
    corrected = matched.select(*FX.FACT_COLUMNS).unionByName(gained.select(*FX.FACT_COLUMNS).hint("rebalance", "log_date"))
    still = rejects.where(_on(dates)).join(gained.select(*keys), keys, "left_anti")
    new_rejects = still.unionByName(new_rejects.select(*still.columns)).checkpoint(eager=True)
    _replace_lines(store, "facts", corrected, dates)
    store.replace_dates("rejects", new_rejects, dates)
    refresh_days(store, dates, endpoints)
    store.clear_pending()
    return changes
