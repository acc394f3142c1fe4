"""Laws of the import jobs on the small tables: reruns, increments, refresh, merge."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logmeter.functions.periods import ntz_literal
from logmeter.operators import facts as FX
from logmeter.operators import rollups as R
from logmeter.operators.classify import load_rules
from logmeter.plans import jobs
from logmeter.sources.store import Store
from logmeter.sources.tables import Tables

MEASURES = list(R.MEASURES)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is not None, v) for v in r))


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def rules(t):
    return load_rules(t.services)


@pytest.fixture(scope="module")
def full(t, rules):
    measures = FX.request_measures(t.log_lines, rules, t.tokens)
    hourly = R.hourly_usage(measures)
    return {"ip_rollup": rows(R.ip_rollup_from_hourly(hourly), R.IP_COLUMNS),
            "endpoint_rollup": rows(R.endpoint_rollup(hourly, t.endpoints), R.ENDPOINT_COLUMNS),
            "token_rollup": rows(R.token_rollup(hourly), R.TOKEN_COLUMNS)}


def new_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_bulk_import_is_complete_and_rerun_changes_nothing(spark, t, rules, full):
    store = new_store(spark)
    first = rows(jobs.bulk_import(t.log_lines, rules, t.tokens, t.endpoints, store), ["file_name", "lines_read", "lines_valid"])
    snapshot = {n: rows(store.rollup(n), cols) for n, cols in
                [("ip_rollup", R.IP_COLUMNS), ("endpoint_rollup", R.ENDPOINT_COLUMNS), ("token_rollup", R.TOKEN_COLUMNS)]}
    assert snapshot == full
    facts = store.facts().count()
    again = rows(jobs.bulk_import(t.log_lines, rules, t.tokens, t.endpoints, store), ["file_name", "lines_read", "lines_valid"])
    assert again == first
    assert store.facts().count() == facts
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == full["ip_rollup"]
    assert sum(r[2] for r in first) == facts
    assert facts + store.rejects().count() == t.log_lines.dropDuplicates(["file_name", "line_number"]).count()


def test_import_in_parts_equals_whole(spark, t, rules, full):
    files = sorted(r[0] for r in t.log_lines.select("file_name").distinct().collect())
    half = files[: len(files) // 2]
    store = new_store(spark)
    part1 = t.log_lines.where(F.col("file_name").isin(half))
    part2 = t.log_lines.where(~F.col("file_name").isin(half))
    jobs.bulk_import(part2.unionByName(part1), rules, t.tokens, t.endpoints, store)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == full["ip_rollup"]


def test_daily_increment_equals_full_recompute(spark, t, rules):
    cut, today = dt.date(2024, 3, 20), dt.date(2024, 3, 23)
    store = new_store(spark)
    facts = FX.accepted_requests(t.log_lines, rules, t.tokens)
    store.write_facts(facts.where(F.col("log_date") < F.lit(cut)))
    jobs.build_rollups(store, store.facts(), t.endpoints)
    store.write_manifest(FX.file_manifest(t.log_lines, store.facts()))
    jobs.import_new_days(t.log_lines, rules, t.tokens, t.endpoints, store, today)
    upto = FX.request_measures(t.log_lines, rules, t.tokens).where(F.col("log_date") < F.lit(today))
    hourly = R.hourly_usage(upto)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == rows(R.ip_rollup_from_hourly(hourly), R.IP_COLUMNS)
    assert rows(store.rollup("endpoint_rollup"), R.ENDPOINT_COLUMNS) == rows(R.endpoint_rollup(hourly, t.endpoints), R.ENDPOINT_COLUMNS)
    assert rows(store.rollup("token_rollup"), R.TOKEN_COLUMNS) == rows(R.token_rollup(hourly), R.TOKEN_COLUMNS)
    before = rows(store.rollup("ip_rollup"), R.IP_COLUMNS)
    jobs.import_new_days(t.log_lines, rules, t.tokens, t.endpoints, store, today)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == before


def test_refresh_touched_days_equals_full(spark, t, rules, full):
    cut = dt.date(2024, 2, 10)
    store = new_store(spark)
    store.write_facts(FX.accepted_requests(t.log_lines, rules, t.tokens))
    jobs.build_rollups(store, store.facts().where(F.col("log_date") < F.lit(cut)), t.endpoints)
    untouched = rows(store.rollup("ip_rollup").where(F.col("period_start_date") < ntz_literal(dt.datetime(2024, 1, 1))), R.IP_COLUMNS)
    days = sorted(r[0] for r in store.facts().where(F.col("log_date") >= F.lit(cut)).select("log_date").distinct().collect())
    jobs.refresh_days(store, days, t.endpoints)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == full["ip_rollup"]
    assert rows(store.rollup("endpoint_rollup"), R.ENDPOINT_COLUMNS) == full["endpoint_rollup"]
    assert rows(store.rollup("token_rollup"), R.TOKEN_COLUMNS) == full["token_rollup"]
    assert rows(store.rollup("ip_rollup").where(F.col("period_start_date") < ntz_literal(dt.datetime(2024, 1, 1))), R.IP_COLUMNS) == untouched


@pytest.mark.parametrize("split", [dt.datetime(2023, 12, 20), dt.datetime(2024, 2, 15, 13), dt.datetime(2024, 4, 1)])
def test_merge_of_any_split_equals_whole(t, rules, full, split):
    m = FX.request_measures(t.log_lines, rules, t.tokens)
    before = F.col("time_local") < ntz_literal(split)
    merged = R.merge_rollup(R.ip_rollup(m.where(before)), R.ip_rollup(m.where(~before)))
    assert rows(merged, R.IP_COLUMNS) == full["ip_rollup"]


def test_backfill_equals_full_recompute(spark, t, full):
    store = new_store(spark)
    measures = FX.request_measures(t.log_lines, t.services, t.tokens)
    store.write_rollup("ip_rollup", R.ip_rollup(measures))
    new = F.col("endpoint_id") % 3 == 0
    ip_hours = R.ip_hours_as_hourly(store.rollup("ip_rollup", "hour"))
    store.write_rollup("endpoint_rollup", R.endpoint_rollup(ip_hours, t.endpoints.where(~new)))
    kept = rows(store.rollup("endpoint_rollup"), R.ENDPOINT_COLUMNS)
    added = rows(jobs.backfill_endpoints(store, t.endpoints.where(new)), R.ENDPOINT_COLUMNS)
    assert sorted(kept + added, key=lambda r: tuple((v is not None, v) for v in r)) == full["endpoint_rollup"]
    assert rows(store.rollup("endpoint_rollup"), R.ENDPOINT_COLUMNS) == full["endpoint_rollup"]


def test_prune_keeps_subtotals(t, rules):
    rollup = R.ip_rollup(FX.request_measures(t.log_lines, rules, t.tokens))
    removed = t.services.where(F.col("service_id") == 1).select("service_id")
    pruned = R.prune_orphans(rollup, removed)
    assert pruned.where(F.col("service_id") == 1).count() == 0
    assert rows(pruned.where(F.col("service_id").isNull()), R.IP_COLUMNS) == \
        rows(rollup.where(F.col("service_id").isNull()), R.IP_COLUMNS)
