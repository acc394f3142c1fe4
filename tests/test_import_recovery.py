"""Imports that stop midway, files taken back, and periods that lose all requests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logmeter.plans import jobs
from logmeter.sources.store import Store
from logmeter.sources.tables import Tables

TABLES = ("facts", "rejects", "ip_rollup", "endpoint_rollup", "token_rollup", "manifest", "pending")


class Stopped(Exception):
    pass


def new_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def state(store):
    """All rows of all stored tables, as text."""
    frames = {n: store.rollup(n) if "rollup" in n else getattr(store, n)() for n in TABLES}
    return {n: sorted(str(tuple(r)) for r in df.select(*sorted(df.columns)).collect()) for n, df in frames.items()}


@pytest.fixture(scope="module")
def t(spark, small_dir):
    """A few weeks of log lines, so that a test can import them several times."""
    tables = Tables(spark, small_dir)
    lines = tables.log_lines.where("file_name LIKE '%202402%' OR file_name NOT LIKE '%2%'").distinct().persist()
    return {"log_lines": lines, "services": tables.services, "tokens": tables.tokens, "endpoints": tables.endpoints}


@pytest.fixture(scope="module")
def full(spark, t):
    store = new_store(spark)
    jobs.bulk_import(**t, store=store)
    return state(store)


def test_an_import_that_stops_after_any_write_is_finished_later(spark, t, full, monkeypatch):
    store = new_store(spark)
    jobs.bulk_import(**t | {"log_lines": t["log_lines"].where("line_number % 3 = 0")}, store=store)
    writes = ["note_pending", "append", "append", "write_rollup", "write_rollup", "write_rollup", "write_manifest"]
    part = t["log_lines"].where("line_number % 3 < 2")
    for stop, name in ((0, "note_pending"), (2, "append"), (4, "write_rollup"), (6, "write_manifest")):
        done = []
        for method in set(writes):
            def write(self, *args, _method=method, _real=getattr(Store, method), **kwargs):
                _real(self, *args, **kwargs)
                done.append(_method)
                if len(done) > stop:
                    raise Stopped
            monkeypatch.setattr(Store, method, write)
        with pytest.raises(Stopped):
            jobs.import_new_days(**t | {"log_lines": part}, store=store, today=dt.date(2025, 1, 1))
        monkeypatch.undo()
        assert done[-1] == name and done == writes[:stop + 1]
        if stop == 4:
            part = t["log_lines"]
    jobs.import_new_days(**t, store=store, today=dt.date(2025, 1, 1))
    assert state(store) == full


def test_repair_finds_what_no_note_tells(spark, t, full):
    store = new_store(spark)
    jobs.bulk_import(**t, store=store)
    days = sorted(r[0] for r in store.facts().select("log_date").distinct().collect())
    facts = store.facts().where(~F.col("log_date").isin(days[-3:]) | (F.col("line_number") % 2 == 0)).checkpoint()
    jobs.build_rollups(store, facts.where(F.col("log_date") < F.lit(days[-4])), t["endpoints"])
    store.write_facts(facts)
    store.write_rejects(store.rejects().where("line_number % 5 = 0").checkpoint())
    report = jobs.repair_import(**t, store=store).collect()
    assert state(store) == full
    assert sorted(r.log_date for r in report) == days[-4:]
    assert {r.log_date: r.added_requests for r in report}[days[-4]] == 0 < min(r.stored_requests for r in report)
    assert sum(r.added_requests for r in report) == len(full["facts"]) - facts.count()
    assert jobs.repair_import(**t, store=store).count() == 0


def test_withdrawn_files_leave_nothing_behind(spark, t, full):
    store = new_store(spark)
    jobs.bulk_import(**t, store=store)
    gone = t["log_lines"].where("file_name NOT LIKE '%2%' OR right(file_name, 8) >= '20240215'").select("file_name").distinct()
    report = jobs.withdraw_files(gone, t["endpoints"], store).collect()
    rest = new_store(spark)
    jobs.bulk_import(**t | {"log_lines": t["log_lines"].join(gone, "file_name", "left_anti")}, store=rest)
    assert state(store) == state(rest)
    assert sum(r.removed_requests for r in report) == len(full["facts"]) - store.facts().count() > 0
    left = dict(store.facts().groupBy("log_date").count().collect())
    assert all(r.remaining_requests == left.get(r.log_date, 0) for r in report) and any(r.log_date not in left for r in report)
    assert jobs.withdraw_files(gone, t["endpoints"], store).count() == 0 and state(store) == state(rest)
