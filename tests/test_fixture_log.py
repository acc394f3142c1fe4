"""The hand-written fixture log: every line's outcome and the documented totals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmeter.operators import dimensions as D
from logmeter.operators import facts as FX
from logmeter.operators import reports as RP
from logmeter.operators import rollups as R

from .fixture_log import frames

D_ = dt.datetime


@pytest.fixture(scope="module")
def fx(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def facts(fx):
    log, services, tokens, _, _ = fx
    return {r.line_number: r for r in FX.accepted_requests(log, services, tokens).collect()}


def test_line_outcomes(fx, facts):
    log, services, _, _, _ = fx
    want = {1: (1, 10, 100, None), 2: (1, 20, 200, 1), 3: (5, 30, 300, 2), 4: (6, 0, 0, None),
            5: (3, 5, 50, None), 6: (0, 6, 60, None), 8: (0, 0, 70, None), 11: (1, 8, 80, None),
            12: (1, 9, 90, None), 13: (1, 0, 40, None), 14: (1, 3, 30, None)}
    got = {n: (r.service_id, r.unit, r.body_bytes_sent, r.token_id) for n, r in facts.items()}
    assert got == want
    rejects = {r.line_number: r.reject_reason for r in FX.rejected_lines(log, services).collect()}
    assert rejects == {7: "static", 9: "status", 10: "no_service", 15: "malformed"}
    assert facts[3].time_local == D_(2024, 2, 1, 0, 0, 0) and facts[3].utc_offset == "+0100"


def test_strict_rejects_ipv6_and_missing_billing(fx):
    log, services, tokens, _, _ = fx
    strict = {r.line_number: r.reject_reason
              for r in FX.line_outcomes(log, services, strict=True).select("line_number", "reject_reason").collect()}
    assert strict[13] == "malformed" and strict[14] == "malformed" and strict[1] is None


def test_manifest_counts(fx, facts):
    log, services, tokens, _, _ = fx
    m = FX.file_manifest(log, FX.request_measures(log, services, tokens)).first()
    assert (m.lines_read, m.lines_valid) == (15, 11)


def _ip(fx):
    log, services, tokens, _, _ = fx
    return R.ip_rollup(FX.request_measures(log, services, tokens))


def test_ip_rollup_row_counts_and_totals(fx):
    rows = _ip(fx).collect()
    counts = {}
    for r in rows:
        counts[r.period_level] = counts.get(r.period_level, 0) + 1
    assert counts == {"hour": 62, "day": 50, "month": 42, "year": 34}
    total = {(r.period_start_date, r.token_used): (r.cnt_requests, r.cnt_units, r.cnt_body_bytes_sent)
             for r in rows if r.period_level == "month" and r.ip is None and r.service_id is None}
    assert total[(D_(2024, 1, 1), True)] == (2, 30, 300)
    assert total[(D_(2024, 1, 1), False)] == (1, 10, 100)
    assert total[(D_(2024, 2, 1), True)] == (9, 61, 720)
    assert total[(D_(2024, 2, 1), False)] == (8, 31, 420)


def test_token_and_endpoint_rollups(fx):
    log, services, tokens, endpoints, _ = fx
    hourly = R.hourly_usage(FX.request_measures(log, services, tokens))
    tok = {r.token_id: (r.cnt_requests, r.cnt_units, r.cnt_body_bytes_sent)
           for r in R.token_rollup(hourly).collect() if r.period_level == "year" and r.service_id is None}
    assert tok == {1: (1, 20, 200), 2: (1, 30, 300)}
    ep = {r.endpoint_id: (r.cnt_requests, r.cnt_units, r.cnt_body_bytes_sent)
          for r in R.endpoint_rollup(hourly, endpoints).collect()
          if r.period_level == "year" and r.service_id is None}
    assert ep == {1: (3, 23, 230), 2: (1, 9, 90), 3: (2, 13, 130)}


def test_february_timeline_with_tokens(fx):
    rows = RP.usage_timeline(_ip(fx), "2024-02", tokens_incl=True).orderBy("interval").collect()
    assert len(rows) == 29
    by_day = {r.interval.day: (r.requests, r.units, r.body_bytes_sent) for r in rows}
    assert by_day[1] == (6, 49, 560) and by_day[3] == (3, 12, 160)
    assert all(v == (0, 0, 0) for d, v in by_day.items() if d not in (1, 3))


def test_daily_unique_clients(fx):
    log, services, tokens, _, _ = fx
    rows = RP.daily_unique_clients(FX.request_measures(log, services, tokens), services,
                                   "2024-02-01", "2024-02-29").collect()
    cell = {(r.day.day, r.service_id): (r["uniq"], r["count"]) for r in rows}
    assert len(rows) == 29 * 7
    assert cell[(1, 0)] == (1, 2) and cell[(3, 1)] == (3, 3) and cell[(5, 1)] == (0, 0)


def test_heavy_ip_pivot_qualifies_through_last_bucket(fx):
    out = RP.heavy_ips_pivot(_ip(fx), "2024-01-01", "2024-03-01", "units", "month", 10).collect()
    assert [(r.ip, r["2024-01"], r["2024-02"], r["sum"]) for r in out] == [("192.0.2.1", 10, 13, 23)]


def test_price_conflicts(fx):
    pricing = fx[4]
    assert [(r.pricing_id_a, r.pricing_id_b) for r in D.price_conflicts(pricing).collect()] == [(2, 4)]


def test_price_checks(spark, fx):
    _, services, _, _, pricing = fx
    users = spark.createDataFrame([(1, "a@example.org", "Ann", "Lee")], "user_id bigint, email string, first_name string, last_name string")
    empty = spark.createDataFrame([], "user_log_id bigint, user_id bigint, action string, create_time timestamp_ntz")
    endpoints = fx[3]
    tokens = fx[2]
    users_full = users.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                     [("organization", "string"), ("note", "string")]])
    bad = {(r.table_name, r.rule, r.row_id) for r in
           D.constraint_violations(users_full, endpoints, tokens, services, pricing, empty).collect()}
    assert ("pricing", "valid_interval", "5") in bad and ("pricing", "positive_unit", "5") in bad
    assert ("endpoints", "foreign_key", "3") in bad and ("tokens", "foreign_key", "2") in bad


@pytest.mark.parametrize("period,path,count", [("2024", ["2024"], 12), ("2024-02", ["2024", "02"], 29),
                                               ("2024-02-01", ["2024", "02", "01"], 24)])
def test_timeline_documents_nest_as_deep_as_the_period(fx, period, path, count):
    import json
    series = RP.usage_timeline(_ip(fx), period, tokens_incl=True).withColumn("scope", F.lit("all"))
    doc = json.loads(RP.timeline_documents(series, "scope", period).first().doc)
    node = doc["requests"]
    for part in path:
        node = node[part]
    total = node["total"]
    assert len(total) == count and [e["interval"] for e in total] == sorted(e["interval"] for e in total)
    assert sum(e["cnt"] for e in total) == {"2024": 11, "2024-02": 9, "2024-02-01": 6}[period]
