"""The Spark jobs against the plain-Python model on whole small tables.

Covers the regular small table and the odd copy (NULLs, repeated rows,
repeated keys). Every row and every column is compared.
"""

import pytest

from logmeter.operators import facts as FX
from logmeter.operators import parse as P
from logmeter.operators import rollups as R
from logmeter.sources.tables import Tables

from . import model

MEASURES = ("cnt_requests", "cnt_units", "cnt_body_bytes_sent")


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    return Tables(spark, small_dir if request.param == "small" else odd_dir)


@pytest.fixture(scope="module")
def inputs(tables):
    lines = [(r.file_name, r.line_number, r.line) for r in tables.log_lines.collect()]
    services = [(r.service_id, r.prefix) for r in tables.services.collect() if r.prefix is not None]
    tokens = [r.asDict() for r in tables.tokens.collect()]
    endpoints = [r.asDict() for r in tables.endpoints.collect()]
    return lines, services, tokens, endpoints


@pytest.fixture(scope="module")
def expected_facts(inputs):
    lines, services, tokens, _ = inputs
    return model.accepted(lines, services, tokens)


def test_parse_matches_model(tables, inputs):
    lines = {(f, n): t for f, n, t in inputs[0]}
    got = {(r.file_name, r.line_number): r.asDict() for r in P.parse_log_lines(tables.log_lines).collect()}
    assert set(got) == set(lines)
    for key, text in lines.items():
        want = model.parse(text)
        row = got[key]
        assert row["reject_reason"] == want["reject_reason"], (key, text)
        if want["reject_reason"] == "malformed":
            assert row["remote_addr"] is None and row["time_local"] is None and row["unit"] is None
            continue
        for col in ("remote_addr", "remote_user", "time_local", "utc_offset", "method", "request",
                    "protocol", "status", "body_bytes_sent", "http_referer", "http_user_agent",
                    "unit", "token"):
            assert row[col] == want[col], (key, col, text)


def test_strict_parse_matches_model(tables, inputs):
    got = {(r.file_name, r.line_number): r for r in P.parse_log_lines(tables.log_lines, strict=True).collect()}
    for f, n, text in inputs[0]:
        want = model.parse(text, strict=True)
        assert got[(f, n)].reject_reason == want["reject_reason"], text


def test_accepted_requests_match_model(tables, expected_facts):
    got = {(r.file_name, r.line_number): r.asDict()
           for r in FX.accepted_requests(tables.log_lines, tables.services, tables.tokens).collect()}
    assert set(got) == set(expected_facts)
    for key, want in expected_facts.items():
        row = got[key]
        for col in ("service_id", "token_id", "unit", "body_bytes_sent", "time_local", "remote_addr",
                    "line_checksum", "request"):
            assert row[col] == want[col], (key, col)
        assert row["log_date"] == want["time_local"].date()


def test_rejects_complete_the_lines(tables, inputs, expected_facts):
    rejects = FX.rejected_lines(tables.log_lines, tables.services).collect()
    keys = {(r.file_name, r.line_number) for r in rejects}
    assert len(keys) == len(rejects)
    assert keys.isdisjoint(expected_facts)
    assert keys | set(expected_facts) == {(f, n) for f, n, _ in inputs[0]}


def _as_dict(rows, keys):
    return {tuple(r[k] for k in keys): tuple(r[m] for m in MEASURES) for r in rows}


def test_ip_rollup_matches_model(tables, expected_facts):
    measures = FX.request_measures(tables.log_lines, tables.services, tables.tokens)
    got = _as_dict(R.ip_rollup(measures).collect(), R.IP_KEYS)
    assert got == model.ip_rollup(expected_facts)


def test_endpoint_and_token_rollups_match_model(tables, inputs, expected_facts):
    hourly = R.hourly_usage(FX.request_measures(tables.log_lines, tables.services, tables.tokens))
    got = _as_dict(R.endpoint_rollup(hourly, tables.endpoints).collect(), R.ENDPOINT_KEYS)
    assert got == model.endpoint_rollup(expected_facts, inputs[3])
    got = _as_dict(R.token_rollup(hourly).collect(), R.TOKEN_KEYS)
    assert got == model.token_rollup(expected_facts)


def test_period_ends_follow_levels(tables):
    rows = R.ip_rollup(FX.request_measures(tables.log_lines, tables.services, tables.tokens)).collect()
    for r in rows:
        s, e = r.period_start_date, r.period_end_date
        if r.period_level == "hour":
            assert (e - s).total_seconds() == 3600
        elif r.period_level == "day":
            assert (e - s).days == 1
        elif r.period_level == "month":
            assert e.day == 1 and s.day == 1 and (e.month - s.month) % 12 == 1
        else:
            assert e.year == s.year + 1 and e.month == 1 and e.day == 1
