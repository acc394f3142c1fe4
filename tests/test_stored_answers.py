"""Answers from stored rollups and sketches, and rule audits, against plain Python over single requests."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from logmeter.functions.periods import fewest_periods
from logmeter.operators import clients as CL
from logmeter.operators import facts as FX
from logmeter.operators.audit import preview_rules
from logmeter.operators.classify import load_rules
from logmeter.operators.rule_index import first_match, required_literal
from logmeter.plans import queries as q
from logmeter.sources.tables import Tables

STATIC = ("gif", "jpg", "jpeg", "tiff", "png", "js", "css", "eot", "ico", "svg")


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def rules(t):
    return load_rules(t.services)


@pytest.fixture(scope="module")
def facts(t, rules):
    return FX.request_measures(t.log_lines, rules, t.tokens).collect()


def served_by(rules, request, above=0):
    """Ids of all rules that match; the first is the one that wins."""
    found = [sid for sid, pattern in rules.positive if sid > above and re.search(pattern, request)]
    return found or ([0] if not above and rules.fallback and re.search(rules.fallback, request) else [])


def test_fewest_periods_make_up_the_range():
    found = fewest_periods(dt.datetime(2022, 12, 30, 22), dt.datetime(2024, 3, 2, 3))
    assert {level: len(starts) for level, starts in found.items()} == {"hour": 2 + 3, "day": 1 + 1, "month": 2, "year": 1}
    assert not any(fewest_periods(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)).values())
    with pytest.raises(ValueError):
        fewest_periods(dt.datetime(2024, 1, 1, 0, 30), dt.datetime(2024, 1, 2))


def test_usage_between_any_hours(spark, small_dir, facts):
    start, end = dt.datetime(2023, 12, 30, 7), dt.datetime(2024, 3, 3, 18)
    usage = defaultdict(lambda: [0, 0, 0])
    for r in facts:
        if start <= r.time_local < end:
            usage[r.remote_addr] = [a + b for a, b in zip(usage[r.remote_addr], (1, r.unit, r.body_bytes_sent))]
    assert {r[0]: [*r][1:] for r in q.client_usage_between(spark, small_dir, start, end).collect()} == usage


def test_billing_periods(spark, small_dir, t, facts):
    hour, period = dt.timedelta(hours=1), dt.timedelta(days=30)
    expected = defaultdict(lambda: [0, 0, 0])
    by_ip = defaultdict(list)
    for r in facts:
        if r.token_id is None:
            by_ip[r.remote_addr].append(r)
    for e in t.endpoints.where("is_active AND start_date IS NOT NULL").collect():
        first = e.start_date.replace(minute=0, second=0, microsecond=0)
        first += hour * (first < e.start_date)
        for r in by_ip[e.ip]:
            if r.time_local >= first:
                start = first + (r.time_local - first) // period * period
                key = e.endpoint_id, start, start + period
                expected[key] = [a + b for a, b in zip(expected[key], (1, r.unit, r.body_bytes_sent))]
    found = q.billing_period_usage(spark, small_dir).collect()
    assert {tuple(r)[:3]: [*r][3:] for r in found} == expected and len(found) == len(expected) > 10


def test_clients_of_the_last_days(spark, small_dir, facts):
    days = {r.log_date for r in facts}
    sets, requests = defaultdict(set), Counter()
    for r in facts:
        for after in range(28):
            day = r.log_date + dt.timedelta(after)
            for service in (r.service_id, None):
                if day in days:
                    sets[day, service].add(r.remote_addr)
                    requests[day, service] += 1
    found = {(r.day, r.service_id): r for r in q.trailing_active_clients(spark, small_dir).collect()}
    assert found.keys() == sets.keys()
    assert all(abs(r.uniq_estimate - len(sets[k])) <= 0.05 * len(sets[k]) and r.requests == requests[k] for k, r in found.items())
    sketches = CL.daily_client_sketches(spark.createDataFrame(facts).select("log_date", "service_id", "remote_addr"))
    total = CL.clients_between(sketches, "2024-01-10", "2024-02-20").where("service_id IS NULL").first()
    inside = [r.remote_addr for r in facts if dt.date(2024, 1, 10) <= r.log_date <= dt.date(2024, 2, 20)]
    assert total.requests == len(inside) and abs(total.uniq_estimate - len(set(inside))) <= 0.05 * len(set(inside))


def test_error_rates_and_hidden_rules(spark, small_dir, rules):
    errors, hidden, wins = defaultdict(list), Counter(), Counter()
    for r in q.parse_log_lines(spark, small_dir).where("reject_reason IS NULL OR reject_reason = 'status'").collect():
        won = served_by(rules, r.request)
        if won and not r.request.endswith(tuple(f".{end}" for end in STATIC)):
            errors[r.time_local.date(), won[0]].append((r.status, r.remote_addr))
            if r.reject_reason is None:
                wins[won[0]] += 1
                hidden.update((won[0], other) for other in won[1:])
    expected = {}
    for key, seen in errors.items():
        client, server = (sum(s // 100 == kind for s, _ in seen) for kind in (4, 5))
        failing = {ip for s, ip in seen if s // 100 in (4, 5)}
        expected[key] = (len(seen), client, server, (client + server) / len(seen), len(failing))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in q.service_error_rates(spark, small_dir).collect()} == expected
    found = {tuple(r)[:2]: tuple(r)[2:] for r in q.hidden_service_rules(spark, small_dir).collect()}
    assert found == {k: (n, wins[k[1]]) for k, n in hidden.items()} and found


@pytest.mark.parametrize("pattern, literal", [
    (r"^\/api\/v1\b", "/api/v1"), (r"ab?cd+e", "cd"), (r"a|b", None), (r"(?i)abc", None), (r"x(a|b)yz[0-9]*\.js$", ".js"),
    (r"\d+", None), (r"a{0,2}bc{2}", "bc"), (r"[a\]b]q", "q"), (r"\Qa\E", None), (r"(?!x)", None), (r"é\/", "é/")])
def test_text_that_a_pattern_requires(pattern, literal):
    assert required_literal(pattern) == literal


def test_many_rules_as_one_by_one(spark, t, rules):
    patterns = [rf"\/{i}(?![0-9])" for i in range(300)] + [r"\/(api|map)\/", "(", r"\?.*=[0-9]+$", "png|json", "(?i)API", r"a\.b*"]
    new = spark.createDataFrame([*enumerate(patterns), (None, "a"), (999, None)], "rule int, pattern string")
    requests = q.parse_log_lines(spark, t.dir).where("reject_reason IS NULL").select("request", "unit", "remote_addr").collect()
    tried = [(i, re.compile(p)) for i, p in enumerate(patterns) if p != "("]
    rows = defaultdict(list)
    for r in requests:
        rule = next((i for i, p in tried if p.search(r.request)), None)
        if rule is not None:
            rows[rule, next(iter(served_by(rules, r.request)), None)].append(r)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in preview_rules(t.log_lines, rules, new).collect()}
    assert found == {k: (len(v), sum(r.unit for r in v), len({r.remote_addr for r in v})) for k, v in rows.items()}
    assert len(found) > 10 and first_match(t.log_lines.selectExpr("line request"), new.limit(0)).count() == 0
