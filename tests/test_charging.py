"""Charges, attribution coverage, audits and rule corrections on the small tables."""

import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from logmeter.operators import billing as B
from logmeter.operators import facts as FX
from logmeter.operators import rollups as R
from logmeter.operators.classify import load_rules
from logmeter.plans import jobs
from logmeter.plans import queries as q
from logmeter.sources.store import Store
from logmeter.sources.tables import Tables


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_charges_equal_a_step_by_step_count(spark, tables_dir):
    t = Tables(spark, tables_dir)
    facts = [r for r in FX.request_measures(t.log_lines, load_rules(t.services), t.tokens).collect()]
    prices = [p for p in t.pricing.collect() if (p.unit or 0) > 0]
    endpoints = defaultdict(list)
    for e in t.endpoints.collect():
        if e.is_verified and e.is_active and e.start_date:
            endpoints[e.ip].append(e)
    owner_of = {r.token_id: r.user_id for r in t.tokens.collect()}
    usage = Counter()
    units = Counter()
    by_id = {p.pricing_id: p for p in prices}
    for f in facts:
        hour = f.time_local.replace(minute=0, second=0, microsecond=0)
        owners = ([("token", f.token_id, owner_of[f.token_id])] if f.token_id is not None else
                  [("endpoint", e.endpoint_id, e.user_id) for e in endpoints[f.remote_addr] if e.start_date <= hour])
        for kind, owner, user in owners:
            fits = [p for p in prices if p.service_id == f.service_id and p.user_id in (None, user)
                    and p.valid_from <= f.time_local and (p.valid_till is None or f.time_local < p.valid_till)]
            best = max(fits, key=lambda p: (p.user_id is not None, p.valid_from, p.pricing_id), default=None)
            key = kind, owner, f.time_local.strftime("%Y-%m"), f.service_id, best and best.pricing_id
            usage[key] += 1
            units[key] += f.unit
    expected = {}
    for key, n in usage.items():
        p = by_id.get(key[4])
        amount = p and (Decimal(units[key]) * p.price / p.unit).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        expected[key] = n, units[key], amount
    rows = q.monthly_charges(spark, tables_dir).collect()
    assert {(r.owner_kind, r.owner_id, r.period_start_date.strftime("%Y-%m"), r.service_id, r.pricing_id):
            (r.requests, r.units, r.amount) for r in rows} == expected


def test_amounts_round_once(spark):
    rows = spark.createDataFrame([(1, "0.0001", 2), (1, "0.0001", 3), (2, "0.0001", 3), (10, "1.0000", 3)],
                                 "units long, price string, per int")
    amount = B.charged_amount(F.col("units"), F.col("price").cast("decimal(24,4)"), F.col("per"))
    assert [str(r[0]) for r in rows.select(amount).collect()] == ["0.0001", "0.0000", "0.0001", "3.3333"]


def test_channels_add_up_to_all_traffic(spark, tables_dir):
    t = Tables(spark, tables_dir)
    facts = FX.request_measures(t.log_lines, load_rules(t.services), t.tokens)
    by_month = {(r[0], r[1]): (r[2], r[3]) for r in q.attribution_coverage(spark, tables_dir)
                .groupBy("period_start_date", "service_id").agg(F.sum("requests"), F.sum("units")).collect()}
    rollup = R.ip_rollup(facts, ("month",)).where("ip IS NULL AND token_used AND service_id IS NOT NULL")
    assert by_month == {(r.period_start_date, r.service_id): (r.cnt_requests, r.sum_units)
                        for r in rollup.withColumnsRenamed({c: "sum_units" for c in rollup.columns if "unit" in c}).collect()}


def test_audits_add_up(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rules = load_rules(t.services)
    rejected = q.unclaimed_request_paths(spark, tables_dir).agg(F.sum("rejected_requests")).first()[0]
    assert rejected == FX.reject_reason_counts(t.log_lines, rules).where("reason = 'no_service'").agg(F.sum("lines")).first()[0]
    invalid = q.invalid_token_usage(spark, tables_dir).agg(F.sum("requests")).first()[0]
    assert invalid == FX.resolved_tokens(t.log_lines, rules, t.tokens).where("token IS NOT NULL AND token_id IS NULL").count()
    daily = q.token_usage_by_service(spark, tables_dir)
    assert daily.count() == t.tokens.count() * t.services.select("service_id").distinct().count() * 29
    late = q.file_overlap_days(spark, tables_dir).collect()
    assert len(late) == t.log_lines.select("file_name").distinct().count()
    for r in late:
        if r.rotation_day:
            assert r.late_lines == sum(d.lines for d in r.days if d.log_date < r.rotation_day) >= r.overdue_lines
        else:
            assert r.late_lines is None is r.overdue_lines


def _state(store):
    found = {n: sorted(map(str, store.rollup(n).collect())) for n in ("ip_rollup", "endpoint_rollup", "token_rollup")}
    columns = ["file_name", "line_number"]
    return found | {"facts": sorted(map(tuple, store.facts().select(*columns, "service_id").collect())),
                    "rejects": sorted(map(tuple, store.rejects().select(*columns, "reject_reason", "line").collect()))}


@pytest.mark.parametrize("pattern", ["^/api/batch/(v1|v2)/", "^/nothing/"])
def test_reclassified_store_equals_a_new_import(spark, small_dir, pattern):
    t = Tables(spark, small_dir)
    corrected = t.services.withColumn("prefix", F.when(F.col("service_id").isin(15, 1), pattern).otherwise(F.col("prefix")))
    old, new = (Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    jobs.bulk_import(t.log_lines, t.services, t.tokens, t.endpoints, old)
    jobs.bulk_import(t.log_lines, corrected, t.tokens, t.endpoints, new)
    assert jobs.reclassify(t.log_lines, corrected, t.tokens, t.endpoints, old).count() > 0
    assert _state(old) == _state(new)
    assert jobs.reclassify(t.log_lines, corrected, t.tokens, t.endpoints, old).count() == 0
