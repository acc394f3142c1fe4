"""Accounts at earlier times, and bills under a changed price list."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from logmeter.operators import billing as B
from logmeter.operators import dimensions as D
from logmeter.plans import queries as q
from logmeter.sources.tables import Tables

TIMES = [dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2100, 1, 1)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_snapshots_count_what_held_then(spark, tables, request):
    t = Tables(spark, request.getfixturevalue(tables))
    users = t.users.dropDuplicates(["user_id"])
    found = D.account_snapshots(users, t.user_updates, t.endpoints, t.tokens, t.pricing, TIMES).collect()
    expected = defaultdict(lambda: [0, 0, 0])
    for at in TIMES:
        for e in t.endpoints.collect():
            expected[at.date(), e.user_id][0] += bool(e.is_active and e.start_date and e.start_date <= at)
        for k in t.tokens.collect():
            expected[at.date(), k.user_id][1] += (k.start_date or at) <= at and (k.end_date is None or at < k.end_date)
        for p in t.pricing.collect():
            expected[at.date(), p.user_id][2] += bool(p.valid_from and p.valid_from <= at and (p.valid_till is None or at < p.valid_till))
    assert len(found) >= 3 * users.count()
    assert all([r.endpoints, r.tokens, r.own_prices] == expected[r.snapshot_date, r.user_id] for r in found if r.user_id is not None)
    last = {(r.user_id, r.email, r.organization, r.is_paying) for r in found if r.snapshot_date.year == 2100}
    now = D.apply_user_updates(users, t.user_updates.where("changed_at IS NOT NULL"))
    assert last == {tuple(r) for r in now.select("user_id", "email", "organization", "is_paying").collect()}


def test_profile_follows_updates_in_time(spark, small_dir):
    t = Tables(spark, small_dir)
    users = spark.createDataFrame([(1, "a@b.c", "A", "B", "Old", None, False, True, True, False, None, None)], t.users.schema)
    updates = spark.createDataFrame([
        (1, 1, None, None, None, "New", None, None, dt.datetime(2024, 1, 1)),
        (2, 1, None, None, None, None, None, True, dt.datetime(2024, 1, 1, 0, 0, 1)),
        (3, 1, None, None, None, "", None, None, dt.datetime(2024, 3, 1))], t.user_updates.schema)
    empty = [x.limit(0) for x in (t.endpoints, t.tokens, t.pricing)]
    found = D.account_snapshots(users, updates, *empty, [dt.datetime(2023, 12, 1), *TIMES]).orderBy("snapshot_date").collect()
    assert [(r.organization, r.is_paying) for r in found] == [("Old", False), ("New", False), (None, True), (None, True)]


def test_price_changes_alter_later_bills_only(spark, small_dir):
    t = Tables(spark, small_dir)
    since, change = dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 1)
    pricing = spark.createDataFrame([(7, 1, None, 1, Decimal(2), since, None)], t.pricing.schema)
    changes = spark.createDataFrame([(1, 1, None, change, 1, Decimal(5), since), (2, 9, None, change, 1, Decimal(9), since)],
                                    t.price_changes.schema)
    facts = spark.createDataFrame([("f", m, dt.datetime(2024, m, 5), 1, 10, "x", 3) for m in (1, 2)],
                                  "file_name string, line_number long, time_local timestamp_ntz, service_id long, unit long, remote_addr string, token_id long")
    tokens = spark.createDataFrame([(3, 4, "n", "t", None, None, None)], t.tokens.schema)

    def bills(changes):
        prices, _ = D.split_prices(pricing, changes)
        return B.price_change_impact(*(B.monthly_charges(facts, t.endpoints.limit(0), tokens, p, t.users)
                                       for p in (pricing, B.changed_price_list(prices)))).orderBy("period_start_date").collect()

    assert [(r.user_id, r.amount_now, r.amount_changed, r.difference) for r in bills(changes)] == [(4, 20, 20, 0), (4, 20, 50, 30)]
    assert [r.difference for r in bills(changes.limit(0))] == [0, 0]


def test_bills_now_are_the_monthly_charges(spark, small_dir):
    expected = defaultdict(Decimal)
    for r in q.monthly_charges(spark, small_dir).collect():
        expected[r.user_id, r.period_start_date] += r.amount or 0
    found = q.price_change_impact(spark, small_dir).collect()
    assert {(r.user_id, r.period_start_date): r.amount_now for r in found} == expected
