"""Dimension jobs against step-by-step Python versions of their rules."""

import datetime as dt
from decimal import Decimal

import pytest

from logmeter.operators import dimensions as D
from logmeter.sources.tables import SCHEMAS, Tables

T = dt.datetime


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    return Tables(spark, small_dir if request.param == "small" else odd_dir)


def sequential_split(pricing, changes):
    """Apply changes one at a time, exactly as the rule reads."""
    rows = [dict(r, source="pricing", source_id=r["pricing_id"], kind="kept") for r in pricing]
    applied = []
    for c in sorted(changes, key=lambda c: (c["change_from"], c["change_id"])):
        open_rows = [r for r in rows if r["service_id"] == c["service_id"] and r["user_id"] == c["user_id"]
                     and r["valid_till"] is None and r["valid_from"] < c["change_from"]]
        if len(open_rows) != 1:
            continue
        open_rows[0]["valid_till"] = c["change_from"]
        open_rows[0]["kind"] = "closed"
        new = {"source": "change", "source_id": c["change_id"], "kind": "opened",
               "service_id": c["service_id"], "user_id": c["user_id"], "unit": c["unit"],
               "price": c["price"], "valid_from": c["change_from"], "valid_till": None}
        rows.append(new)
        applied.append(c["change_id"])
    cols = ("source", "source_id", "kind", "service_id", "user_id", "unit", "price", "valid_from", "valid_till")
    return sorted(tuple(r[k] for k in cols) for r in rows), sorted(applied)


def key(r):
    return tuple((v is not None, v) for v in r)


def check_split(spark, pricing_rows, change_rows):
    pricing = spark.createDataFrame(pricing_rows, SCHEMAS["pricing"])
    changes = spark.createDataFrame(change_rows, SCHEMAS["price_changes"])
    want, applied = sequential_split([r.asDict() for r in pricing.collect()], [r.asDict() for r in changes.collect()])
    prices, rejected = D.split_prices(pricing, changes)
    got = sorted((tuple(r) for r in prices.collect()), key=key)
    assert got == sorted(want, key=key)
    all_ids = sorted(r.change_id for r in changes.collect())
    assert sorted(r.change_id for r in rejected.collect()) == sorted(set(all_ids) - set(applied))


def test_split_prices_on_tables(spark, tables):
    check_split(spark, tables.pricing.collect(), tables.price_changes.collect())


def test_split_prices_edge_cases(spark):
    p = Decimal("1.0000")
    pricing = [
        (1, 1, None, 100, p, T(2024, 1, 1), None),        # open default
        (2, 1, 7, 100, p, T(2024, 1, 1), None),           # open own price
        (3, 2, None, 100, p, T(2024, 1, 1), None),        # two open prices: ambiguous
        (4, 2, None, 100, p, T(2024, 1, 1), None),
        (5, 3, None, 100, p, T(2024, 5, 1), None),        # opens after the change
        (6, 4, None, 100, p, T(2024, 1, 1), T(2024, 2, 1)),  # closed: nothing open
    ]
    changes = [
        (10, 1, None, T(2024, 2, 1), 100, p, T(2024, 1, 1)),
        (11, 1, None, T(2024, 2, 1), 100, p, T(2024, 1, 1)),  # same change twice
        (12, 1, None, T(2024, 3, 1), 200, p, T(2024, 1, 1)),  # closes the successor of 10
        (13, 1, 7, T(2024, 2, 1), 100, p, T(2024, 1, 1)),
        (14, 2, None, T(2024, 2, 1), 100, p, T(2024, 1, 1)),
        (15, 3, None, T(2024, 2, 1), 100, p, T(2024, 1, 1)),
        (16, 4, None, T(2024, 3, 1), 100, p, T(2024, 1, 1)),
        (17, 9, None, T(2024, 3, 1), 100, p, T(2024, 1, 1)),
        (18, 1, None, T(2023, 6, 1), 100, p, T(2024, 1, 1)),  # before the open price
    ]
    check_split(spark, pricing, changes)


def sequential_users(users, updates):
    state = {u["user_id"]: dict(u) for u in users}
    for u in sorted(updates, key=lambda u: (u["changed_at"], u["update_id"])):
        email = u["email"].strip().lower() if u["email"] is not None else None
        email = email or None
        first = u["first_name"] or None
        last = u["last_name"] or None
        uid = u["user_id"]
        if uid not in state:
            if not (email and first and last):
                continue
            state[uid] = {"user_id": uid, "email": None, "first_name": None, "last_name": None,
                          "organization": None, "note": None, "is_paying": False, "update_time": None}
        row = state[uid]
        if email:
            row["email"] = email
        if first:
            row["first_name"] = first
        if last:
            row["last_name"] = last
        for f in ("organization", "note"):
            if u[f] is not None:
                row[f] = u[f] or None
        if u["is_paying"] is not None:
            row["is_paying"] = u["is_paying"]
        row["update_time"] = u["changed_at"]
    cols = ("user_id", "email", "first_name", "last_name", "organization", "note", "is_paying", "update_time")
    return sorted((tuple(r.get(c) for c in cols) for r in state.values()), key=key)


def test_user_updates_on_tables(tables):
    users = [r.asDict() for r in tables.users.collect()]
    updates = [r.asDict() for r in tables.user_updates.collect()]
    got = sorted((tuple(r) for r in D.apply_user_updates(tables.users, tables.user_updates).collect()), key=key)
    assert got == sequential_users(users, updates)


def test_user_updates_edge_cases(spark):
    # Made-up people and addresses for the test.
    users = [(1, "a@example.org", "Ann", "Lee", "Org", "n", False, False, True, False, T(2023, 1, 1), T(2023, 1, 1))]
    updates = [
        (1, 1, "  B@Example.ORG ", "", None, "", None, True, T(2024, 1, 2)),
        (2, 1, None, "Anna", None, None, "", None, T(2024, 1, 2)),      # same instant: id decides
        (3, 5, "x@example.org", None, "Roe", None, None, None, T(2024, 1, 1)),  # incomplete insert: ignored
        (4, 5, "y@example.org", "Yan", "Roe", "Co", None, None, T(2024, 1, 3)),
        (5, 5, None, None, None, None, "late note", True, T(2024, 1, 4)),
        (6, 6, "", "Zed", "Zu", None, None, None, T(2024, 1, 4)),        # empty e-mail: never inserted
    ]
    u = spark.createDataFrame(users, SCHEMAS["users"])
    up = spark.createDataFrame(updates, SCHEMAS["user_updates"])
    got = sorted((tuple(r) for r in D.apply_user_updates(u, up).collect()), key=key)
    want = sequential_users([r.asDict() for r in u.collect()], [r.asDict() for r in up.collect()])
    assert got == want


def test_seed_services_rules(spark):
    services = spark.createDataFrame([(0, "UNKNOWN", "^/", None, 0, None), (4, "ocr", "^/ocr", None, 0, None)],
                                     SCHEMAS["services"])
    config = spark.createDataFrame([
        (1, "ocr", "^/ocr/v3", None, "2ca02c"), (2, "new", "^/new", "d", "#ff0000"),
        (3, "New", "^/new2", None, "abc"), (4, "new", "^/new3", None, "00ee00"),
        (5, " pad ", "^/p", None, "zz"), (6, "big", "^/b", None, "123456789")], SCHEMAS["service_config"])
    got = [tuple(r) for r in D.seed_services(services, config).orderBy("service_id").collect()]
    assert got == [(5, "new", "^/new", "d", 16711680), (6, "New", "^/new2", None, 2748),
                   (7, " pad ", "^/p", None, D.DEFAULT_COLOR), (8, "big", "^/b", None, D.DEFAULT_COLOR)]


def test_upsert_dimension(spark, small_dir):
    from logmeter.sources.tables import load_dimension
    endpoints = Tables(spark, small_dir).endpoints
    first = endpoints.orderBy("endpoint_id").first()
    # Made-up changes for the test: one update, one insert.
    changes = spark.createDataFrame(
        [(first.endpoint_id, None, "renamed", None, False), (99999, 1, "new-one", "198.51.100.7", True)],
        "endpoint_id bigint, user_id bigint, name string, ip string, is_active boolean")
    out = D.upsert_dimension(endpoints, changes, "endpoint_id", "2024-05-01")
    got = {r.endpoint_id: r for r in out.collect()}
    assert got[first.endpoint_id].name == "renamed" and got[first.endpoint_id].ip == first.ip
    assert got[first.endpoint_id].is_active is False
    assert got[99999].ip == "198.51.100.7" and got[99999].start_date is None
    assert len(got) == endpoints.count() + 1
    mine = load_dimension(spark, small_dir, "endpoints", user_id=first.user_id).collect()
    assert mine and all(r.user_id == first.user_id for r in mine)


def test_price_conflicts_against_all_pairs(spark, tables):
    rows_ = [r.asDict() for r in tables.pricing.collect()]

    def covers(r):
        return r["valid_till"] is None or r["valid_till"] > r["valid_from"]

    def overlap(a, b):
        return ((a["valid_till"] is None or b["valid_from"] < a["valid_till"])
                and (b["valid_till"] is None or a["valid_from"] < b["valid_till"]))

    want = sorted((a["pricing_id"], b["pricing_id"]) for a in rows_ for b in rows_
                  if a["pricing_id"] < b["pricing_id"] and a["service_id"] == b["service_id"]
                  and a["user_id"] == b["user_id"] and covers(a) and covers(b) and overlap(a, b))
    got = sorted((r.pricing_id_a, r.pricing_id_b) for r in D.price_conflicts(tables.pricing).collect())
    assert got == want
