"""Dimension tables: price lists, type-2 price changes, service rules, users.

Single-row form writes are batch operations here: each function takes the
current table and a table of changes and returns the new table (or the rows
to add), so a data team can replay a day of changes in one job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.periods import ntz_literal, period_start
from .ranking import positions

# Colour of a configured service rule whose hex colour does not parse (grey).
DEFAULT_COLOR = 8421504


def price_list(pricing: DataFrame, services: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Every price of a known service with service and user names and whether
    it is in force at ``as_of`` (``valid_from < as_of < valid_till``, open end
    allowed). ``user_name`` is first and last name with NULL parts as empty
    text, so a default price reads ' '."""
    a = ntz_literal(as_of)
    s = services.select("service_id", F.col("name").alias("service_name"))
    u = users.select("user_id", "first_name", "last_name")
    p = pricing.join(s, "service_id").join(u, "user_id", "left")
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    active = (F.col("valid_from") < a) & (F.col("valid_till").isNull() | (F.col("valid_till") > a))
    return p.select("pricing_id", "service_id", "service_name", "user_id", name.alias("user_name"),
                    "unit", "price", "valid_from", "valid_till", active.alias("is_active"))


def price_conflicts(pricing: DataFrame) -> DataFrame:
    """Pairs of prices of one service and user (NULL user = default, matching
    only defaults) whose [valid_from, valid_till) ranges overlap. Touching
    ranges do not conflict; an empty or inverted range covers nothing.

    A range join by month buckets: each price is repeated for the months
    its range covers and pairs are compared only inside a shared month, so
    successive prices of one service and user are not compared pairwise.
    Two overlapping ranges share the month of their first common instant,
    and an open range needs buckets only up to the latest start in the
    table, because every overlap with it begins by then.
    """
    p = pricing.where(F.col("valid_till").isNull() | (F.col("valid_till") > F.col("valid_from")))
    latest = p.agg(F.max("valid_from")).first()[0]
    if latest is None:
        return p.select(F.col("pricing_id").alias("pricing_id_a"), F.col("pricing_id").alias("pricing_id_b"),
                        "service_id", "user_id").limit(0)
    month = F.expr("INTERVAL 1 MONTH")
    first = period_start(F.col("valid_from"), "month")
    last_instant = F.coalesce(F.col("valid_till") - F.expr("INTERVAL 1 MICROSECOND"), ntz_literal(latest))
    last = period_start(F.greatest(last_instant, F.col("valid_from")), "month")
    cols = ("pricing_id", "service_id", "user_id", "valid_from", "valid_till")
    buckets = p.select(*cols, F.coalesce("user_id", F.lit(-1)).alias("_u"),
                       F.col("user_id").isNull().alias("_default"),
                       F.explode(F.sequence(first, last, month)).alias("_m"))
    a = buckets.select(*[F.col(c).alias(f"a_{c}") for c in cols + ("_u", "_default", "_m")])
    b = buckets.select(*[F.col(c).alias(f"b_{c}") for c in cols + ("_u", "_default", "_m")])
    overlap = ((F.col("a_valid_till").isNull() | (F.col("b_valid_from") < F.col("a_valid_till")))
               & (F.col("b_valid_till").isNull() | (F.col("a_valid_from") < F.col("b_valid_till"))))
    cond = ((F.col("a_service_id") == F.col("b_service_id")) & (F.col("a__u") == F.col("b__u"))
            & (F.col("a__default") == F.col("b__default")) & (F.col("a__m") == F.col("b__m"))
            & (F.col("a_pricing_id") < F.col("b_pricing_id")) & overlap)
    return a.join(b, cond).select(F.col("a_pricing_id").alias("pricing_id_a"),
                                  F.col("b_pricing_id").alias("pricing_id_b"),
                                  F.col("a_service_id").alias("service_id"),
                                  F.col("a_user_id").alias("user_id")).distinct()


def split_prices(pricing: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply price changes as type-2 changes; returns (prices, rejected changes).

    Changes apply one at a time by (change_from, change_id). A change closes
    the single open price (NULL valid_till, valid_from < change_from) of its
    service and user and opens a successor from change_from; with none or
    several such prices it is rejected.

    The sequential rule has a closed form per (service, user): let a be the
    earliest valid_from among the open prices, held by exactly one of them,
    and b the next later one. A change at t applies iff a < t <= b (b absent:
    no upper bound) and it is the first change at t; it closes the open price
    at a, or the successor opened by the previous applied change. So one
    aggregation and one ordered window per (service, user) replace the loop.
    """
    key = [F.col("service_id"), F.coalesce(F.col("user_id"), F.lit(-1)).alias("_u"),
           F.col("user_id").isNull().alias("_default")]
    open_prices = pricing.where(F.col("valid_till").isNull())
    lowest = open_prices.groupBy(*key).agg(F.min("valid_from").alias("_a"))
    stats = (open_prices.select(*key, "valid_from").join(lowest, ["service_id", "_u", "_default"])
             .groupBy("service_id", "_u", "_default", "_a")
             .agg(F.count_if(F.col("valid_from") == F.col("_a")).alias("_at_a"),
                  F.min(F.when(F.col("valid_from") > F.col("_a"), F.col("valid_from"))).alias("_b")))
    c = changes.select("*", *key[1:])
    first_at_t = Window.partitionBy("service_id", "_u", "_default", "change_from").orderBy("change_id")
    c = c.withColumn("_n_at_t", F.row_number().over(first_at_t))
    c = c.join(stats, ["service_id", "_u", "_default"], "left")
    applies = ((F.col("_at_a") == 1) & (F.col("_a") < F.col("change_from"))
               & (F.col("_b").isNull() | (F.col("change_from") <= F.col("_b")))
               & (F.col("_n_at_t") == 1))
    c = c.withColumn("_applies", F.coalesce(applies, F.lit(False)))
    applied = c.where("_applies")
    rejected = c.where(~F.col("_applies")).select("change_id", "service_id", "user_id", "change_from")
    chain = Window.partitionBy("service_id", "_u", "_default").orderBy("change_from", "change_id")
    applied = applied.withColumn("_next", F.lead("change_from").over(chain))
    firsts = applied.groupBy("service_id", "_u", "_default").agg(F.min("change_from").alias("_first"))
    opened = applied.select(
        F.lit("change").alias("source"), F.col("change_id").alias("source_id"),
        F.when(F.col("_next").isNull(), "opened").otherwise("closed").alias("kind"),
        "service_id", "user_id", "unit", "price", F.col("change_from").alias("valid_from"),
        F.col("_next").alias("valid_till"))
    p = pricing.select("*", *key[1:]).join(firsts, ["service_id", "_u", "_default"], "left")
    closes = (F.col("valid_till").isNull() & F.col("_first").isNotNull()
              & (F.col("valid_from") < F.col("_first")))
    prices = p.select(
        F.lit("pricing").alias("source"), F.col("pricing_id").alias("source_id"),
        F.when(closes, "closed").otherwise("kept").alias("kind"),
        "service_id", "user_id", "unit", "price", "valid_from",
        F.when(closes, F.col("_first")).otherwise(F.col("valid_till")).alias("valid_till"))
    return prices.unionByName(opened), rejected


def _hex_color(text) -> F.Column:
    h = F.regexp_replace(text, r"^#", "")
    parsed = F.when(h.rlike("^[0-9A-Fa-f]{1,8}$"), F.conv(h, 16, 10).try_cast("bigint"))
    return F.coalesce(F.when(parsed <= F.lit(2147483647), parsed.cast("int")), F.lit(DEFAULT_COLOR))


def seed_services(services: DataFrame, config: DataFrame) -> DataFrame:
    """Configured rules whose exact name is new, with ids max(id)+1, +2, ...
    in list order; the first of repeated names wins. Only added rows."""
    fresh = config.join(services.select("name"), "name", "left_anti")
    first = fresh.groupBy("name").agg(F.min("position").alias("position"))
    fresh = fresh.join(first, ["name", "position"])
    top = services.agg(F.max("service_id")).first()[0] or 0
    ranked = positions(fresh, ["position"], "_rank")
    return ranked.select(
        (F.lit(int(top)) + F.col("_rank")).cast("bigint").alias("service_id"),
        "name", "prefix", "description", _hex_color(F.col("color_hex")).alias("color"))


def apply_user_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert profile changes: newest set value wins per field.

    Order is (changed_at, update_id). NULL means unchanged; e-mail is trimmed
    and lower-cased; empty e-mail or names mean unchanged; empty
    organization or note clear the field. An unknown user is inserted by
    its first update that sets e-mail, first and last name; earlier updates
    of that user are ignored. update_time is the last applied change.
    """
    email = F.lower(F.trim("email"))
    u = updates.select(
        "user_id", "update_id", "changed_at",
        F.when(email != "", email).alias("email"),
        F.when(F.col("first_name") != "", F.col("first_name")).alias("first_name"),
        F.when(F.col("last_name") != "", F.col("last_name")).alias("last_name"),
        F.col("organization").isNotNull().alias("_set_org"),
        F.when(F.col("organization") != "", F.col("organization")).alias("organization"),
        F.col("note").isNotNull().alias("_set_note"),
        F.when(F.col("note") != "", F.col("note")).alias("note"),
        "is_paying")
    known = users.select("user_id").withColumn("_known", F.lit(True))
    u = u.join(known, "user_id", "left")
    complete = F.col("email").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    order = F.struct("changed_at", "update_id")
    starts = (u.where(F.col("_known").isNull() & complete).groupBy("user_id")
              .agg(F.min(order).alias("_start")))
    u = u.join(starts, "user_id", "left").where(
        F.col("_known").isNotNull() | (F.col("_start").isNotNull() & (order >= F.col("_start"))))

    def last(col, is_set):
        return F.max_by(F.col(col), F.when(is_set, order))

    agg = u.groupBy("user_id").agg(
        F.max(F.col("_known").isNotNull()).alias("_existing"),
        last("email", F.col("email").isNotNull()).alias("u_email"),
        last("first_name", F.col("first_name").isNotNull()).alias("u_first_name"),
        last("last_name", F.col("last_name").isNotNull()).alias("u_last_name"),
        last("organization", F.col("_set_org")).alias("u_organization"),
        F.max("_set_org").alias("_has_org"),
        last("note", F.col("_set_note")).alias("u_note"),
        F.max("_set_note").alias("_has_note"),
        last("is_paying", F.col("is_paying").isNotNull()).alias("u_is_paying"),
        F.max(F.col("is_paying").isNotNull()).alias("_has_paying"),
        F.max("changed_at").alias("u_time"))
    j = users.select("user_id", "email", "first_name", "last_name", "organization", "note",
                     "is_paying", "update_time", F.lit(True).alias("_stored")).join(agg, "user_id", "full")

    def pick(col, has=None):
        has = has if has is not None else F.col(f"u_{col}").isNotNull()
        return F.when(has, F.col(f"u_{col}")).otherwise(F.col(col))

    return j.select(
        "user_id", pick("email").alias("email"), pick("first_name").alias("first_name"),
        pick("last_name").alias("last_name"),
        pick("organization", F.coalesce("_has_org", F.lit(False))).alias("organization"),
        pick("note", F.coalesce("_has_note", F.lit(False))).alias("note"),
        F.when(F.coalesce("_has_paying", F.lit(False)), F.col("u_is_paying"))
         .when(F.col("_stored"), F.col("is_paying")).otherwise(F.lit(False)).alias("is_paying"),
        F.coalesce("u_time", "update_time").alias("update_time"))


def account_snapshots(users: DataFrame, updates: DataFrame, endpoints: DataFrame, tokens: DataFrame,
                      pricing: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Every account as it stood at each of ``times``: profile, running endpoints, valid tokens, own prices.

    The profile has the updates made until then. An endpoint without a start
    never runs; tokens and prices have open ends where a bound is NULL, but a
    price needs a start. Accounts without any of these count 0.
    """
    moments = F.array(*map(ntz_literal, times))

    def held(rows: DataFrame, name: str, holds) -> DataFrame:
        return (rows.select("user_id", F.explode(F.filter(moments, holds)).alias("_at"))
                .groupBy("user_id", "_at").agg(F.count(F.lit(1)).alias(name)))

    out = reduce(DataFrame.unionByName, (
        apply_user_updates(users, updates.where(F.col("changed_at") <= ntz_literal(at)))
        .select(ntz_literal(at).alias("_at"), "user_id", "email", "organization", "is_paying") for at in times))
    running = held(endpoints.where("is_active"), "endpoints", lambda at: F.col("start_date") <= at)
    valid = held(tokens, "tokens", lambda at: (F.col("start_date").isNull() | (F.col("start_date") <= at))
                 & (F.col("end_date").isNull() | (at < F.col("end_date"))))
    own = held(pricing, "own_prices", lambda at: (F.col("valid_from") <= at)
               & (F.col("valid_till").isNull() | (at < F.col("valid_till"))))
    for counts in (running, valid, own):
        out = out.join(counts, ["user_id", "_at"], "left")
    return out.select(F.to_date("_at").alias("snapshot_date"), "user_id", "email", "organization", "is_paying",
                      *(F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("endpoints", "tokens", "own_prices")))


def last_login(user_logs: DataFrame) -> DataFrame:
    """Latest 'login' (exact, case-sensitive) per user, and the number of logins."""
    return (user_logs.where(F.col("action") == "login").groupBy("user_id")
            .agg(F.max("create_time").alias("last_login"), F.count(F.lit(1)).alias("logins")))


USER_DIRECTORY_COLUMNS = ("user_id", "email", "first_name", "last_name", "organization",
                          "is_admin", "is_verified", "is_active", "is_paying")


def user_directory(users: DataFrame) -> DataFrame:
    """Users with an allow-list of non-secret columns, values as stored."""
    return users.select(*USER_DIRECTORY_COLUMNS)


def user_endpoints_and_tokens(users: DataFrame, endpoints: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each known user's endpoints and tokens in one table; token strings never shown."""
    ids = users.select("user_id")
    e = endpoints.join(ids, "user_id", "left_semi").select(
        "user_id", F.lit("endpoint").alias("kind"), F.col("endpoint_id").alias("item_id"), "name",
        "ip", "start_date", F.lit(None).cast("timestamp_ntz").alias("end_date"), "is_active")
    t = tokens.join(ids, "user_id", "left_semi").select(
        "user_id", F.lit("token").alias("kind"), F.col("token_id").alias("item_id"), "name",
        F.lit(None).cast("string").alias("ip"), "start_date", "end_date",
        F.lit(None).cast("boolean").alias("is_active"))
    return e.unionByName(t)


def constraint_violations(users: DataFrame, endpoints: DataFrame, tokens: DataFrame,
                          services: DataFrame, pricing: DataFrame, user_logs: DataFrame) -> DataFrame:
    """One row per row, rule and column that breaks a declared rule."""
    tables = {"users": (users, "user_id"), "endpoints": (endpoints, "endpoint_id"),
              "tokens": (tokens, "token_id"), "services": (services, "service_id"),
              "pricing": (pricing, "pricing_id"), "user_logs": (user_logs, "user_log_id")}
    not_null = {"users": ["email", "first_name", "last_name"], "endpoints": ["user_id", "name", "ip"],
                "tokens": ["user_id", "name", "token"], "services": ["name", "prefix"],
                "pricing": ["service_id", "unit", "price", "valid_from"],
                "user_logs": ["user_id", "action"]}
    unique = {"users": ["email"], "tokens": ["token"], "services": ["name", "prefix"]}
    parts = []

    def report(df, table, rule, column):
        _, key = tables[table]
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.lit(column).alias("column_name"), F.col(key).cast("string").alias("row_id"))

    for table, cols in not_null.items():
        df, _ = tables[table]
        for col in cols:
            parts.append(report(df.where(F.col(col).isNull()), table, "not_null", col))
    for table, cols in unique.items():
        df, _ = tables[table]
        for col in cols:
            dup = df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1").select(col)
            parts.append(report(df.join(dup, col, "left_semi"), table, "unique", col))
    user_ids = users.select("user_id")
    for table in ("endpoints", "tokens", "pricing", "user_logs"):
        df, _ = tables[table]
        parts.append(report(df.where(F.col("user_id").isNotNull()).join(user_ids, "user_id", "left_anti"),
                            table, "foreign_key", "user_id"))
    parts.append(report(pricing.where(F.col("service_id").isNotNull())
                        .join(services.select("service_id"), "service_id", "left_anti"),
                        "pricing", "foreign_key", "service_id"))
    parts.append(report(pricing.where(F.col("valid_till").isNotNull() & (F.col("valid_till") <= F.col("valid_from"))),
                        "pricing", "valid_interval", "valid_till"))
    parts.append(report(pricing.where(F.col("unit") <= 0), "pricing", "positive_unit", "unit"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def upsert_dimension(current: DataFrame, changes: DataFrame, key: str, as_of,
                     optional: tuple[str, ...] = (), lower: tuple[str, ...] = ("email",)) -> DataFrame:
    """Apply a table of inserts and updates to a dimension (prices, endpoints,
    tokens, manifest flags, ...).

    ``changes`` has the key and any subset of the columns; NULL means
    unchanged. Text in ``lower`` columns is trimmed and lower-cased; empty
    text in ``optional`` columns clears them. Several changes of one key
    apply in row order of ``changed_at`` when present, else the last one
    read wins per column. Changed and inserted rows get ``update_time`` =
    ``as_of`` when the table has that column.
    """
    stamp = ntz_literal(as_of)
    cols = [c for c in current.columns if c != key]
    change_cols = [c for c in changes.columns if c in cols]
    order = F.col("changed_at") if "changed_at" in changes.columns else F.monotonically_increasing_id()

    def normal(c):
        v = F.col(c)
        if c in lower:
            v = F.lower(F.trim(v))
        return v

    prepared = changes.select(key, order.alias("_order"), *[
        x for c in change_cols for x in (normal(c).alias(c), F.col(c).isNotNull().alias(f"_set_{c}"))])
    agg = prepared.groupBy(key).agg(*[
        x for c in change_cols for x in (
            F.max_by(F.col(c), F.when(F.col(f"_set_{c}"), F.col("_order"))).alias(f"_new_{c}"),
            F.max(F.col(f"_set_{c}")).alias(f"_has_{c}"))])
    j = current.withColumn("_stored", F.lit(True)).join(agg.withColumn("_changed", F.lit(True)), key, "full")
    out = []
    for c in cols:
        if c in change_cols:
            new = F.col(f"_new_{c}")
            if c in optional:
                new = F.when(new != "", new)
            out.append(F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), new).otherwise(F.col(c)).alias(c))
        elif c == "update_time":
            out.append(F.when(F.col("_changed").isNotNull(), stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(key, *out)
