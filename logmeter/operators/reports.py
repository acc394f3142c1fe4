"""Reports on the rollups: zero-filled timelines, dashboards and address reports.

Zero-filling never joins a calendar to the keys. Each key row generates its
own buckets (``explode(sequence(...))``, bounded by the report's period),
the zero rows are unioned with the data rows and one aggregation adds them
up, so a report costs one shuffle on its keys.

Every report pins the rollup slice it reads (level, NULL-or-not address and
service, token flag); reading a rollup without pinning them would count
traffic several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import calendar, check_level, hours_between, ntz_literal, period_end, period_start, step
from .rollups import MEASURES

TIMELINE_MEASURES = ("requests", "units", "body_bytes_sent")
_FROM_ROLLUP = {"requests": "cnt_requests", "units": "cnt_units", "body_bytes_sent": "cnt_body_bytes_sent"}


def ts(value) -> Column:
    """A TIMESTAMP_NTZ literal from a date, datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return ntz_literal(value)


def parse_period(period: str) -> tuple[str, dt.datetime, dt.datetime]:
    """'YYYY' -> months of the year, 'YYYY-MM' -> its days, 'YYYY-MM-DD' -> its hours."""
    parts = period.split("-")
    if len(parts) == 1:
        start = dt.datetime(int(parts[0]), 1, 1)
        return "month", start, dt.datetime(start.year + 1, 1, 1)
    if len(parts) == 2:
        start = dt.datetime(int(parts[0]), int(parts[1]), 1)
        end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        return "day", start, end
    if len(parts) == 3:
        start = dt.datetime(int(parts[0]), int(parts[1]), int(parts[2]))
        return "hour", start, start + dt.timedelta(days=1)
    raise ValueError(f"period must be YYYY, YYYY-MM or YYYY-MM-DD, not {period!r}")


def rollup_measures(df: DataFrame) -> list[Column]:
    return [F.col(_FROM_ROLLUP[m]).alias(m) for m in TIMELINE_MEASURES]


def densify(data: DataFrame, keys: DataFrame | None, key_cols: list[str], start, end, level: str,
            measures=TIMELINE_MEASURES, bucket_col: str = "interval") -> DataFrame:
    """Zero-filled series: one row per key and bucket of [start, end) at ``level``.

    ``data`` holds (key_cols, bucket_col, measures) rows inside the range;
    ``keys`` holds the keys to fill (None: a single series). NULL keys are
    kept and group together.
    """
    spark = data.sparkSession
    base = keys.select(*key_cols) if keys is not None else spark.range(1).select()
    grid = base.select(*key_cols, F.explode(calendar(ts(start), ts(end), check_level(level))).alias(bucket_col))
    zeros = grid.select(*key_cols, bucket_col, *[F.lit(0).cast("bigint").alias(m) for m in measures])
    both = zeros.unionByName(data.select(*key_cols, bucket_col, *measures))
    return both.groupBy(*key_cols, bucket_col).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def scope_usage(rollup: DataFrame, level: str, ip=None, service_id=None,
                tokens_incl: bool | None = False, all_ips: bool = True,
                all_services: bool = True) -> DataFrame:
    """Pin the rollup slice of a report. ``ip`` or ``service_id`` picks one key;
    otherwise ``all_ips``/``all_services`` choose the NULL subtotal rows
    (True) or every non-NULL key (False). ``tokens_incl`` None keeps both flags."""
    cond = F.col("period_level") == check_level(level)
    if ip is not None:
        cond &= F.col("ip") == ip
    elif "ip" in rollup.columns:
        cond &= F.col("ip").isNull() if all_ips else F.col("ip").isNotNull()
    if service_id is not None:
        cond &= F.col("service_id") == service_id
    else:
        cond &= F.col("service_id").isNull() if all_services else F.col("service_id").isNotNull()
    if tokens_incl is not None and "token_used" in rollup.columns:
        cond &= F.col("token_used") == F.lit(bool(tokens_incl))
    return rollup.where(cond)


def in_range(start, end) -> Column:
    return (F.col("period_start_date") >= ts(start)) & (F.col("period_start_date") < ts(end))


def usage_timeline(ip_rollup: DataFrame, period: str, tokens_incl: bool = False, ip=None,
                   service_id=None) -> DataFrame:
    """Zero-filled drill-down series for one period: 12 months, a month's days or 24 hours."""
    level, start, end = parse_period(period)
    data = (scope_usage(ip_rollup, level, ip=ip, service_id=service_id, tokens_incl=tokens_incl)
            .where(in_range(start, end))
            .select(F.col("period_start_date").alias("interval"), *rollup_measures(ip_rollup)))
    out = densify(data, None, [], start, end, level)
    return out.select(F.lit(period).alias("period"), "interval", *TIMELINE_MEASURES)


def ip_usage_timeline(ip_rollup: DataFrame, month: str, tokens_incl: bool = False) -> DataFrame:
    """Daily usage of every address with traffic in ``month``, zero-filled."""
    level, start, end = parse_period(month)
    data = (scope_usage(ip_rollup, level, tokens_incl=tokens_incl, all_ips=False)
            .where(in_range(start, end))
            .select("ip", F.col("period_start_date").alias("interval"), *rollup_measures(ip_rollup)))
    keys = data.select("ip").distinct()
    return densify(data, keys, ["ip"], start, end, level).select("ip", "interval", *TIMELINE_MEASURES)


def verified_endpoints(endpoints: DataFrame) -> DataFrame:
    return endpoints.where(F.col("is_verified")).select("endpoint_id", "user_id")


def endpoint_usage_timeline(endpoint_rollup: DataFrame, endpoints: DataFrame, month: str) -> DataFrame:
    """Daily usage of every verified endpoint with traffic in ``month``; unverified ones hidden."""
    level, start, end = parse_period(month)
    data = (scope_usage(endpoint_rollup, level).where(in_range(start, end))
            .join(verified_endpoints(endpoints).select("endpoint_id"), "endpoint_id", "left_semi")
            .select("endpoint_id", F.col("period_start_date").alias("interval"),
                    *rollup_measures(endpoint_rollup)))
    keys = data.select("endpoint_id").distinct()
    return densify(data, keys, ["endpoint_id"], start, end, level).select(
        "endpoint_id", "interval", *TIMELINE_MEASURES)


def user_usage_timelines(endpoint_rollup: DataFrame, endpoints: DataFrame, users: DataFrame,
                         month: str) -> DataFrame:
    """Daily usage of every user over the user's verified endpoints, zero-filled,
    users without endpoints included. Token traffic is not in user scope."""
    level, start, end = parse_period(month)
    data = (scope_usage(endpoint_rollup, level).where(in_range(start, end))
            .join(verified_endpoints(endpoints), "endpoint_id")
            .select("user_id", F.col("period_start_date").alias("interval"),
                    *rollup_measures(endpoint_rollup)))
    keys = users.select("user_id").distinct()
    return densify(data, keys, ["user_id"], start, end, level).select(
        "user_id", "interval", *TIMELINE_MEASURES)


def verified_endpoint_usage(endpoint_rollup: DataFrame, endpoints: DataFrame,
                            level: str = "month") -> DataFrame:
    """Per user and period, sums over the user's verified endpoints only."""
    return (scope_usage(endpoint_rollup, level)
            .join(verified_endpoints(endpoints), "endpoint_id")
            .groupBy("user_id", "period_start_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("cnt_requests", "cnt_units", "cnt_body_bytes_sent")]))


def token_usage_timeline(token_rollup: DataFrame, tokens: DataFrame, year: str) -> DataFrame:
    """Monthly usage of every token with traffic in ``year``, zero-filled, with its owner."""
    level, start, end = parse_period(year)
    data = (scope_usage(token_rollup, level).where(in_range(start, end))
            .select("token_id", F.col("period_start_date").alias("interval"),
                    *rollup_measures(token_rollup)))
    keys = data.select("token_id").distinct()
    out = densify(data, keys, ["token_id"], start, end, level)
    owners = tokens.select("token_id", "user_id")
    return out.join(owners, "token_id", "left").select("token_id", "user_id", "interval",
                                                       *TIMELINE_MEASURES)


def _days(end_date, days: int) -> tuple[dt.datetime, dt.datetime]:
    end = dt.datetime.fromisoformat(str(end_date)[:10]) + dt.timedelta(days=1)
    return end - dt.timedelta(days=days), end


def _day_ord(start, end) -> Column:
    return F.posexplode(calendar(ts(start), ts(end), "day"))


def service_ids(services: DataFrame) -> list[int]:
    """Ids of the services table, a small rule set (collected once)."""
    return sorted(r.service_id for r in services.select("service_id").distinct().collect()
                  if r.service_id is not None)


def trailing_service_counts(ip_rollup: DataFrame, services: DataFrame, date, days: int = 28,
                            tokens_incl: bool = True, ip=None) -> DataFrame:
    """Requests per service per day for the ``days`` days ending on ``date``,
    every service listed (zeros included), with ``ord`` 1 for the first day."""
    start, end = _days(date, days)
    data = (scope_usage(ip_rollup, "day", ip=ip, tokens_incl=tokens_incl, all_services=False)
            .where(in_range(start, end))
            .select("service_id", F.col("period_start_date").alias("_d"),
                    F.col("cnt_requests").alias("count")))
    grid = services.select("service_id", _day_ord(start, end).alias("_pos", "_d"))
    zeros = grid.select("service_id", "_d", F.lit(0).cast("bigint").alias("count"))
    counts = zeros.unionByName(data).groupBy("service_id", "_d").agg(F.sum("count").cast("bigint").alias("count"))
    return (counts.join(services.select("service_id", "name", "color"), "service_id")
            .select("name", "service_id", "color", F.to_date("_d").alias("day"),
                    (F.datediff(F.to_date("_d"), F.lit(start.date())) + 1).cast("int").alias("ord"),
                    "count"))


def color_hex(color: Column) -> Column:
    """'#' and six lower-case hex digits of an RGB integer."""
    return F.concat(F.lit("#"), F.lpad(F.lower(F.hex(color)), 6, "0"))


def service_summary(trailing: DataFrame, days: int = 28) -> DataFrame:
    """Per service: the ordered daily series with weekend flags, total, mean and colour."""
    entry = F.struct(F.col("day"), F.col("count"),
                     (F.dayofweek("day").isin(1, 7)).alias("weekend"))
    return (trailing.groupBy("service_id", "name", "color")
            .agg(F.sum("count").cast("bigint").alias("total"),
                 F.array_sort(F.collect_list(entry)).alias("series"))
            .select("name", "service_id", color_hex(F.col("color")).alias("color_hex"), "total",
                    (F.col("total") / F.lit(float(days))).alias("mean"), "series"))


def user_dashboards(endpoint_rollup: DataFrame, endpoints: DataFrame, services: DataFrame, date,
                    days: int = 28) -> DataFrame:
    """The trailing requests-per-service series of every user with credited
    traffic in the window, over the user's verified endpoints."""
    start, end = _days(date, days)
    rows = (endpoint_rollup.where((F.col("period_level") == "day") & in_range(start, end) & F.col("service_id").isNotNull())
            .join(verified_endpoints(endpoints), "endpoint_id")
            .groupBy("user_id", "service_id", F.col("period_start_date").alias("_d"))
            .agg(F.sum("cnt_requests").cast("bigint").alias("count")))
    # One row per user holds the days with usage (at most services times days);
    # the zeros between them are filled in from it and never shuffled.
    cell = F.when(F.col("user_id").isNotNull(), F.struct(F.struct("service_id", "_d"), "count"))
    users = (rows.groupBy("user_id").agg(F.map_from_entries(F.collect_list(cell)).alias("_used"), F.max("count").alias("_most"))
             .where("_most > 0"))
    ids = F.array(*[F.lit(i).cast("bigint") for i in service_ids(services)])
    out = (users.select("user_id", "_used", F.explode(ids).alias("service_id"))
           .select("*", F.explode(calendar(ts(start), ts(end), "day")).alias("_d"))
           .withColumn("count", F.coalesce(F.col("_used")[F.struct("service_id", "_d")], F.lit(0)).cast("bigint")))
    return out.select("user_id", "service_id", F.to_date("_d").alias("day"),
                      (F.datediff(F.to_date("_d"), F.lit(start.date())) + 1).cast("int").alias("ord"),
                      "count")


def daily_unique_clients(facts: DataFrame, services: DataFrame, first_day, last_day) -> DataFrame:
    """Per day (both ends included) and service: distinct client addresses
    (as written) and requests, zeros for empty cells."""
    lo = dt.date.fromisoformat(str(first_day)[:10])
    hi = dt.date.fromisoformat(str(last_day)[:10])
    data = (facts.where((F.col("log_date") >= F.lit(lo)) & (F.col("log_date") <= F.lit(hi)))
            .groupBy(F.col("log_date").alias("day"), "service_id")
            .agg(F.count_distinct("remote_addr").alias("uniq"), F.count(F.lit(1)).alias("count")))
    grid = services.select("service_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    zeros = grid.select("day", "service_id", F.lit(0).cast("bigint").alias("uniq"),
                        F.lit(0).cast("bigint").alias("count"))
    return (zeros.unionByName(data.join(services.select("service_id"), "service_id", "left_semi")
                              .select("day", "service_id", "uniq", "count"))
            .groupBy("day", "service_id")
            .agg(F.sum("uniq").cast("bigint").alias("uniq"), F.sum("count").cast("bigint").alias("count")))


def approx_unique_clients(facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct addresses per month and service, and per month over
    all services (service_id NULL), with exact request counts.

    HyperLogLog sketches (``hll_sketch_agg``) are built per group with
    partial aggregation, so no task sees all addresses of a hot group.
    With lg_config_k 14 the relative standard error is about 0.8%.
    """
    month = period_start(F.col("time_local"), "month").alias("period_start_date")
    g = facts.select(month, "service_id", "remote_addr")
    grouped = g.groupingSets([["period_start_date", "service_id"], ["period_start_date"]],
                             "period_start_date", "service_id").agg(
        F.hll_sketch_agg("remote_addr", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("requests"))
    return grouped.select("period_start_date", "service_id",
                          F.hll_sketch_estimate("_sketch").cast("double").alias("uniq_estimate"),
                          "requests")


def month_counts_by_day(facts: DataFrame, services: DataFrame, date) -> DataFrame:
    """Requests per service and day of month in ``date``'s month; empty cells absent."""
    _, start, end = parse_period(str(date)[:7])
    data = (facts.where((F.col("time_local") >= ts(start)) & (F.col("time_local") < ts(end)))
            .groupBy("service_id", F.dayofmonth("time_local").alias("day"))
            .agg(F.count(F.lit(1)).alias("count")))
    return data.join(services.select("service_id", "name"), "service_id").select(
        "service_id", "name", F.col("day").cast("int").alias("day"), "count")


def user_month_counts_by_day(facts: DataFrame, endpoints: DataFrame, services: DataFrame,
                             date) -> DataFrame:
    """Per user, requests per service and day of month over the addresses of
    the user's verified endpoints; a request counts once per user.

    Requests are first summed per (address, service, day), so the join to
    users sees one row per cell and a hot address costs nothing extra.
    """
    _, start, end = parse_period(str(date)[:7])
    cells = (facts.where((F.col("time_local") >= ts(start)) & (F.col("time_local") < ts(end)))
             .groupBy(F.col("remote_addr").alias("ip"), "service_id",
                      F.dayofmonth("time_local").alias("day"))
             .agg(F.count(F.lit(1)).alias("count")))
    owners = endpoints.where(F.col("is_verified")).select("user_id", "ip").distinct()
    per_user = (cells.join(owners, "ip").groupBy("user_id", "service_id", "day")
                .agg(F.sum("count").cast("bigint").alias("count")))
    return per_user.join(services.select("service_id", "name"), "service_id").select(
        "user_id", "service_id", "name", F.col("day").cast("int").alias("day"), "count")


def ip_lifetime_totals(ip_rollup: DataFrame, tokens_incl: bool = False) -> DataFrame:
    """Lifetime requests and units per address from year rows, plus the NULL-address grand total."""
    rows = ip_rollup.where((F.col("period_level") == "year") & F.col("service_id").isNull()
                           & (F.col("token_used") == F.lit(tokens_incl)))
    return rows.groupBy("ip").agg(F.sum("cnt_requests").cast("bigint").alias("requests"),
                                  F.sum("cnt_units").cast("bigint").alias("units"),
                                  F.min("period_start_date").alias("start_date"),
                                  F.max("period_end_date").alias("end_date"))


def rank_by_usage(totals: DataFrame, limit: int | None = 20) -> DataFrame:
    """Addresses by units, then requests (both descending), then address; top ``limit``."""
    ordered = totals.where(F.col("ip").isNotNull()).orderBy(
        F.col("units").desc(), F.col("requests").desc(), F.col("ip").asc())
    top = ordered.limit(limit) if limit is not None else ordered
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("units").desc(), F.col("requests").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "units", "requests")


def recent_ip_usage(ip_rollup: DataFrame, as_of, tokens_incl: bool = False) -> DataFrame:
    """Per address: requests and units of the latest month slot and the two
    before it, side by side, in one aggregation (no self joins)."""
    a = ts(as_of)
    one = step("month")
    m0 = F.col("period_start_date") >= a - one
    m1 = (F.col("period_start_date") >= a - one - one) & (F.col("period_start_date") < a - one)
    m2 = (F.col("period_start_date") >= a - one - one - one) & (F.col("period_start_date") < a - one - one)
    rows = scope_usage(ip_rollup, "month", tokens_incl=tokens_incl, all_ips=False).where(m0 | m1 | m2)

    def s(slot, col):
        return F.sum(F.when(slot, F.col(col))).cast("bigint")

    agg = rows.groupBy("ip").agg(
        s(m0, "cnt_requests").alias("requests_m0"), s(m0, "cnt_units").alias("units_m0"),
        s(m1, "cnt_requests").alias("requests_m1"), s(m1, "cnt_units").alias("units_m1"),
        s(m2, "cnt_requests").alias("requests_m2"), s(m2, "cnt_units").alias("units_m2"),
        F.min(F.when(m2, F.col("period_start_date"))).alias("start_date"),
        F.max(F.when(m0, F.col("period_end_date"))).alias("end_date"))
    z = F.lit(0)
    return agg.select(
        "ip", "requests_m0", "units_m0", "requests_m1", "units_m1", "requests_m2", "units_m2",
        (F.coalesce("requests_m0", z) + F.coalesce("requests_m1", z) + F.coalesce("requests_m2", z))
        .cast("bigint").alias("total_requests"),
        (F.coalesce("units_m0", z) + F.coalesce("units_m1", z) + F.coalesce("units_m2", z))
        .cast("bigint").alias("total_units"),
        "start_date", "end_date")


_PIVOT_MEASURES = {"units": "cnt_units", "requests": "cnt_requests", "bytes": "cnt_body_bytes_sent"}


def _heavy_slice(ip_rollup, start, end, measure, level, tokens_incl, service_id):
    if measure not in _PIVOT_MEASURES:
        raise ValueError(f"measure must be one of {sorted(_PIVOT_MEASURES)}")
    lo = period_start(ts(start), check_level(level))
    hi = period_start(ts(end), level)
    rows = scope_usage(ip_rollup, level, service_id=service_id, tokens_incl=tokens_incl, all_ips=False)
    return rows.where((F.col("period_start_date") >= lo) & (F.col("period_start_date") < hi)), lo, hi


def heavy_ips_long(ip_rollup: DataFrame, start, end, min_exist: int, measure: str = "units",
                   level: str = "day", tokens_incl: bool = False, service_id=None) -> DataFrame:
    """Addresses whose measure is strictly above ``min_exist`` in any bucket of
    [start, end), one row per address and bucket: the value (NULL when the
    address has no row) and the address total over the range."""
    rows, lo, hi = _heavy_slice(ip_rollup, start, end, measure, level, tokens_incl, service_id)
    value = F.col(_PIVOT_MEASURES[measure])
    cells = rows.select("ip", F.col("period_start_date").alias("_b"), value.alias("value"))
    heavy = (cells.groupBy("ip").agg(F.max("value").alias("_max"),
                                     F.sum("value").cast("bigint").alias("ip_sum"))
             .where(F.col("_max") > min_exist).select("ip", "ip_sum"))
    grid = heavy.select("ip", F.explode(calendar(lo, hi, level)).alias("_b"),
                        F.lit(None).cast("bigint").alias("value"))
    filled = (grid.select("ip", "_b", "value").unionByName(cells.join(heavy.select("ip"), "ip", "left_semi"))
              .groupBy("ip", "_b").agg(F.max("value").cast("bigint").alias("value")))
    return filled.join(heavy, "ip").select("ip", "_b", "value", "ip_sum")


def heavy_ips_daily_long(ip_rollup: DataFrame, start, end, min_exist: int) -> DataFrame:
    out = heavy_ips_long(ip_rollup, start, end, min_exist, "units", "day")
    return out.select("ip", F.to_date("_b").alias("day"), F.col("value").alias("units"), "ip_sum")


def bucket_labels(start, end, level: str) -> list[str]:
    """Column labels of the pivot: 'YYYY-MM' for months, 'YYYY-MM-DD' otherwise."""
    s = dt.datetime.fromisoformat(str(start)[:10])
    e = dt.datetime.fromisoformat(str(end)[:10])
    labels = []
    if level == "month":
        cur = dt.datetime(s.year, s.month, 1)
        while cur < e:
            labels.append(cur.strftime("%Y-%m"))
            cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    elif level == "day":
        cur = dt.datetime(s.year, s.month, s.day)
        while cur < e:
            labels.append(cur.strftime("%Y-%m-%d"))
            cur += dt.timedelta(days=1)
    else:
        raise ValueError("the pivot supports month and day buckets; use heavy_ips_long otherwise")
    return labels


def heavy_ips_pivot(ip_rollup: DataFrame, start, end, measure: str = "units", level: str = "month",
                    min_exist: int = 0, tokens_incl: bool = False, service_id=None) -> DataFrame:
    """Wide form of the heavy-address report: one column per bucket, missing
    cells NULL, and ``sum`` treating them as 0. Labels are passed to
    ``pivot`` so that empty buckets still get a column and no extra job runs."""
    rows, _, _ = _heavy_slice(ip_rollup, start, end, measure, level, tokens_incl, service_id)
    fmt = "yyyy-MM" if level == "month" else "yyyy-MM-dd"
    labels = bucket_labels(start, end, level)
    cells = rows.select("ip", F.date_format("period_start_date", fmt).alias("_label"),
                        F.col(_PIVOT_MEASURES[measure]).alias("value"))
    wide = cells.groupBy("ip").pivot("_label", labels).agg(F.sum("value").cast("bigint"))
    cols = [F.col(f"`{c}`") for c in labels]
    best = cols[0] if len(cols) == 1 else F.greatest(*cols)
    total = sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0))
    return wide.where(best > min_exist).select("ip", *cols, total.cast("bigint").alias("sum"))


def timeline_documents(timeline: DataFrame, key: str, period: str) -> DataFrame:
    """One JSON document per key: measure -> year [-> month [-> day]] -> {total: [...]}.

    Nesting goes as deep as the period: 'YYYY' nests its months under the
    year, 'YYYY-MM' its days under year and month, 'YYYY-MM-DD' its hours
    under year, month and day. ``timeline`` holds the period's series per
    key (as from ``user_usage_timelines``); entries are {"cnt", "interval"}
    in time order, zeros included.
    """
    level, start, _ = parse_period(period)
    path = {"month": [start.strftime("%Y")],
            "day": [start.strftime("%Y"), start.strftime("%m")],
            "hour": [start.strftime("%Y"), start.strftime("%m"), start.strftime("%d")]}[level]
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "hour": "yyyy-MM-dd'T'HH"}[level]
    label = F.date_format("interval", fmt)
    grouped = timeline.groupBy(key).agg(*[
        F.array_sort(F.collect_list(F.struct(F.col("interval").alias("_t"), label.alias("interval"),
                                             F.col(m).alias("cnt")))).alias(m)
        for m in TIMELINE_MEASURES])

    def nest(m: str) -> Column:
        entries = F.transform(F.col(m), lambda e: F.struct(e["cnt"].alias("cnt"), e["interval"].alias("interval")))
        node = F.struct(entries.alias("total"))
        for part in reversed(path):
            node = F.create_map(F.lit(part), node)
        return node

    doc = F.struct(*[nest(m).alias(m) for m in TIMELINE_MEASURES])
    return grouped.select(key, F.to_json(doc).alias("doc"))


def timeline_table(ip_rollup: DataFrame, services: DataFrame, period: str,
                   tokens_incl: bool = False) -> DataFrame:
    """Flat export form of a timeline: every service and 'all' per bucket."""
    level, start, end = parse_period(period)
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "hour": "yyyy-MM-dd'T'HH"}[level]
    rows = (ip_rollup.where((F.col("period_level") == level) & F.col("ip").isNull()
                            & (F.col("token_used") == F.lit(tokens_incl)))
            .where(in_range(start, end))
            .select("service_id", F.col("period_start_date").alias("interval"), *rollup_measures(ip_rollup)))
    keys = services.select("service_id").unionByName(
        services.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("service_id")))
    data = rows.join(keys.where(F.col("service_id").isNotNull()), "service_id", "left_semi").unionByName(
        rows.where(F.col("service_id").isNull()))
    filled = densify(data, keys, ["service_id"], start, end, level)
    names = services.select("service_id", "name")
    return (filled.join(names, "service_id", "left")
            .select(F.date_format("interval", fmt).alias("start"), "service_id",
                    F.coalesce(F.col("name"), F.when(F.col("service_id").isNull(), F.lit("all"))).alias("name"),
                    F.lit(period).alias("period"), *TIMELINE_MEASURES))


def zero_filled_daily_usage(ip_rollup: DataFrame, services: DataFrame, first_day, last_day,
                            tokens_incl: bool = True) -> DataFrame:
    """Daily measures of every service from ``first_day`` to ``last_day`` (both included)."""
    start = dt.datetime.fromisoformat(str(first_day)[:10])
    end = dt.datetime.fromisoformat(str(last_day)[:10]) + dt.timedelta(days=1)
    rows = (scope_usage(ip_rollup, "day", tokens_incl=tokens_incl, all_services=False)
            .where(in_range(start, end))
            .join(services.select("service_id"), "service_id", "left_semi")
            .select("service_id", F.col("period_start_date").alias("interval"), *rollup_measures(ip_rollup)))
    filled = densify(rows, services.select("service_id"), ["service_id"], start, end, "day")
    return filled.select(F.to_date("interval").alias("day"), "service_id", *TIMELINE_MEASURES)


def usage_of_range(rows: DataFrame, owners: list[str]) -> DataFrame:
    """Requests, units and bytes per owner from the rows of ``Store.usage_between``."""
    return rows.groupBy(*owners).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def billing_period_usage(endpoint_rollup: DataFrame, endpoints: DataFrame, hours: int = 720) -> DataFrame:
    """Usage per endpoint and billing period of ``hours`` hours, all services together.

    An endpoint's first period starts at the first full hour at or after its
    ``start_date``. Day rows answer for all days that lie in one period; only
    for days on which a period ends are hour rows needed.
    """
    hour = period_start(F.col("start_date"), "hour")
    first = F.when(hour < F.col("start_date"), period_end(hour, "hour")).otherwise(hour)
    anchors = endpoints.where("start_date IS NOT NULL").select("endpoint_id", first.alias("_first"))
    rows = endpoint_rollup.where("service_id IS NULL AND period_level IN ('day', 'hour')").join(anchors, "endpoint_id")
    day = F.col("period_start_date").cast("date").cast("timestamp_ntz")
    since = hours_between(F.col("_first"), day)
    # Nothing is credited before the first period.
    begins = F.greatest(F.floor(since / hours), F.lit(0))
    ends = F.floor((since + 23) / hours)
    number = F.when(F.col("period_level") == "day", begins).otherwise(
        F.floor(hours_between(F.col("_first"), F.col("period_start_date")) / hours))
    start = F.col("_first") + F.make_dt_interval(hours=(F.col("_number") * hours).cast("int"))
    return (rows.where((F.col("period_level") == "day") == (begins == ends)).withColumn("_number", number)
            .groupBy("endpoint_id", start.alias("period_start_date"))
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
            .select("endpoint_id", "period_start_date",
                    (F.col("period_start_date") + F.make_dt_interval(hours=F.lit(hours))).alias("period_end_date"), *MEASURES))
