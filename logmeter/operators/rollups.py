"""Calendar rollups of requests, units and bytes.

Everything is derived from one **hourly base**: requests summed per (hour,
address, service, token). The fan-out to four levels, two token flags and
the grouping sets of each rollup then applies to that base and not to raw
requests, and partial aggregation before every shuffle absorbs hot keys
such as a shared gateway address or the grand-total row.

NULL in a key column of a rollup means "all". ``token_used`` TRUE covers all
traffic and FALSE only tokenless traffic, so the two overlap and never add.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import LEVELS, check_level, level_buckets, period_end_of, period_start

MEASURES = ("cnt_requests", "cnt_units", "cnt_body_bytes_sent")
PERIOD_COLS = ("period_level", "period_start_date", "period_end_date")
IP_COLUMNS = PERIOD_COLS + ("ip", "service_id", "token_used") + MEASURES
IP_KEYS = ("period_level", "period_start_date", "ip", "service_id", "token_used")
ENDPOINT_COLUMNS = PERIOD_COLS + ("endpoint_id", "service_id") + MEASURES
ENDPOINT_KEYS = ("period_level", "period_start_date", "endpoint_id", "service_id")
TOKEN_COLUMNS = PERIOD_COLS + ("token_id", "service_id") + MEASURES
TOKEN_KEYS = ("period_level", "period_start_date", "token_id", "service_id")


def measure_sums(prefix: str = "") -> list[Column]:
    return [F.sum(f"{prefix}{m}").cast("bigint").alias(m) for m in MEASURES]


def hourly_usage(requests: DataFrame) -> DataFrame:
    """The hourly base: measures per (hour_start, ip, service_id, token_id)."""
    return (requests.groupBy(period_start(F.col("time_local"), "hour").alias("hour_start"),
                             F.col("remote_addr").alias("ip"), "service_id", "token_id")
            .agg(F.count(F.lit(1)).alias("cnt_requests"),
                 F.sum("unit").cast("bigint").alias("cnt_units"),
                 F.sum("body_bytes_sent").cast("bigint").alias("cnt_body_bytes_sent")))


def period_buckets(requests: DataFrame, levels=LEVELS) -> DataFrame:
    """Each request once per level, with its period bounds by wall clock."""
    out = requests.select("file_name", "line_number",
                          F.inline(level_buckets(F.col("time_local"), levels)))
    return out.select("file_name", "line_number", "period_level", "period_start_date",
                      period_end_of(F.col("period_level"), F.col("period_start_date")).alias("period_end_date"))


def _at_levels(hourly: DataFrame, levels=LEVELS) -> DataFrame:
    """Hourly rows repeated once per level with that level's period start."""
    return hourly.select("*", F.inline(level_buckets(F.col("hour_start"), levels)))


def _finish(grouped: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    out = grouped.withColumn("period_end_date",
                             period_end_of(F.col("period_level"), F.col("period_start_date")))
    return out.select(*columns)


IP_GROUPS = {"ip_service": ("ip", "service_id"), "ip": ("ip",), "service": ("service_id",), "all": ()}


def ip_rollup_from_hourly(hourly: DataFrame, levels=LEVELS, groups=tuple(IP_GROUPS),
                          token_flags=(True, False)) -> DataFrame:
    """The cube of (ip, service) per level and period, for all and for tokenless traffic.

    ``levels``, ``groups`` and ``token_flags`` select a slice of the cube for
    a report that needs only part of it (Catalyst cannot prune grouping
    sets by itself); the defaults give the whole rollup.
    """
    flags = []
    if True in token_flags:
        flags.append(F.lit(True))
    free = F.lit(False) if False in token_flags else None
    if free is not None and flags:
        flag_expr = F.when(F.col("token_id").isNull(), F.array(*flags, free)).otherwise(F.array(*flags))
        flagged = hourly.select("*", F.explode(flag_expr).alias("token_used"))
    elif free is not None:
        flagged = hourly.where(F.col("token_id").isNull()).withColumn("token_used", free)
    else:
        flagged = hourly.withColumn("token_used", F.lit(True))
    leveled = _at_levels(flagged, levels)
    base = ["period_level", "period_start_date", "token_used"]
    sets = [base + list(IP_GROUPS[g]) for g in groups]
    grouped = leveled.groupingSets(sets, *base, "ip", "service_id").agg(*measure_sums())
    return _finish(grouped, IP_COLUMNS)


def _sum_by_period(hours: DataFrame, owner: str, levels, sums: list[Column], apart: tuple[str, ...] = ()) -> DataFrame:
    """Hour rows summed per level, period, ``owner`` and service, and over all services (``_all_services``).

    The sums lie together by period, so a table can be written from them
    without a further shuffle. One shuffle by ranges of date and owner serves
    hours and days: a large day is split over several tasks, and levels and
    subtotals are formed after it. Months and years are summed from days,
    which a second shuffle places by ranges of year and owner. ``apart``
    names columns whose values are summed separately.
    """
    tasks = int(hours.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    services = F.inline(F.array(F.struct(F.col("service_id").alias("_service"), F.lit(False).alias("_all_services")),
                                F.struct(F.lit(None).cast("bigint").alias("_service"), F.lit(True).alias("_all_services"))))

    def summed(rows: DataFrame, some: list[str]) -> DataFrame:
        leveled = _at_levels(rows, some).drop("hour_start").select("*", services).drop("service_id")
        return (leveled.groupBy("_near", owner, *apart, "period_level", "period_start_date", "_service", "_all_services")
                .agg(*sums).drop("_near"))

    placed = hours.withColumn("_near", F.to_date("hour_start")).repartitionByRange(tasks, "_near", owner)
    parts = []
    if fine := [level for level in levels if level in ("hour", "day")]:
        parts.append(summed(placed, fine))
    if coarse := [level for level in levels if level not in fine]:
        keys = [F.col(c) for c in placed.columns if c not in ("hour_start", *MEASURES)]
        days = placed.groupBy(*keys, period_start(F.col("hour_start"), "day").alias("hour_start")).agg(*measure_sums())
        parts.append(summed(days.withColumn("_near", F.year("hour_start")).repartitionByRange("_near", owner), coarse))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("_service", "service_id")


def stored_ip_rollup(hourly: DataFrame, levels=LEVELS) -> DataFrame:
    """The whole address rollup, its rows already lying together by period.

    The rows equal those of ``ip_rollup_from_hourly``. The tokenless rows are
    formed after the shuffles; the totals over all addresses are summed up
    beforehand and are few.
    """
    hours = hourly.select("hour_start", "ip", "service_id", F.col("token_id").isNull().alias("_free"), *MEASURES)
    totals = hours.groupBy("hour_start", "service_id", "_free").agg(*measure_sums())
    both = hours.withColumn("_all_ips", F.lit(False)).unionByName(
        totals.withColumns({"ip": F.lit(None).cast("string"), "_all_ips": F.lit(True)}))
    tokenless = [F.sum(F.when(F.col("_free"), F.col(m))).cast("bigint").alias(f"free_{m}") for m in MEASURES]
    grouped = _sum_by_period(both, "ip", levels, measure_sums() + tokenless, ("_all_ips",))
    flags = F.inline(F.array(*[F.struct(F.lit(flag).alias("token_used"), *[F.col(f"{prefix}{m}").alias(m) for m in MEASURES])
                               for flag, prefix in ((True, ""), (False, "free_"))]))
    rows = grouped.select("period_level", "period_start_date", "ip", "service_id", flags)
    return _finish(rows.where(F.col("cnt_requests").isNotNull()), IP_COLUMNS)


def ip_rollup(requests: DataFrame, levels=LEVELS) -> DataFrame:
    return stored_ip_rollup(hourly_usage(requests), levels)


def endpoint_credits(hourly: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Tokenless hourly usage credited to each active endpoint on its address.

    An endpoint earns the hours that start at or after its ``start_date``;
    one without a start date earns nothing. A shared address credits every
    endpoint on it in full. Accepts the hourly base or the hour rows of an
    address rollup (tokenless, per ip and service).
    """
    e = (endpoints.where(F.col("is_active") & F.col("start_date").isNotNull())
         .select("endpoint_id", F.col("ip").alias("_ip"), "start_date"))
    h = hourly.where(F.col("token_id").isNull()) if "token_id" in hourly.columns else hourly
    joined = h.join(e, (h["ip"] == e["_ip"]) & (e["start_date"] <= h["hour_start"]))
    return joined.select("hour_start", "endpoint_id", "service_id", *MEASURES)


def endpoint_rollup_from_credits(credits: DataFrame, levels=LEVELS) -> DataFrame:
    leveled = _at_levels(credits, levels)
    base = ["period_level", "period_start_date", "endpoint_id"]
    grouped = leveled.groupingSets([base + ["service_id"], base], *base, "service_id").agg(
        *measure_sums())
    return _finish(grouped, ENDPOINT_COLUMNS)


def endpoint_rollup(hourly: DataFrame, endpoints: DataFrame, levels=LEVELS) -> DataFrame:
    """Measures per endpoint and period, per service and with the NULL subtotal."""
    return endpoint_rollup_from_credits(endpoint_credits(hourly, endpoints), levels)


def stored_endpoint_rollup(hourly: DataFrame, endpoints: DataFrame, levels=LEVELS) -> DataFrame:
    """The rows of ``endpoint_rollup``, lying together by period."""
    return _finish(_sum_by_period(endpoint_credits(hourly, endpoints), "endpoint_id", levels, measure_sums()), ENDPOINT_COLUMNS)


def ip_hours_as_hourly(ip_rollup_rows: DataFrame) -> DataFrame:
    """Tokenless (ip, service) hour rows of an address rollup, shaped like the hourly base."""
    return (ip_rollup_rows.where((F.col("period_level") == "hour") & ~F.col("token_used")
                                 & F.col("ip").isNotNull() & F.col("service_id").isNotNull())
            .select(F.col("period_start_date").alias("hour_start"), "ip", "service_id", *MEASURES))


def token_rollup(hourly: DataFrame, levels=LEVELS) -> DataFrame:
    """Measures per valid token and period over all addresses, per service and in total."""
    leveled = _at_levels(hourly.where(F.col("token_id").isNotNull()), levels)
    base = ["period_level", "period_start_date", "token_id"]
    grouped = leveled.groupingSets([base + ["service_id"], base], *base, "service_id").agg(
        *measure_sums())
    return _finish(grouped, TOKEN_COLUMNS)


def stored_token_rollup(hourly: DataFrame, levels=LEVELS) -> DataFrame:
    """The rows of ``token_rollup``, lying together by period."""
    hours = hourly.where(F.col("token_id").isNotNull()).select("hour_start", "token_id", "service_id", *MEASURES)
    return _finish(_sum_by_period(hours, "token_id", levels, measure_sums()), TOKEN_COLUMNS)


def coarsen(rollup: DataFrame, owner_cols: tuple[str, ...], source: str = "day",
            target: str = "month", placed: bool = False) -> DataFrame:
    """Sum ``source``-level rows into ``target``-level rows; NULL keys group together.

    With ``placed`` the sums lie together by period, ready to be stored."""
    check_level(source), check_level(target)
    start = period_start(F.col("period_start_date"), target)
    keys = ["period_start_date", *owner_cols]
    rows = rollup.where(F.col("period_level") == source).select(start.alias("period_start_date"), *owner_cols, *MEASURES)
    if placed:
        rows = rows.repartitionByRange(*keys)
    grouped = rows.groupBy(*keys).agg(*measure_sums()).withColumn("period_level", F.lit(target))
    return grouped.withColumn("period_end_date",
                              period_end_of(F.col("period_level"), F.col("period_start_date")))


def merge_rollup(stored: DataFrame, delta: DataFrame, keys=IP_KEYS) -> DataFrame:
    """Additive upsert: add measures where keys match (NULL matches NULL), insert the rest."""
    both = stored.select(*stored.columns).unionByName(delta.select(*stored.columns))
    others = [c for c in stored.columns if c not in keys and c not in MEASURES]
    return (both.groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in others], *measure_sums())
            .select(*stored.columns))


def touched_periods(requests: DataFrame, levels=LEVELS) -> DataFrame:
    """Distinct (period_level, period_start_date) holding any of ``requests``."""
    return (requests.select(F.inline(level_buckets(F.col("time_local"), levels)))
            .distinct())


def replace_periods(stored: DataFrame, fresh: DataFrame, periods: DataFrame) -> DataFrame:
    """Stored rows outside ``periods`` plus ``fresh`` rows: rows of a touched
    period are replaced as a whole, all other rows are kept as stored."""
    keep = stored.join(periods, ["period_level", "period_start_date"], "left_anti")
    return keep.unionByName(fresh.select(*stored.columns))


def high_water_mark(ip_rollup_rows: DataFrame) -> DataFrame:
    """First day to import (latest day-row end) and last day held (latest day-row start)."""
    return (ip_rollup_rows.where(F.col("period_level") == "day")
            .agg(F.max("period_end_date").alias("first_day_to_import"),
                 F.max("period_start_date").alias("last_day_held")))


def prune_orphans(rollup: DataFrame, removed: DataFrame, key: str = "service_id") -> DataFrame:
    """Drop rows of removed keys; subtotal rows (NULL key) stay, measures unchanged."""
    gone = removed.select(key).where(F.col(key).isNotNull()).distinct()
    return rollup.join(gone, key, "left_anti").select(*rollup.columns)
