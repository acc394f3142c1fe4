"""Named reports and jobs over one folder of input tables.

Each function takes a session and the folder holding the input tables
(``log_lines``, ``services``, ``tokens``, ``endpoints``, ``users``, ...)
and returns a DataFrame. Report parameters (dates, periods, thresholds) are
keyword arguments; their defaults are the ones the dashboards use for the
bundled data span (late 2023 to early April 2024). Jobs that write tables
write into a fresh folder below the shared root (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution as AT
from ..operators import audit as AU
from ..operators import billing as B
from ..operators import clients as CL
from ..operators import dimensions as D
from ..operators import facts as FX
from ..operators import files as FL
from ..operators import parse as P
from ..operators import quality as Q
from ..operators import reports as RP
from ..operators import rollups as R
from ..functions.periods import calendar, ntz_literal, period_end
from ..operators.classify import load_rules
from ..session import fresh_folder
from ..sources.store import Store
from ..sources.tables import Tables
from . import jobs


class Context:
    """Input tables of one folder plus the derived frames most reports share."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self._rules = None

    @property
    def rules(self):
        if self._rules is None:
            self._rules = load_rules(self.t.services)
        return self._rules

    def facts(self) -> DataFrame:
        return FX.accepted_requests(self.t.log_lines, self.rules, self.t.tokens)

    def measures(self) -> DataFrame:
        return FX.request_measures(self.t.log_lines, self.rules, self.t.tokens)

    def hourly(self) -> DataFrame:
        return R.hourly_usage(self.measures())

    def ip_rollup(self, levels=R.LEVELS, groups=tuple(R.IP_GROUPS), token_flags=(True, False)) -> DataFrame:
        """The address rollup, or only the slice a report reads."""
        return R.ip_rollup_from_hourly(self.hourly(), levels, groups, token_flags)

    def endpoint_rollup(self, levels=R.LEVELS) -> DataFrame:
        return R.endpoint_rollup(self.hourly(), self.t.endpoints, levels)

    def token_rollup(self, levels=R.LEVELS) -> DataFrame:
        return R.token_rollup(self.hourly(), levels)

    def store(self, name: str) -> Store:
        return Store(self.spark, fresh_folder(self.spark, name))


# -- parsing, facts and rejects ----------------------------------------------

def unwrap_repeated_lines(spark, tables_dir):
    return P.unwrap_repeated(Tables(spark, tables_dir).log_lines)


def parse_log_lines(spark, tables_dir):
    return P.parse_log_lines(Tables(spark, tables_dir).log_lines)


def parse_log_lines_strict(spark, tables_dir):
    parsed = P.parse_log_lines(Tables(spark, tables_dir).log_lines, strict=True)
    return parsed.select("file_name", "line_number", "remote_addr", "time_local", "request", "status",
                         "body_bytes_sent", "unit", "token", "reject_reason")


def extract_billing_fields(spark, tables_dir):
    return P.extract_billing(Tables(spark, tables_dir).log_lines)


def classify_requests(spark, tables_dir):
    c = Context(spark, tables_dir)
    return FX.classified_requests(c.t.log_lines, c.rules)


def resolve_tokens(spark, tables_dir):
    c = Context(spark, tables_dir)
    return FX.resolved_tokens(c.t.log_lines, c.rules, c.t.tokens)


def accepted_requests(spark, tables_dir):
    """Writes the fact table (by log_date) and the rejects, returns the facts."""
    c = Context(spark, tables_dir)
    store = c.store("facts")
    store.write_facts(c.facts())
    store.write_rejects(FX.rejected_lines(c.t.log_lines, c.rules))
    return store.facts()


def quarantine_rejected_lines(spark, tables_dir):
    c = Context(spark, tables_dir)
    store = c.store("rejects")
    store.write_rejects(FX.rejected_lines(c.t.log_lines, c.rules))
    return store.rejects().drop("log_date")


def reject_reason_counts(spark, tables_dir):
    c = Context(spark, tables_dir)
    return FX.reject_reason_counts(c.t.log_lines, c.rules)


def fingerprint_log_lines(spark, tables_dir):
    return FX.fingerprint_lines(Tables(spark, tables_dir).log_lines)


def file_manifest(spark, tables_dir):
    c = Context(spark, tables_dir)
    return FX.file_manifest(c.t.log_lines, c.measures())


def bulk_import_logs(spark, tables_dir):
    c = Context(spark, tables_dir)
    return jobs.bulk_import(c.t.log_lines, c.rules, c.t.tokens, c.t.endpoints, c.store("bulk"))


# -- import bookkeeping ------------------------------------------------------

def log_file_order(spark, tables_dir, mark=dt.datetime(2024, 3, 25)):
    return FL.log_file_order(Tables(spark, tables_dir).log_lines, mark)


def import_status_report(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return FL.import_status_report(t.log_lines, t.import_manifest)


def new_log_files(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return FL.new_log_files(t.log_lines, t.import_manifest)


def resume_growing_files(spark, tables_dir):
    """Imports the unread lines and writes the advanced manifest; returns the new facts."""
    c = Context(spark, tables_dir)
    new_lines = FL.unread_lines(c.t.log_lines, c.t.import_manifest)
    store = c.store("resume")
    store.write_facts(FX.accepted_requests(new_lines, c.rules, c.t.tokens))
    new_facts = store.facts()
    store.write_manifest(FL.advance_manifest(c.t.import_manifest, c.t.log_lines, new_facts))
    return new_facts.select("file_name", "line_number", "service_id", "unit", "token_id")


def select_new_complete_days(spark, tables_dir, mark=dt.date(2024, 3, 25), today=dt.date(2024, 4, 9)):
    return FL.select_new_complete_days(Tables(spark, tables_dir).log_lines, mark, today)


def split_logs_by_day(spark, tables_dir):
    """Writes one text folder per log date (undated lines aside); returns the dated lines."""
    from ..sources.logs import write_lines_by_day
    t = Tables(spark, tables_dir)
    folder = fresh_folder(spark, "by-day")
    write_lines_by_day(t.log_lines, folder)
    return FL.split_logs_by_day(t.log_lines)


# -- rollups -------------------------------------------------------------------

def period_buckets(spark, tables_dir):
    return R.period_buckets(Context(spark, tables_dir).measures())


def _stored(c: Context, name: str, rows: DataFrame) -> DataFrame:
    store = c.store(name)
    store.write_rollup(name, rows)
    return store.rollup(name)


def ip_rollup(spark, tables_dir):
    c = Context(spark, tables_dir)
    return _stored(c, "ip_rollup", c.ip_rollup())


def endpoint_attribution(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AT.endpoint_attribution(c.measures(), c.t.endpoints)


def endpoint_rollup(spark, tables_dir):
    c = Context(spark, tables_dir)
    return _stored(c, "endpoint_rollup", c.endpoint_rollup())


def token_rollup(spark, tables_dir):
    c = Context(spark, tables_dir)
    return _stored(c, "token_rollup", c.token_rollup())


def coarsen_day_to_month(spark, tables_dir):
    c = Context(spark, tables_dir)
    hourly = c.hourly()
    ep = R.coarsen(R.endpoint_rollup(hourly, c.t.endpoints, ("hour", "day")), ("endpoint_id", "service_id"))
    tk = R.coarsen(R.token_rollup(hourly, ("hour", "day")), ("token_id", "service_id"))
    cols = ["owner_kind", "owner_id", "service_id", "period_start_date", "period_end_date",
            "cnt_requests", "cnt_units", "cnt_body_bytes_sent"]
    return (ep.select(F.lit("endpoint").alias("owner_kind"), F.col("endpoint_id").alias("owner_id"), "*")
            .select(*cols)
            .unionByName(tk.select(F.lit("token").alias("owner_kind"), F.col("token_id").alias("owner_id"), "*")
                         .select(*cols)))


def verified_endpoint_usage(spark, tables_dir):
    c = Context(spark, tables_dir)
    return RP.verified_endpoint_usage(c.endpoint_rollup(("month",)), c.t.endpoints)


def rollup_consistency_check(spark, tables_dir):
    """Each rollup is read by several checks, so each is materialized once
    (reliable checkpoint) instead of being recomputed per check."""
    c = Context(spark, tables_dir)
    hourly = c.hourly().checkpoint(eager=True)
    ip = R.stored_ip_rollup(hourly).checkpoint(eager=True)
    ep = R.endpoint_rollup(hourly, c.t.endpoints).checkpoint(eager=True)
    tk = R.token_rollup(hourly).checkpoint(eager=True)
    return Q.rollup_consistency(ip, ep, tk, c.t.endpoints)


# -- reports -------------------------------------------------------------------

def usage_timeline(spark, tables_dir, periods=("2024", "2024-02", "2024-03-31")):
    c = Context(spark, tables_dir)
    levels = tuple(sorted({RP.parse_period(p)[0] for p in periods}))
    rollup = c.ip_rollup(levels, ("all",), (False,))
    out = None
    for p in periods:
        part = RP.usage_timeline(rollup, p)
        out = part if out is None else out.unionByName(part)
    return out


def user_usage_timelines(spark, tables_dir, month="2024-02"):
    c = Context(spark, tables_dir)
    return RP.user_usage_timelines(c.endpoint_rollup(("day",)), c.t.endpoints, c.t.users, month)


def ip_usage_timeline(spark, tables_dir, month="2024-02"):
    return RP.ip_usage_timeline(Context(spark, tables_dir).ip_rollup(("day",), ("ip",), (False,)), month)


def token_usage_timeline(spark, tables_dir, year="2024"):
    c = Context(spark, tables_dir)
    return RP.token_usage_timeline(c.token_rollup(("month",)), c.t.tokens, year)


def endpoint_usage_timeline(spark, tables_dir, month="2024-02"):
    c = Context(spark, tables_dir)
    return RP.endpoint_usage_timeline(c.endpoint_rollup(("day",)), c.t.endpoints, month)


def trailing_service_counts(spark, tables_dir, date="2024-02-29", days=28):
    c = Context(spark, tables_dir)
    return RP.trailing_service_counts(c.ip_rollup(("day",), ("service",), (True,)), c.t.services, date, days)


def service_summary(spark, tables_dir, date="2024-02-29", days=28):
    return RP.service_summary(trailing_service_counts(spark, tables_dir, date, days), days)


def user_dashboards(spark, tables_dir, date="2024-02-29", days=28):
    c = Context(spark, tables_dir)
    return RP.user_dashboards(c.endpoint_rollup(("day",)), c.t.endpoints, c.t.services, date, days)


def daily_unique_clients(spark, tables_dir, first_day="2024-02-01", last_day="2024-02-29"):
    c = Context(spark, tables_dir)
    return RP.daily_unique_clients(c.measures(), c.t.services, first_day, last_day)


def approx_unique_clients(spark, tables_dir):
    return RP.approx_unique_clients(Context(spark, tables_dir).measures())


def month_counts_by_day(spark, tables_dir, date="2024-02-15"):
    c = Context(spark, tables_dir)
    return RP.month_counts_by_day(c.measures(), c.t.services, date)


def user_month_counts_by_day(spark, tables_dir, date="2024-02-15"):
    c = Context(spark, tables_dir)
    return RP.user_month_counts_by_day(c.measures(), c.t.endpoints, c.t.services, date)


def ip_lifetime_totals(spark, tables_dir):
    return RP.ip_lifetime_totals(Context(spark, tables_dir).ip_rollup(("year",), ("ip", "all"), (False,)))


def recent_ip_usage(spark, tables_dir, as_of=dt.datetime(2024, 4, 1)):
    return RP.recent_ip_usage(Context(spark, tables_dir).ip_rollup(("month",), ("ip",), (False,)), as_of)


def top_ips_by_units(spark, tables_dir, limit=20):
    return RP.rank_by_usage(ip_lifetime_totals(spark, tables_dir), limit)


def heavy_ips_daily_long(spark, tables_dir, start="2024-01-01", end="2024-04-01", min_exist=20000):
    rollup = Context(spark, tables_dir).ip_rollup(("day",), ("ip",), (False,))
    return RP.heavy_ips_daily_long(rollup, start, end, min_exist)


def heavy_ips_pivot(spark, tables_dir, start="2024-01-01", end="2024-04-01", min_exist=8000):
    rollup = Context(spark, tables_dir).ip_rollup(("month",), ("ip",), (False,))
    return RP.heavy_ips_pivot(rollup, start, end, "units", "month", min_exist)


def timeline_documents(spark, tables_dir, month="2024-02"):
    return RP.timeline_documents(user_usage_timelines(spark, tables_dir, month), "user_id", month)


def timeline_table(spark, tables_dir, period="2024-02"):
    c = Context(spark, tables_dir)
    level = RP.parse_period(period)[0]
    return RP.timeline_table(c.ip_rollup((level,), ("service", "all"), (False,)), c.t.services, period)


def zero_filled_daily_usage(spark, tables_dir):
    c = Context(spark, tables_dir)
    rollup = c.ip_rollup(("day",), ("service", "all"), (True,))
    span = (rollup.where((F.col("period_level") == "day") & F.col("ip").isNull() & F.col("service_id").isNull()
                         & F.col("token_used"))
            .agg(F.min("period_start_date"), F.max("period_start_date")).first())
    if span[0] is None:
        return RP.zero_filled_daily_usage(rollup, c.t.services.limit(0), "2000-01-01", "2000-01-01")
    return RP.zero_filled_daily_usage(rollup, c.t.services, span[0], span[1])


# -- dimensions ----------------------------------------------------------------

def price_list(spark, tables_dir, as_of=dt.datetime(2024, 3, 15)):
    t = Tables(spark, tables_dir)
    return D.price_list(t.pricing, t.services, t.users, as_of)


def price_conflicts(spark, tables_dir):
    return D.price_conflicts(Tables(spark, tables_dir).pricing)


def split_prices(spark, tables_dir):
    """Writes the new price table and the rejected changes; returns the prices."""
    t = Tables(spark, tables_dir)
    prices, rejected = D.split_prices(t.pricing, t.price_changes)
    folder = fresh_folder(spark, "prices")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected_changes")
    prices.write.mode("overwrite").parquet(f"{folder}/pricing")
    return spark.read.parquet(f"{folder}/pricing")


def seed_services(spark, tables_dir):
    """Writes the services table with the added rules; returns the added rows."""
    t = Tables(spark, tables_dir)
    added = D.seed_services(t.services, t.service_config)
    folder = fresh_folder(spark, "services")
    added.write.mode("overwrite").parquet(f"{folder}/added")
    added = spark.read.parquet(f"{folder}/added")
    t.services.select("service_id", "name", "prefix", "description", "color").unionByName(added) \
        .write.mode("overwrite").parquet(f"{folder}/services")
    return added


def apply_user_updates(spark, tables_dir):
    t = Tables(spark, tables_dir)
    folder = fresh_folder(spark, "users")
    D.apply_user_updates(t.users, t.user_updates).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def constraint_violations(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return D.constraint_violations(t.users, t.endpoints, t.tokens, t.services, t.pricing, t.user_logs)


def last_login(spark, tables_dir):
    return D.last_login(Tables(spark, tables_dir).user_logs)


def user_directory(spark, tables_dir):
    return D.user_directory(Tables(spark, tables_dir).users)


def user_endpoints_and_tokens(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return D.user_endpoints_and_tokens(t.users, t.endpoints, t.tokens)


def invalid_service_rules(spark, tables_dir):
    """Service rules whose pattern does not compile (they never match)."""
    from ..operators.classify import invalid_rules
    return invalid_rules(Tables(spark, tables_dir).services)


# -- charging and corrections ------------------------------------------------

def monthly_charges(spark, tables_dir):
    """Writes the billing table (by month) and returns it."""
    c = Context(spark, tables_dir)
    path = fresh_folder(spark, "charges")
    charges = B.monthly_charges(c.measures(), c.t.endpoints, c.t.tokens, c.t.pricing, c.t.users)
    (charges.withColumn("month", F.date_format("period_start_date", "yyyy-MM")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(path))
    return spark.read.parquet(path).drop("month")


def price_change_impact(spark, tables_dir):
    """Monthly bills now and after the requested price changes."""
    c = Context(spark, tables_dir)
    measures = c.measures().checkpoint()  # both bills charge the same requests
    prices, _ = D.split_prices(c.t.pricing, c.t.price_changes)
    now, changed = (B.monthly_charges(measures, c.t.endpoints, c.t.tokens, p, c.t.users)
                    for p in (c.t.pricing, B.changed_price_list(prices)))
    return B.price_change_impact(now, changed)


def account_snapshots(spark, tables_dir, times=tuple(dt.datetime(2024, month, 1) for month in (1, 2, 3, 4))):
    """All accounts as they stood at the start of each month."""
    t = Tables(spark, tables_dir)
    return D.account_snapshots(t.users, t.user_updates, t.endpoints, t.tokens, t.pricing, list(times))


def attribution_coverage(spark, tables_dir):
    c = Context(spark, tables_dir)
    return B.attribution_coverage(c.measures(), c.t.endpoints)


def unclaimed_request_paths(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AU.unclaimed_request_paths(c.t.log_lines, c.rules)


def invalid_token_usage(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AU.invalid_token_usage(c.t.log_lines, c.rules, c.t.tokens)


def file_overlap_days(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AU.file_overlap_days(c.t.log_lines, c.rules)


def token_usage_by_service(spark, tables_dir, month=dt.date(2024, 2, 1)):
    """Daily requests of every token and service over a month, zero-filled."""
    c = Context(spark, tables_dir)
    start = ntz_literal(month)
    end = period_end(start, "month")
    services = F.array(*[F.lit(r.service_id) for r in c.t.services.select("service_id").distinct().collect()])
    used = (c.token_rollup(("day",))
            .where(F.col("service_id").isNotNull() & (F.col("period_start_date") >= start) & (F.col("period_start_date") < end))
            .select("token_id", "service_id", F.to_date("period_start_date").alias("day"), "cnt_requests"))
    every = (c.t.tokens.select("token_id", F.explode(services.cast("array<bigint>")).alias("service_id"))
             .select("*", F.explode(calendar(start, end, "day")).alias("_day"))
             .select("token_id", "service_id", F.to_date("_day").alias("day")))
    return every.join(used, ["token_id", "service_id", "day"], "left").select(
        "token_id", "service_id", "day", F.coalesce("cnt_requests", F.lit(0)).cast("bigint").alias("requests"))


def billing_period_usage(spark, tables_dir):
    """Usage per endpoint and billing period of 30 days, from the stored endpoint rollup."""
    c = Context(spark, tables_dir)
    return RP.billing_period_usage(_stored(c, "endpoint_rollup", c.endpoint_rollup(("hour", "day"))), c.t.endpoints)


def client_usage_between(spark, tables_dir, start=dt.datetime(2023, 12, 30, 7), end=dt.datetime(2024, 3, 3, 18)):
    """Usage per client address in a range of any hours, from as few stored periods as make it up."""
    c = Context(spark, tables_dir)
    store = c.store("ip_rollup")
    store.write_rollup("ip_rollup", c.ip_rollup())
    rows = store.usage_between("ip_rollup", start, end).where("ip IS NOT NULL AND service_id IS NULL AND token_used")
    return RP.usage_of_range(rows, ["ip"])


def trailing_active_clients(spark, tables_dir, days=28):
    """Writes the daily client sketches; returns the clients of the days up to each date."""
    c = Context(spark, tables_dir)
    path = fresh_folder(spark, "client-sketches")
    CL.daily_client_sketches(c.measures()).write.parquet(path)
    return CL.active_clients(spark.read.parquet(path), days)


def service_error_rates(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AU.service_error_rates(c.t.log_lines, c.rules)


def hidden_service_rules(spark, tables_dir):
    c = Context(spark, tables_dir)
    return AU.hidden_service_rules(c.t.log_lines, c.rules)
