"""Reports that show what to correct: missing rules, useless tokens and late log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..sources.logs import spread_lines
from .classify import as_rules
from .facts import classified_requests, line_outcomes
from .parse import distinct_lines, parse_access_log
from .rule_index import first_match
from .tokens import resolve_tokens


def unclaimed_request_paths(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Requests that only the fallback rule or no rule claims, by their first two path segments."""
    rejected = F.col("outcome") == "no_service"
    lines = line_outcomes(log_lines, services_or_rules).where(
        rejected | ((F.col("outcome") == "accepted") & (F.col("service_id") == 0)))
    start = F.substring_index(F.substring_index("request", "?", 1), "/", 3)
    lines = distinct_lines(lines.select("file_name", "line_number", start.alias("path_start"), "outcome",
                                        "remote_addr", "time_local"))
    per_client = lines.groupBy("path_start", "remote_addr").agg(
        F.count_if(~rejected).alias("fallback"), F.count_if(rejected).alias("rejected"),
        F.min("time_local").alias("first"), F.max("time_local").alias("last"))
    return per_client.groupBy("path_start").agg(
        F.sum("fallback").alias("fallback_requests"), F.sum("rejected").alias("rejected_requests"),
        F.count("remote_addr").alias("clients"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))


def invalid_token_usage(log_lines: DataFrame, services_or_rules, tokens: DataFrame) -> DataFrame:
    """Clients whose API token is unknown, expired or not yet valid, with what they sent under it.

    Of several tokens with one text the lowest id counts.
    """
    sent = line_outcomes(log_lines, services_or_rules).where((F.col("outcome") == "accepted") & F.col("token").isNotNull())
    sent = distinct_lines(sent.select("file_name", "line_number", "time_local", "remote_addr", "unit", "token"))
    invalid = resolve_tokens(sent, tokens).where(F.col("token_id").isNull()).drop("token_id")
    known = (tokens.groupBy("token").agg(F.min(F.struct("token_id", "user_id", "start_date")).alias("_known")))
    reason = (F.when(F.col("_known").isNull(), "unknown")
              .when(F.col("time_local") < F.col("_known.start_date"), "not_yet_valid").otherwise("expired"))
    return (invalid.join(known, "token", "left")
            .groupBy(reason.alias("reason"), F.col("_known.token_id").alias("token_id"),
                     F.col("_known.user_id").alias("user_id"), F.col("remote_addr").alias("ip"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("unit").cast("bigint").alias("units"),
                 F.min("time_local").alias("first_time"), F.max("time_local").alias("last_time")))


def file_overlap_days(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Per file: its log dates with their lines, and the lines dated before its rotation day.

    ``overdue_lines`` leaves out the day before, which a file rotated in the
    morning always holds. Both counts are NULL for files without a rotation date.
    """
    dated = line_outcomes(log_lines, services_or_rules).where(F.col("outcome") != "malformed")
    dated = distinct_lines(dated.select("file_name", "line_number", F.to_date("time_local").alias("log_date")))
    per_day = dated.groupBy("file_name", "log_date").agg(F.count(F.lit(1)).alias("lines"))
    days = per_day.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("log_date", "lines"))).alias("days"))
    rotation = F.try_to_date(F.regexp_extract("file_name", r"-(\d{8})$", 1), "yyyyMMdd")

    def before(day):
        return F.when(F.col("rotation_day").isNotNull(), F.aggregate(
            F.filter("days", lambda d: d["log_date"] < day), F.lit(0).cast("bigint"), lambda n, d: n + d["lines"]))

    return (log_lines.select("file_name").distinct().join(days, "file_name", "left")
            .select("file_name", rotation.alias("rotation_day"),
                    F.coalesce("days", F.array().cast("array<struct<log_date:date,lines:bigint>>")).alias("days"))
            .withColumns({"late_lines": before(F.col("rotation_day")),
                          "overdue_lines": before(F.date_sub("rotation_day", 1))}))


def service_error_rates(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """Per day and service, how many requests failed and for how many clients, static assets left out."""
    rules = as_rules(services_or_rules)
    parsed = parse_access_log(spread_lines(log_lines)).where("reject_reason IS NULL OR reject_reason = 'status'")
    requests = distinct_lines(
        parsed.where(~F.col("request").rlike(lf.STATIC_ASSET))
        .select("file_name", "line_number", F.to_date("time_local").alias("day"), "status", "remote_addr",
                rules.match(F.col("request")).alias("service_id"))).where("service_id IS NOT NULL")
    client, server = F.col("status").between(400, 499), F.col("status").between(500, 599)
    return (requests.groupBy("day", "service_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(client).alias("client_errors"),
                 F.count_if(server).alias("server_errors"),
                 (F.count_if(client | server) / F.count(F.lit(1))).alias("error_rate"),
                 F.count_distinct(F.when(client | server, F.col("remote_addr"))).alias("failing_clients")))


def hidden_service_rules(log_lines: DataFrame, services_or_rules) -> DataFrame:
    """How many requests of one rule a later rule matches too, and how many that later rule wins at all."""
    rules = as_rules(services_or_rules)
    requests = classified_requests(log_lines, rules)
    wins = requests.groupBy(F.col("service_id").alias("hidden_service_id")).agg(F.count(F.lit(1)).alias("hidden_wins"))
    matching = F.array(*[F.when(F.col("request").rlike(pattern), F.lit(sid).cast("bigint")) for sid, pattern in rules.positive])
    later = F.filter(matching, lambda sid: sid > F.col("service_id"))
    return (requests.where("service_id > 0").select("service_id", F.explode(later).alias("hidden_service_id"))
            .groupBy("service_id", "hidden_service_id").agg(F.count(F.lit(1)).alias("requests"))
            .join(wins, "hidden_service_id", "left")
            .select("service_id", "hidden_service_id", "requests", F.coalesce("hidden_wins", F.lit(0)).cast("bigint").alias("hidden_wins")))


def preview_rules(log_lines: DataFrame, services_or_rules, new_rules: DataFrame) -> DataFrame:
    """What rules tried before the present ones would take: requests, units and clients by present service.

    ``new_rules`` has ``rule`` and ``pattern``; there may be thousands.
    """
    rules = as_rules(services_or_rules)
    requests = distinct_lines(
        parse_access_log(spread_lines(log_lines)).where("reject_reason IS NULL")
        .select("file_name", "line_number", "request", "unit", "remote_addr"))
    return (first_match(requests, new_rules)
            .groupBy("rule", rules.match(F.col("request")).alias("old_service_id"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("unit").alias("units"), F.count_distinct("remote_addr").alias("clients")))
