"""Attributing tokenless requests to the endpoints users registered for an address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import period_start


def endpoint_attribution(facts: DataFrame, endpoints: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tokenless request and endpoint credited with it.

    An endpoint is credited when its address equals the request's address as
    text, it is active, and its start date is at or before the start of the
    request's hour. A shared address credits every endpoint on it in full.
    Token traffic is never credited. ``keep`` names further fact columns to
    return. The endpoints table is small and is
    broadcast when under the size threshold; otherwise adaptive execution
    splits the hot addresses of the sort-merge join.
    """
    e = (endpoints.where(F.col("is_active") & F.col("start_date").isNotNull())
         .select("endpoint_id", "user_id", F.col("ip").alias("_ip"), "start_date"))
    r = facts.where(F.col("token_id").isNull()).select(
        "file_name", "line_number", "remote_addr", *keep,
        period_start(F.col("time_local"), "hour").alias("_hour"))
    return (r.join(e, (r["remote_addr"] == e["_ip"]) & (e["start_date"] <= r["_hour"]))
            .select("file_name", "line_number", "endpoint_id", "user_id", *keep))
