"""Distinct clients over any range of days, from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2**14 registers, 16 KB: a standard error below 1 percent


def daily_client_sketches(facts: DataFrame) -> DataFrame:
    """Per date and service, and per date for all services (NULL): its requests and a sketch of its addresses."""
    return (facts.groupingSets([["log_date", "service_id"], ["log_date"]], "log_date", "service_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("remote_addr", F.lit(SKETCH_BITS)).alias("clients")))


def active_clients(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For each date with requests: the clients of the ``days`` days up to it, by service and for all.

    Merging sketches counts an address once, however many days it called on.
    """
    dates = sketches.select(F.col("log_date").alias("day")).distinct()
    reached = F.explode(F.sequence("log_date", F.date_add("log_date", days - 1)))
    return (sketches.select(reached.alias("day"), "service_id", "requests", "clients").join(dates, "day", "left_semi")
            .groupBy("day", "service_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("uniq_estimate"),
                 F.sum("requests").alias("requests")))


def clients_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Clients and requests per service, and for all (NULL), from ``first_day`` to ``last_day``, both included."""
    return (sketches.where(F.col("log_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .groupBy("service_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("uniq_estimate"),
                 F.sum("requests").alias("requests")))
