"""Rows meet in as few shuffles as the stored tables and reports need."""

import datetime as dt

from pyspark.sql import functions as F

from logmeter.operators import facts as FX
from logmeter.operators import quality as Q
from logmeter.operators import reports as RP
from logmeter.operators import rollups as R
from logmeter.plans import jobs
from logmeter.sources.tables import SCHEMAS

HOURLY = "hour_start timestamp_ntz, ip string, service_id long, token_id long, cnt_requests long, cnt_units long, cnt_body_bytes_sent long"


def hourly(spark):
    rows = [(dt.datetime(2024, 1 + i % 3, 1 + i % 5, i % 7), f"10.0.0.{i % 4}", i % 3, i % 2 or None, 1, i, 2 * i) for i in range(60)]
    return R.hourly_usage(spark.createDataFrame(rows, HOURLY).select(
        F.col("hour_start").alias("time_local"), F.col("ip").alias("remote_addr"), "service_id", "token_id",
        F.col("cnt_units").alias("unit"), F.col("cnt_body_bytes_sent").alias("body_bytes_sent")))


def test_the_stored_address_rollup_has_each_row_of_the_cube_once(spark):
    stored, cube = R.stored_ip_rollup(hourly(spark)), R.ip_rollup_from_hourly(hourly(spark))
    assert stored.count() == cube.count() and stored.exceptAll(cube).isEmpty()
    owners = stored.where("ip IS NOT NULL").withColumn("_at", F.spark_partition_id()).groupBy("period_level", "period_start_date", "ip")
    assert owners.agg(F.count_distinct("_at").alias("n")).where("n > 1").isEmpty()


def test_stored_rollups_of_endpoints_and_tokens_lie_together_by_period(spark):
    endpoints = spark.createDataFrame(
        [(i, 1, "", f"10.0.0.{i % 3}", True, True, dt.datetime(2024, 1, 2), None) for i in (1, 2, 4)], SCHEMAS["endpoints"])
    for stored, plain, owner in (
            (R.stored_endpoint_rollup(hourly(spark), endpoints), R.endpoint_rollup(hourly(spark), endpoints), "endpoint_id"),
            (R.stored_token_rollup(hourly(spark)), R.token_rollup(hourly(spark)), "token_id")):
        assert stored.count() == plain.count() > 0 and stored.exceptAll(plain).isEmpty()
        places = stored.withColumn("_at", F.spark_partition_id()).groupBy("period_level", "period_start_date", owner)
        assert places.agg(F.count_distinct("_at").alias("n")).where("n > 1").isEmpty()


def test_accepted_lines_of_a_date_and_file_lie_together(spark):
    line = '10.0.0.1 - - [02/Jan/2024:10:00:%02d +0000] "GET /api/x HTTP/1.1" 200 5 "-" "made up for this test"'
    lines = spark.createDataFrame([(f"f{i % 3}", i, line % (i % 60)) for i in range(90)] * 2, "file_name string, line_number long, line string")
    services = spark.createDataFrame([(1, "all", "/api")], "service_id long, name string, prefix string")
    facts = FX.accepted_requests(lines, services, spark.createDataFrame([], SCHEMAS["tokens"]))
    places = (facts.withColumn("_at", F.spark_partition_id()).groupBy("log_date", "file_name")
              .agg(F.count_distinct("_at").alias("places"), F.count("*").alias("lines")))
    assert [(r.places, r.lines) for r in places.collect()] == [(1, 30)] * 3


def test_all_levels_of_a_stored_rollup_share_a_shuffle(spark):
    plans = {}

    class Plans:
        def write_rollup(self, name, rows, *_, **__):
            rows.collect()
            plans[name] = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]

    rows = [("f", i, dt.datetime(2024, 1, 1 + i % 5, i % 7), f"10.0.0.{i % 4}", i % 3, i, 2 * i, i % 2 or None, dt.date(2024, 1, 1 + i % 5)) for i in range(60)]
    facts = spark.createDataFrame(rows, "file_name string, line_number long, time_local timestamp_ntz, remote_addr string, service_id long, "
                                        "unit long, body_bytes_sent long, token_id long, log_date date")
    jobs.build_rollups(Plans(), facts, spark.createDataFrame([], SCHEMAS["endpoints"]))
    assert "ReusedExchange" in plans["ip_rollup"] and "ReusedExchange" in plans["token_rollup"]


def test_checksums_of_lines_are_not_shuffled_for_the_manifest(spark):
    lines = spark.createDataFrame([(f"f{i % 3}", i, f"line {i}") for i in range(30)] * 2, "file_name string, line_number long, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = FX.file_fingerprints(lines)
        plan = files._jdf.queryExecution().executedPlan().toString()
        assert [r.lines for r in files.collect()] == [10] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [file_name" in plan


def test_dashboard_zeros_are_not_shuffled(spark, capsys):
    rollup = R.endpoint_rollup_from_credits(spark.createDataFrame(
        [(dt.datetime(2024, 2, 3, 5), 1, 2, 4, 4, 9), (dt.datetime(2024, 2, 3, 6), 1, 2, 3, 4, 9)],
        "hour_start timestamp_ntz, endpoint_id long, service_id long, cnt_requests long, cnt_units long, cnt_body_bytes_sent long"), ("day",))
    endpoints = spark.createDataFrame([(1, 7, True), (2, 8, True)], "endpoint_id long, user_id long, is_verified boolean")
    services = spark.createDataFrame([(2,), (3,)], "service_id long")
    out = RP.user_dashboards(rollup, endpoints, services, "2024-02-29")
    assert out.count() == 56
    assert [(r.user_id, r.service_id, r.ord, r["count"]) for r in out.where("count > 0").collect()] == [(7, 2, 2, 7)]
    out.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_checks_per_address_share_a_shuffle_and_find_a_wrong_row(spark, capsys):
    endpoints = spark.createDataFrame([], SCHEMAS["endpoints"])
    base = hourly(spark).checkpoint()
    wrong = (F.col("period_level") == "year") & (F.col("ip") == "10.0.0.1") & F.col("service_id").isNull() & F.col("token_used")
    ip = R.stored_ip_rollup(base).withColumn("cnt_units", F.col("cnt_units") + F.when(wrong, 1).otherwise(0)).checkpoint()
    out = Q.rollup_consistency(ip, R.endpoint_rollup(base, endpoints), R.token_rollup(base), endpoints)
    found = {r.check_name: r.violations for r in out.collect()}
    assert found == {"ip_subtotal": 1, "service_subtotal": 1, "level_sum": 1, "token_split": 0, "tokenless_le_all": 0, "endpoint_hours": 0}
    out.explain()
    assert "hashpartitioning(ip#" in capsys.readouterr().out
