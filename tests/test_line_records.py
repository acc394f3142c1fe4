"""Looking up incoming log lines in a store, and placing them by date."""

import datetime as dt

from pyspark.sql import functions as F

from logmeter.operators import facts as FX
from logmeter.session import set_aside

DAY = dt.date(2024, 3, 1)


def test_one_shuffle_finds_missing_lines_and_places_them_by_date(spark):
    # Made up for the test: two copies of one line, a stored line, a stored malformed one without a date, a changed text.
    rows = [("a", 1, "x", DAY, "accepted"), ("a", 1, "x", DAY, "accepted"), ("a", 2, "y", DAY, "accepted"),
            ("b", 1, "z", None, "malformed"), ("b", 2, "z", None, "malformed"), ("a", 3, "new", DAY, "status")]
    records = spark.createDataFrame(rows, "file_name string, line_number long, line_checksum string, log_date date, outcome string")
    stored = spark.createDataFrame([("a", 2, "y", DAY), ("b", 1, "z", None), ("a", 3, "old", DAY), ("c", 1, "x", DAY)],
                                   records.drop("outcome").schema)
    missing = FX.missing_records(records, stored)
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert sorted((r.file_name, r.line_number, r.outcome) for r in missing.collect()) == [
        ("a", 1, "accepted"), ("a", 3, "status"), ("b", 2, "malformed")]


def test_a_date_has_as_few_places_as_its_lines_need(spark, monkeypatch):
    monkeypatch.setattr(FX, "LINES_AT_A_PLACE", 100)
    # Made up for the test: 40 files with a quiet day, a busy one and lines without a date, each line twice.
    days = [DAY] + [dt.date(2024, 3, 2)] * 5 + [None]
    rows = [(f"f{i % 40}", i, f"{i:032x}", days[i % 7]) for i in range(280)] * 2
    records = spark.createDataFrame(rows, "file_name string, line_number long, line_checksum string, log_date date")
    kept = FX.distinct_records(records)
    assert sorted(map(str, kept.collect())) == sorted(map(str, records.distinct().collect()))
    places = kept.withColumn("_at", F.spark_partition_id()).groupBy("log_date").agg(F.count_distinct("_at").alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.log_date: r.n for r in places.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[DAY] == found[None] == 1 and 1 < found[dt.date(2024, 3, 2)] <= 4


def test_rows_set_aside_outlive_their_source(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(5).write.parquet(path)
    kept = set_aside(spark.read.parquet(path))
    spark.range(2).write.mode("overwrite").parquet(path)
    assert kept.count() == 5
