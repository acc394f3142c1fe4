"""Global positions across several range partitions."""

from pyspark.sql import functions as F

from logmeter.operators.ranking import positions


def test_positions_follow_the_sort_across_partitions(spark):
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = positions(df, ["k"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = sorted((r.k, r.position) for r in out)
    assert got == [(k, k + 1) for k in range(2000)]
