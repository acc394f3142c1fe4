"""Global 1-based positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    The sort range-partitions the rows; inside a partition row ids grow in
    sort order, so a row's position is its offset in its partition plus the
    row count of the earlier partitions (a table with one row per
    partition). The sorted rows are checkpointed so that both uses see the
    same partitions and ids. ``order_cols`` must make the order total.
    """
    ordered = (df.orderBy(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int")
    return out.select(*df.columns, pos.alias(name))
