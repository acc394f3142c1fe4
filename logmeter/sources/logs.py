"""Raw log lines: reading tables or text folders, and spreading small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import LOG_LINES


def spread_lines(log_lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition a scan that yields fewer tasks than the cluster has cores.

    A large input arrives in many splits and is left alone. A small one (a
    single Parquet row group, say) would parse on one core; hashing on
    (file_name, line_number) spreads it and also places copies of a line
    together, so the dedup that follows needs no second shuffle.
    """
    spark = log_lines.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if log_lines.rdd.getNumPartitions() < wanted:
        return log_lines.repartition(wanted, "file_name", "line_number")
    return log_lines


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log-line table (file_name, line_number, line) with its schema."""
    return spark.read.schema(LOG_LINES).parquet(path)


def scan_logs(spark: SparkSession, paths) -> DataFrame:
    """Read UTF-8 access-log text files into (file_name, line_number, line).

    ``paths`` is a folder, a glob or a list of them. ``file_name`` is the
    base name and ``line_number`` the 1-based physical line number, empty
    lines included; empty files give no rows. Only a newline ends a line.

    Large files are read in parallel splits. A split's lines arrive in file
    order, so a line's number is its position inside its split plus the
    line count of the file's earlier splits: one small aggregate per split
    and a join, with no task ever holding a whole file.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("value").alias("line")))
    return number_split_lines(raw)


def number_split_lines(raw: DataFrame) -> DataFrame:
    """Number (file_name, _path, _block, line) rows of a text read, 1-based per file.

    Files of one name in different folders are different files.

    Rows of one split arrive in file order and contiguously, so a row's
    number is its offset inside its split plus the line count of the file's
    earlier splits.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_number"),
        "line")


def write_lines_by_day(log_lines: DataFrame, folder: str) -> None:
    """One text output per log date (each line's own date, text unchanged),
    lines without a readable date written aside under ``undated``.

    Range partitioning on (date, file, line) spreads a large day over
    several tasks while keeping lines in file order inside each output file.
    """
    from ..operators.files import dated_lines
    from ..operators.parse import distinct_lines, parse_access_log
    dated = dated_lines(log_lines)
    (dated.repartitionByRange("log_date", "file_name", "line_number")
     .sortWithinPartitions("log_date", "file_name", "line_number")
     .select("log_date", "line").write.mode("overwrite").partitionBy("log_date")
     .text(f"{folder}/dated"))
    undated = parse_access_log(log_lines, keep_line=True).where(F.col("reject_reason") == "malformed")
    (distinct_lines(undated.select("file_name", "line_number", "line"))
     .sortWithinPartitions("file_name", "line_number").select("line")
     .write.mode("overwrite").text(f"{folder}/undated"))
