"""Following log files while they are being written.

``GrowingFiles`` is a streaming source that remembers for each file how many
bytes were read. A micro-batch covers what was appended since, up to the last
newline: an unfinished last line waits for the batch in which its newline
arrives. ``follow_files`` stores the lines with their numbers, which the
streaming import can take up from there.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.window import Window

SPLIT_BYTES = 64 << 20
BLOCK = 1 << 16
BATCH_BYTES = 1 << 22
LINES = "path string, block long, nth long, byte_offset long, line string"


@dataclass
class FileRange(InputPartition):
    """The lines of ``path`` that begin at byte ``start`` or later and before ``end``."""

    path: str
    start: int
    end: int
    whole: bool  # a line begins at ``start``


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _complete_bytes(file, size: int) -> int:
    """The bytes up to and including the last newline."""
    end = size
    while end > 0:
        begin = max(0, end - BLOCK)
        file.seek(begin)
        at = file.read(end - begin).rfind(b"\n")
        if at >= 0:
            return begin + at + 1
        end = begin
    return 0


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.seen: dict[str, tuple[int, int]] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Per file, the end of its last complete line; only files that grew are looked into."""
        files, root = _open_folder(self.folder)
        for info in files.get_file_info(fs.FileSelector(root, recursive=True)):
            if info.is_file and self.seen.get(info.path, (-1, 0))[0] != info.size:
                with files.open_input_file(info.path) as file:
                    self.seen[info.path] = info.size, _complete_bytes(file, info.size)
        return {path: end for path, (_, end) in self.seen.items() if end}

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        """Appended bytes in splits; a file that shrank is left alone until it is longer than before."""
        return [FileRange(path, at, min(at + self.split_bytes, upto), at == start.get(path, 0))
                for path, upto in sorted(end.items())
                for at in range(start.get(path, 0), upto, self.split_bytes)]

    def read(self, partition: FileRange) -> Iterator[tuple]:
        for batch in self.batches(partition):
            yield from zip(*batch.to_pydict().values())

    def batches(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        files, _ = _open_folder(self.folder)
        with io.BufferedReader(files.open_input_file(partition.path), BLOCK) as file:
            at = partition.start
            if not partition.whole:  # the line that holds the byte before belongs to the split before
                file.seek(at - 1)
                at += len(file.readline()) - 1
            file.seek(at)
            nth = 0
            while at < partition.end:
                room = min(BATCH_BYTES, partition.end - at - 1)  # one more line begins within so many bytes
                lines = file.readlines(room) if room else [file.readline()]
                ends = at + np.cumsum([len(line) for line in lines])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(partition.path, len(lines)), pa.repeat(partition.start, len(lines)),
                     pa.array(np.arange(nth + 1, nth + len(lines) + 1)), pa.array(np.append(at, ends[:-1])),
                     pa.array([line[:-1].decode("utf-8", "replace") for line in lines], pa.string())],
                    ["path", "block", "nth", "byte_offset", "line"])
                nth, at = nth + len(lines), int(ends[-1])


class BatchedFilesReader(GrowingFilesReader):
    """Hands the lines to Spark in Arrow batches, not one by one."""

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        return self.batches(partition)


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return LINES

    def streamReader(self, schema) -> GrowingFilesReader:
        return BatchedFilesReader(self.options)


def growing_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the complete lines of all UTF-8 files in a folder, also of files that still grow."""
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").load(folder)


class LineStore:
    """Numbers the lines of each micro-batch and stores them under the batch's id, so a replay replaces them.

    Every batch also stores how many lines each file has so far; the next
    one counts on from there.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.checkpoint(eager=True)
        before = spark.createDataFrame([], "path string, lines long")
        if batch_id:
            before = spark.read.parquet(f"{self.folder}/counts/{batch_id - 1}")
        splits = batch.groupBy("path", "block").agg(F.max("nth").alias("lines"))
        earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        known = before.withColumnRenamed("lines", "known")
        offsets = splits.join(known, "path", "left").select(
            "path", "block", (F.coalesce("known", F.lit(0)) + F.coalesce(F.sum("lines").over(earlier), F.lit(0))).alias("offset"))
        lines = batch.join(offsets, ["path", "block"]).select(
            F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), (F.col("offset") + F.col("nth")).alias("line_number"),
            "byte_offset", "line")
        lines.write.mode("overwrite").parquet(f"{self.folder}/lines/batch={batch_id}")
        counts = before.unionByName(splits.select("path", "lines")).groupBy("path").agg(F.sum("lines").alias("lines"))
        counts.write.mode("overwrite").parquet(f"{self.folder}/counts/{batch_id}")


def follow_files(spark: SparkSession, folder: str, store: str, interval: str | None = None):
    """Store the new complete lines of growing files; with ``interval`` go on until stopped.

    Progress is kept below ``store``, so a later call goes on where this one ended.
    """
    writer = (growing_file_stream(spark, folder).writeStream.foreachBatch(LineStore(store))
              .option("checkpointLocation", f"{store}/checkpoint"))
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def followed_lines(spark: SparkSession, store: str) -> DataFrame:
    """All lines taken up so far: ``file_name``, ``line_number``, ``byte_offset`` and ``line``."""
    schema = "file_name string, line_number long, byte_offset long, line string"
    return spark.read.schema(schema).option("basePath", f"{store}/lines").parquet(f"{store}/lines").drop("batch")
