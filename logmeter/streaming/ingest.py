"""Streaming import: follow a folder of log lines and keep facts, rejects,
rollups and the file manifest current.

The work of each micro-batch runs in ``foreachBatch`` with the same batch
operators as the bulk import:

1. Service rules and tokens are re-read, so a changed rule applies to lines
   of later batches only.
2. Copies inside the batch are dropped, and so are lines already stored by
   an earlier batch (anti join on the stored facts and rejects of the
   batch's dates).
3. Facts and rejects are written under the batch id, replacing that batch's
   partitions: a replayed batch rewrites the same rows, so nothing is
   counted twice after a failure or a restart.
4. The periods touched by the batch's facts are recomputed from all stored
   facts of those days, months and years (no lateness limit: a line dated
   months back updates its old periods); recomputation, not addition, keeps
   replays harmless.
5. Per-file line statistics are written under the batch id and the
   manifest is rebuilt from them, last.

Watermarks and ``window()`` are not used: they would drop the late lines the
rollups must count, and the calendar levels include months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as FX
from ..operators.classify import load_rules
from ..plans import jobs
from ..session import fresh_folder, set_aside
from ..sources.logs import number_split_lines
from ..sources.store import Store
from ..sources.tables import LOG_LINES, read_table

KEY = ["file_name", "line_number"]


def log_line_stream(spark: SparkSession, folder: str, pattern: str = "*",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet log-line files (file_name, line_number, line) of a folder."""
    reader = spark.readStream.schema(LOG_LINES).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def text_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw UTF-8 access-log files of a folder (closed files; growing
    files are resumed by batch rescans). Each file arrives whole in one
    micro-batch, where its lines are numbered."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_path").alias("_path"),
                                      F.col("_metadata.file_block_start").alias("_block"),
                                      F.col("value").alias("line"))


def _unseen(records: DataFrame, store: Store, batch_id: int) -> DataFrame:
    """Drop lines that an earlier batch stored as a fact or a reject.

    A line's date follows from its text, so a stored copy lies in one of the
    batch's own dates: only those fact and reject partitions are scanned
    (plus the rejects without a date, the malformed lines). Only names and
    numbers of lines are shuffled to find those that were stored.
    """
    if not (store.has("facts") or store.has("rejects")):
        return records
    dates = [r[0] for r in records.where(F.col("log_date").isNotNull())
             .select("log_date").distinct().collect()]
    earlier = F.col("batch_id") < batch_id
    prior_facts = (store.facts(with_batch=True).where(earlier & F.col("log_date").isin(dates))
                   .select(*KEY))
    prior_rejects = (store.rejects(with_batch=True)
                     .where(earlier & (F.col("log_date").isin(dates) | F.col("log_date").isNull()))
                     .select(*KEY))
    seen = set_aside(records.select(*KEY).join(prior_facts.unionByName(prior_rejects), KEY, "left_semi"))
    return records if seen.isEmpty() else set_aside(records.join(seen, KEY, "left_anti"))


class BatchImporter:
    """The ``foreachBatch`` function of the streaming import."""

    def __init__(self, store: Store, tables_dir: str, maintain_rollups: bool = False):
        self.store = store
        self.tables_dir = tables_dir
        self.maintain_rollups = maintain_rollups

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store
        rules = load_rules(read_table(spark, self.tables_dir, "services"))
        tokens = read_table(spark, self.tables_dir, "tokens")
        if "_block" in batch.columns:
            batch = number_split_lines(batch)
        records = set_aside(FX.distinct_records(set_aside(FX.line_records(batch, rules))))
        lines = records = _unseen(records, store, batch_id)
        packed = store.packed_lines(batch_id)
        if packed is not None:  # a replay: these lines are stored for good
            records = set_aside(records.join(packed, KEY, "left_anti"))
        facts = FX.facts_from_records(records, tokens)
        emptied = store.replace_batch("facts", facts, batch_id, placed=True)
        store.replace_batch("rejects", FX.rejects_from_records(records), batch_id, placed=True)
        new_facts = store.facts(with_batch=True).where(F.col("batch_id") == batch_id)
        if self.maintain_rollups:
            days = {r[0] for r in new_facts.select("log_date").distinct().collect()}.union(emptied)
            endpoints = read_table(spark, self.tables_dir, "endpoints")
            jobs.refresh_days(store, days, endpoints)
        store.write_file_stats(_file_stats(lines, new_facts), batch_id)
        store.write_manifest(_manifest_from_stats(store.file_stats()).checkpoint(eager=True))


def _file_stats(lines: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Per file, statistics of the batch's new lines (disjoint across batches)."""
    per_file = (lines.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("lines_read"),
                     F.min("line_number").alias("first_line"),
                     F.min_by("line_checksum", "line_number").alias("first_line_checksum"),
                     F.max("line_number").alias("last_line"),
                     F.max_by("line_checksum", "line_number").alias("last_read_line_checksum")))
    accepted = (new_facts.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("lines_valid"), F.min("time_local").alias("first_time"),
                     F.max("time_local").alias("last_time")))
    return per_file.join(accepted, "file_name", "left").fillna(0, ["lines_valid"])


def _manifest_from_stats(stats: DataFrame) -> DataFrame:
    return (stats.groupBy("file_name")
            .agg(F.min_by("first_line_checksum", "first_line").alias("first_line_checksum"),
                 F.max_by("last_read_line_checksum", "last_line").alias("last_read_line_checksum"),
                 F.sum("lines_read").cast("bigint").alias("lines_read"),
                 F.sum("lines_valid").cast("bigint").alias("lines_valid"),
                 F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")))


def stream_import(spark: SparkSession, source: DataFrame, tables_dir: str, store: Store,
                  checkpoint: str, maintain_rollups: bool = False, catch_up: bool = True,
                  available_now: bool = True, interval: str = "1 minute"):
    """Start the streaming import of ``source`` (a streaming log-line frame).

    ``catch_up`` False first marks the files already present as done (one
    empty pass over them with the same checkpoint), so only later files are
    imported. With ``available_now`` the query processes what is there and
    stops (the call waits); otherwise it runs every ``interval`` and the
    running query is returned.
    """
    if not catch_up:
        seed = (source.writeStream.foreachBatch(lambda df, i: None)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        seed.awaitTermination()
    writer = (source.writeStream.foreachBatch(BatchImporter(store, tables_dir, maintain_rollups))
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def compact_facts(store: Store) -> list[dt.date]:
    """Pack the small files that micro-batches left, date by date; returns the dates rewritten.

    Run it between batches. Rows and their batch ids stay, so the stream goes
    on from its checkpoint and a replay of a packed batch stores nothing twice.
    Dates that one batch or one earlier packing holds are left alone.
    """
    folder = F.regexp_extract("file_path", "^(.*)/", 1)
    held = (store.fact_files().groupBy("log_date")
            .agg(F.count_distinct(folder).alias("folders"), F.max("batch_id").alias("last")).collect())  # one row per date
    scattered = sorted(r.log_date for r in held if r.folders > 1)
    if scattered:
        store.pack_facts(scattered, max(r.last for r in held))
    return scattered


def stored_requests(store: Store) -> DataFrame:
    """Requests, units and data files of every stored date."""
    return store.fact_files().groupBy("log_date").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("unit").cast("bigint").alias("units"),
        F.count_distinct("file_path").alias("files"))


def _run(spark: SparkSession, tables_dir: str, maintain_rollups: bool) -> Store:
    folder = fresh_folder(spark, "stream")
    store = Store(spark, f"{folder}/store", batched=True)
    source = log_line_stream(spark, tables_dir, "log_lines.parque[t]")
    stream_import(spark, source, tables_dir, store, f"{folder}/checkpoint", maintain_rollups)
    return store


def stream_import_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log-line table into facts and rejects; returns the stored facts."""
    store = _run(spark, tables_dir, maintain_rollups=False)
    return store.facts().select("file_name", "line_number", "time_local", "remote_addr", "service_id",
                                "unit", "token_id", "body_bytes_sent", "log_date")


def streaming_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log-line table while maintaining all rollups and the manifest;
    returns the stored address rollup."""
    return _run(spark, tables_dir, maintain_rollups=True).rollup("ip_rollup")


def streaming_rule_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream with the service rules and tokens re-read at every batch; returns
    each stored request with the batch that classified it."""
    store = _run(spark, tables_dir, maintain_rollups=False)
    return store.facts(with_batch=True).select("batch_id", "file_name", "line_number", "service_id",
                                               "token_id")
