"""The Parquet store: facts, rejects, rollups and the file manifest.

Layout below one root folder:

* ``facts/log_date=.../``                 accepted requests
* ``rejects/log_date=.../``               lines not accepted, with reasons
* ``packed_facts/log_date=.../packed_until=.../`` facts of many micro-batches in few files
* ``packs/``                              per date, the last micro-batch that its packed files hold
* ``pending/``                            dates and files of an import not yet finished
* ``{ip,endpoint,token}_rollup/period_level=.../period=.../``
  hour and day rows by date, month rows by month, year rows by year
* ``manifest/``                           one row per imported file

Rollup partitions are replaced with dynamic partition overwrite, so a job
that recomputes some periods rewrites exactly those partitions; a partition
that no longer has rows is overwritten with an empty file. Writes are not
atomic across tables: an import notes its dates and files before it adds
facts and clears the note at its end, so that the next run finishes the work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, DateType)

from ..functions.periods import fewest_periods, ntz_literal, period_label
from ..operators import rollups as R

S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()


def _struct(cols: dict) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols.items()])


ROLLUP_SCHEMAS = {
    "ip_rollup": _struct({"period_start_date": T, "period_end_date": T, "ip": S, "service_id": L,
                          "token_used": B, "cnt_requests": L, "cnt_units": L,
                          "cnt_body_bytes_sent": L, "period_level": S, "period": S}),
    "endpoint_rollup": _struct({"period_start_date": T, "period_end_date": T, "endpoint_id": L,
                                "service_id": L, "cnt_requests": L, "cnt_units": L,
                                "cnt_body_bytes_sent": L, "period_level": S, "period": S}),
    "token_rollup": _struct({"period_start_date": T, "period_end_date": T, "token_id": L,
                             "service_id": L, "cnt_requests": L, "cnt_units": L,
                             "cnt_body_bytes_sent": L, "period_level": S, "period": S}),
}
ROLLUP_COLUMNS = {"ip_rollup": R.IP_COLUMNS, "endpoint_rollup": R.ENDPOINT_COLUMNS,
                  "token_rollup": R.TOKEN_COLUMNS}
ROLLUP_SORT = {"ip_rollup": "ip", "endpoint_rollup": "endpoint_id", "token_rollup": "token_id"}

FACT_SCHEMA = _struct({"file_name": S, "line_number": L, "line_checksum": S,
                       "time_local": T, "utc_offset": S, "remote_addr": S, "remote_user": S,
                       "method": S, "request": S, "protocol": S, "status": I,
                       "body_bytes_sent": L, "http_referer": S, "http_user_agent": S,
                       "service_id": L, "unit": L, "token_id": L, "log_date": DateType()})
REJECT_SCHEMA = _struct({"file_name": S, "line_number": L, "line": S, "reject_reason": S, "log_date": DateType()})
PENDING_SCHEMA = _struct({"log_date": DateType(), "file_name": S})
PACKS_SCHEMA = _struct({"log_date": DateType(), "packed_until": L})
PACKED_ROWS = 1_000_000  # a date has at most one packed file for each started million rows
LINE_TABLES = {"facts": FACT_SCHEMA, "rejects": REJECT_SCHEMA}
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
MANIFEST_SCHEMA = _struct({"file_name": S, "first_line_checksum": S,
                           "last_read_line_checksum": S, "lines_read": L, "lines_valid": L,
                           "first_time": T, "last_time": T})


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. A fixed schema avoids reading file footers."""
    try:
        spark.read.schema("_probe int").parquet(path)
        return True
    except AnalysisException:
        return False


class Store:
    """Paths and typed readers/writers of one store root."""

    def __init__(self, spark: SparkSession, root: str, batched: bool = False):
        """``batched`` stores (streaming) keep facts, rejects and file statistics
        under the id of the micro-batch that wrote them, so a replayed batch
        replaces exactly its own rows."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.batched = batched
        self._found: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """True when the table exists. It then stays, so its folders are listed for this only once."""
        if name not in self._found and exists(self.spark, self.path(name)):
            self._found.add(name)
        return name in self._found

    # facts and rejects -------------------------------------------------
    def _clear(self, name: str, schema: StructType, keys: list[str], stale: set[tuple]) -> None:
        """Leave stored partitions without rows, which a dynamic overwrite of the table cannot do.

        ``stale`` has a value for each partition column in ``keys``; one job
        finds which of these partitions hold rows at all."""
        if not stale or not self.has(name):
            return
        cond = F.lit(True)
        for i, key in enumerate(keys):
            values = {part[i] for part in stale}
            cond = cond & F.coalesce(F.col(key).isin(list(values - {None})), F.lit(None in values))
        held = self.spark.read.schema(schema).parquet(self.path(name)).where(cond).select(*keys).distinct().collect()
        columns = StructType([f for f in schema.fields if f.name not in keys])
        for part in {tuple(r) for r in held} & stale:
            folder = "/".join(f"{key}={NO_DATE if value is None else value}" for key, value in zip(keys, part))
            (self.spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path(name)}/{folder}"))

    def _write_lines(self, name: str, rows: DataFrame, mode: str = "overwrite", partitions: str = "static",
                     batch_id: int | None = None, placed: bool = False) -> None:
        """Rows partitioned by log_date. The rebalance hint clusters rows by
        date, so the table has about one file per date instead of one per
        task and date, and adaptive execution splits a large day over several
        tasks (advisory partition size) instead of one. Rows that already lie
        together by date (``placed``) are written where they are."""
        parts = ["log_date"]
        rows = rows.select(*LINE_TABLES[name].fieldNames())
        if self.batched:
            rows = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            parts.append("batch_id")
        rows = rows if placed else rows.hint("rebalance", "log_date")
        (rows.sortWithinPartitions("log_date", "file_name", "line_number")
         .write.mode(mode).option("partitionOverwriteMode", partitions).option("compression", "zstd")
         .partitionBy(*parts).parquet(self.path(name)))

    def write_facts(self, facts: DataFrame, placed: bool = False) -> None:
        """Replace the whole fact table."""
        self._write_lines("facts", facts, placed=placed)

    def write_rejects(self, rejects: DataFrame, placed: bool = False) -> None:
        """Replace the whole table of rejected lines; malformed ones have no date."""
        self._write_lines("rejects", rejects, placed=placed)

    def append(self, name: str, rows: DataFrame, placed: bool = False) -> None:
        """Add rows to ``facts`` or ``rejects``; stored rows are not touched."""
        self._write_lines(name, rows, mode="append", placed=placed)

    def replace_dates(self, name: str, rows: DataFrame, dates: Iterable[dt.date | None], placed: bool = False) -> None:
        """Make ``rows`` all that ``facts`` or ``rejects`` holds of ``dates``.

        ``rows`` must not depend on the table itself (checkpoint it first)."""
        filled = {r[0] for r in rows.select("log_date").distinct().collect()}
        self._write_lines(name, rows, partitions="dynamic", placed=placed)
        self._clear(name, LINE_TABLES[name], ["log_date"], {(date,) for date in set(dates) - filled})

    def replace_batch(self, name: str, rows: DataFrame, batch_id: int, placed: bool = False) -> list[dt.date]:
        """Make ``rows`` all that one micro-batch stored in ``facts`` or ``rejects``.

        Returns the dates on which it had rows before and has none now."""
        before = self._read(name, with_batch=True).where(F.col("batch_id") == batch_id)
        dates = {r[0] for r in before.select("log_date").distinct().collect()}
        if dates:
            dates -= {r[0] for r in rows.select("log_date").distinct().collect()}
        self._write_lines(name, rows, partitions="dynamic", batch_id=batch_id, placed=placed)
        schema = StructType([*LINE_TABLES[name].fields, StructField("batch_id", L)])
        self._clear(name, schema, ["log_date", "batch_id"], {(date, batch_id) for date in dates})
        return [date for date in dates if date]

    def _packed_until(self) -> Column | None:
        """The last packed batch of a row's date, -1 for none; None if nothing is packed."""
        if not self.batched or not self.has("packs"):
            return None
        packs = (self.spark.read.schema(PACKS_SCHEMA).parquet(self.path("packs"))
                 .groupBy("log_date").agg(F.max("packed_until")).collect())  # one row per date
        known = F.create_map(*(F.lit(x) for row in packs for x in row))
        return F.coalesce(known[F.col("log_date")], F.lit(-1))

    def packed_lines(self, batch_id: int) -> DataFrame | None:
        """File names and line numbers of one batch's packed facts; None if nothing is packed."""
        if (until := self._packed_until()) is None:
            return None
        facts = self.facts(with_batch=True).where((F.col("batch_id") == batch_id) & (until >= batch_id))
        return facts.select("file_name", "line_number")

    def fact_files(self) -> DataFrame:
        """The facts with the batch and the data file (``file_path``) that hold them."""
        return self._read("facts", with_batch=True, with_file=True)

    def pack_facts(self, dates: list[dt.date], until: int) -> None:
        """Write the facts of ``dates``, all of batches up to ``until``, into few files.

        Readers turn to the new files when ``packs`` names them, in one step
        at the end. The files they replace are no longer read."""
        rows = self.facts(with_batch=True).where(F.col("log_date").isin(dates) & (F.col("batch_id") <= until))
        sizes = rows.groupBy("log_date").agg(F.ceil(F.count(F.lit(1)) / PACKED_ROWS).alias("_files"))
        part = F.pmod(F.xxhash64("file_name", "line_number"), F.col("_files")).alias("_part")
        (rows.join(sizes, "log_date").select(*rows.columns, part).repartition("log_date", "_part").drop("_part")
         .withColumn("packed_until", F.lit(int(until)).cast("bigint"))
         .sortWithinPartitions("log_date", "file_name", "line_number")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("log_date", "packed_until").parquet(self.path("packed_facts")))
        (self.spark.createDataFrame([(date, int(until)) for date in dates], PACKS_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.path("packs")))

    def _read(self, name: str, with_batch: bool, with_file: bool = False) -> DataFrame:
        schema = LINE_TABLES[name]
        if self.batched:
            schema = StructType([*schema.fields, StructField("batch_id", L, True)])
        if not self.has(name):
            df = self.spark.createDataFrame([], schema)
        else:
            columns = [*schema.fieldNames(), *["_metadata.file_path"] * with_file]
            df = self.spark.read.schema(schema).parquet(self.path(name)).select(*columns)
            if name == "facts" and (until := self._packed_until()) is not None:
                packed = (self.spark.read.schema(StructType([*schema.fields, StructField("packed_until", L)]))
                          .parquet(self.path("packed_facts")).where(F.col("packed_until") == until).select(*columns))
                df = df.where(F.col("batch_id") > until).unionByName(packed)
        return df.drop("batch_id") if self.batched and not with_batch else df

    def facts(self, with_batch: bool = False) -> DataFrame:
        return self._read("facts", with_batch)

    def rejects(self, with_batch: bool = False) -> DataFrame:
        return self._read("rejects", with_batch)

    # unfinished work -----------------------------------------------------
    def note_pending(self, work: DataFrame) -> None:
        """Note dates whose rollups, and files whose manifest rows, are about to fall behind."""
        work.select(*PENDING_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path("pending"))

    def pending(self) -> DataFrame:
        if not self.has("pending"):
            return self.spark.createDataFrame([], PENDING_SCHEMA)
        return self.spark.read.schema(PENDING_SCHEMA).parquet(self.path("pending"))

    def clear_pending(self) -> None:
        self.spark.createDataFrame([], PENDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.path("pending"))

    def write_file_stats(self, stats: DataFrame, batch_id: int) -> None:
        (stats.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path("file_stats")))

    def file_stats(self) -> DataFrame:
        return self.spark.read.parquet(self.path("file_stats"))

    # rollups -----------------------------------------------------------
    def write_rollup(self, name: str, rows: DataFrame, replace_periods: bool = False,
                     emptied: Iterable[tuple[str, str]] = (), placed: bool = False) -> None:
        """Write rollup rows partitioned by level and period.

        With ``replace_periods`` only the partitions present in ``rows`` are
        rewritten (dynamic overwrite), and those of ``emptied``, pairs of
        level and period, lose their rows; otherwise the table is replaced.
        Rows are clustered by partition (rebalance: a large period is split
        over several tasks by adaptive execution) and sorted by owner for
        Parquet min/max statistics. Rows that already lie together by period
        (``placed``) are written where they are.
        """
        cols = ROLLUP_COLUMNS[name]
        out = rows.select(*cols).withColumn(
            "period", period_label(F.col("period_level"), F.col("period_start_date")))
        out = out if placed else out.hint("rebalance", "period_level", "period")
        (out.sortWithinPartitions("period_level", "period", ROLLUP_SORT[name])
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if replace_periods else "static").option("compression", "zstd")
         .partitionBy("period_level", "period").parquet(self.path(name)))
        self._clear(name, ROLLUP_SCHEMAS[name], ["period_level", "period"], set(emptied))

    def rollup(self, name: str, level: str | None = None, period_prefixes=None) -> DataFrame:
        """Rollup rows, optionally of one level and of periods whose storage
        label starts with one of ``period_prefixes`` (pruned by partition)."""
        cols = ROLLUP_COLUMNS[name]
        if not self.has(name):
            return self.spark.createDataFrame([], ROLLUP_SCHEMAS[name]).select(*cols)
        df = self.spark.read.schema(ROLLUP_SCHEMAS[name]).parquet(self.path(name))
        if level is not None:
            df = df.where(F.col("period_level") == level)
        if period_prefixes is not None:
            cond = F.lit(False)
            for prefix in period_prefixes:
                cond = cond | F.col("period").startswith(prefix)
            df = df.where(cond)
        return df.select(*cols)

    def usage_between(self, name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Rollup rows that add up to the range [start, end), bounds on full hours.

        They are those of the fewest years, months, days and hours that make
        up the range, and only their partitions are read."""
        cond = F.lit(False)
        for level, starts in fewest_periods(start, end).items():
            if starts:
                label = {"year": "%Y", "month": "%Y-%m"}.get(level, "%Y-%m-%d")
                cond = cond | ((F.col("period_level") == level) & F.col("period").isin(sorted({s.strftime(label) for s in starts}))
                               & F.col("period_start_date").isin([ntz_literal(s) for s in starts]))
        if not self.has(name):
            return self.rollup(name)
        return self.spark.read.schema(ROLLUP_SCHEMAS[name]).parquet(self.path(name)).where(cond).select(*ROLLUP_COLUMNS[name])

    # manifest ----------------------------------------------------------
    def write_manifest(self, manifest: DataFrame) -> None:
        manifest.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            self.path("manifest"))

    def manifest(self) -> DataFrame:
        if not self.has("manifest"):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.path("manifest"))
