"""Streaming import against the batch result: several batches, a restart,
repeated deliveries and a replayed batch."""

import tempfile

from pyspark.sql import functions as F

from logmeter.operators import facts as FX
from logmeter.operators import rollups as R
from logmeter.sources.store import Store
from logmeter.sources.tables import Tables
from logmeter.streaming.ingest import BatchImporter, log_line_stream, stream_import

FACT_COLS = ["file_name", "line_number", "service_id", "unit", "token_id", "body_bytes_sent", "log_date"]


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is not None, v) for v in r))


def test_stream_equals_batch_across_restart(spark, small_dir):
    t = Tables(spark, small_dir)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming = f"{work}/incoming"
    lines = t.log_lines
    # Three deliveries: the second repeats some lines of the first.
    parts = [lines.where(F.col("line_number") % 3 == k) for k in range(3)]
    parts[1] = parts[1].unionByName(parts[0].where(F.col("line_number") < 10))
    parts[0].write.parquet(f"{incoming}/part-0")
    store = Store(spark, f"{work}/store", batched=True)
    ckpt = f"{work}/checkpoint"
    src = log_line_stream(spark, incoming, "part-*/*.parquet", max_files_per_trigger=1)
    stream_import(spark, src, small_dir, store, ckpt, maintain_rollups=True)
    parts[1].write.parquet(f"{incoming}/part-1")
    parts[2].write.parquet(f"{incoming}/part-2")
    stream_import(spark, log_line_stream(spark, incoming, "part-*/*.parquet", max_files_per_trigger=1),
                  small_dir, store, ckpt, maintain_rollups=True)
    want = FX.accepted_requests(lines, t.services, t.tokens)
    assert rows(store.facts(), FACT_COLS) == rows(want, FACT_COLS)
    assert store.facts().count() == store.facts().dropDuplicates(["file_name", "line_number"]).count()
    measures = FX.request_measures(lines, t.services, t.tokens)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == rows(R.ip_rollup(measures), R.IP_COLUMNS)
    hourly = R.hourly_usage(measures)
    assert rows(store.rollup("endpoint_rollup"), R.ENDPOINT_COLUMNS) == rows(R.endpoint_rollup(hourly, t.endpoints), R.ENDPOINT_COLUMNS)
    assert rows(store.rollup("token_rollup"), R.TOKEN_COLUMNS) == rows(R.token_rollup(hourly), R.TOKEN_COLUMNS)
    manifest_cols = ["file_name", "first_line_checksum", "last_read_line_checksum", "lines_read", "lines_valid", "first_time", "last_time"]
    assert rows(store.manifest(), manifest_cols) == rows(FX.file_manifest(lines, measures), manifest_cols)

    # Replaying the last batch changes nothing.
    before = rows(store.rollup("ip_rollup"), R.IP_COLUMNS)
    last = store.facts(with_batch=True).agg(F.max("batch_id")).first()[0]
    BatchImporter(store, small_dir, maintain_rollups=True)(spark.read.parquet(f"{incoming}/part-2"), last)
    assert rows(store.rollup("ip_rollup"), R.IP_COLUMNS) == before
    assert rows(store.facts(), FACT_COLS) == rows(want, FACT_COLS)


def test_changed_rule_applies_to_later_batches_only(spark, small_dir):
    import os
    import shutil
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = f"{work}/tables"
    os.mkdir(tables)  # writable, as the tables given may not be
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", f"{tables}/{name}")
    t = Tables(spark, tables)
    lines = t.log_lines.cache()
    first = lines.where(F.col("line_number") % 2 == 0)
    second = lines.where(F.col("line_number") % 2 == 1)
    incoming = f"{work}/incoming"
    first.write.parquet(f"{incoming}/part-0")
    store = Store(spark, f"{work}/store", batched=True)
    ckpt = f"{work}/checkpoint"

    def run():
        stream_import(spark, log_line_stream(spark, incoming, "part-*/*.parquet"), tables, store, ckpt)

    run()
    before = rows(store.facts(), FACT_COLS)
    # A new top rule claims every API request from now on.
    # Rule 1 now claims every API request; lower ids win, so it hides the others.
    changed = spark.createDataFrame(
        [(r.service_id, r.name, r"^/api/" if r.service_id == 1 else r.prefix, r.description, r.color, r.create_time)
         for r in t.services.collect()], t.services.schema)
    changed.write.mode("overwrite").parquet(f"{work}/services-new")
    spark.read.parquet(f"{work}/services-new").write.mode("overwrite").parquet(f"{tables}/services.parquet")
    second.write.parquet(f"{incoming}/part-1")
    run()
    assert rows(store.facts(with_batch=True).where(F.col("batch_id") == 0), FACT_COLS) == before
    later = store.facts(with_batch=True).where(F.col("batch_id") == 1)
    expected_later = FX.accepted_requests(second, spark.read.parquet(f"{tables}/services.parquet"), t.tokens)
    assert rows(later, FACT_COLS) == rows(expected_later, FACT_COLS)
    old_rules = FX.accepted_requests(second, spark.read.parquet(f"{small_dir}/services.parquet"), t.tokens)
    assert rows(later, FACT_COLS) != rows(old_rules, FACT_COLS)


def test_text_folder_stream_equals_batch_scan(spark, small_dir):
    import os
    from logmeter.sources.logs import scan_logs
    from logmeter.streaming.ingest import text_log_stream
    t = Tables(spark, small_dir)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming = f"{work}/logs"
    os.makedirs(incoming)
    by_file = {}
    for r in t.log_lines.dropDuplicates(["file_name", "line_number"]).collect():
        by_file.setdefault(r.file_name, []).append((r.line_number, r.line))
    for name, rows_ in sorted(by_file.items())[:12]:
        with open(os.path.join(incoming, name), "w", encoding="utf-8", newline="") as fh:
            for _, line in sorted(rows_):
                fh.write(line + "\n")
    store = Store(spark, f"{work}/store", batched=True)
    stream_import(spark, text_log_stream(spark, incoming, max_files_per_trigger=5), small_dir, store,
                  f"{work}/checkpoint")
    want = FX.accepted_requests(scan_logs(spark, incoming), t.services, t.tokens)
    assert rows(store.facts(), FACT_COLS) == rows(want, FACT_COLS)
    assert store.facts(with_batch=True).select("batch_id").distinct().count() == 3


def test_without_catch_up_only_later_files_are_imported(spark, small_dir):
    t = Tables(spark, small_dir)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming = f"{work}/incoming"
    old = t.log_lines.where(F.col("line_number") % 2 == 0)
    new = t.log_lines.where(F.col("line_number") % 2 == 1)
    old.write.parquet(f"{incoming}/part-0")
    store = Store(spark, f"{work}/store", batched=True)
    ckpt = f"{work}/checkpoint"
    stream_import(spark, log_line_stream(spark, incoming, "part-*/*.parquet"), small_dir, store, ckpt,
                  catch_up=False)
    assert store.facts().count() == 0
    new.write.parquet(f"{incoming}/part-1")
    stream_import(spark, log_line_stream(spark, incoming, "part-*/*.parquet"), small_dir, store, ckpt)
    want = FX.accepted_requests(new, t.services, t.tokens)
    assert rows(store.facts(), FACT_COLS) == rows(want, FACT_COLS)
