"""Packing the files of a streamed store."""

from logmeter.session import fresh_folder
from logmeter.sources.store import Store
from logmeter.sources.tables import Tables
from logmeter.streaming import ingest


def test_packed_store_keeps_rows_and_takes_replays_and_new_batches(spark, small_dir):
    lines = Tables(spark, small_dir).log_lines.distinct().checkpoint()
    parts = [lines.where(f"pmod(xxhash64(file_name, line_number), 5) = {i}") for i in range(5)]
    store = Store(spark, fresh_folder(spark, "packed"), batched=True)
    load = ingest.BatchImporter(store, small_dir)

    def state():
        return [sorted(map(str, rows.collect())) for rows in (store.facts(with_batch=True), store.rejects(with_batch=True), store.manifest())]

    for i in range(4):
        load(parts[i], i)
    before = state()
    assert any(r.files > 1 for r in ingest.stored_requests(store).collect())
    assert ingest.compact_facts(store)
    assert state() == before
    assert all(r.files == 1 for r in ingest.stored_requests(store).collect())
    assert ingest.compact_facts(store) == []
    load(parts[3], 3)  # the last batch once more
    assert state() == before
    load(parts[4], 4)
    whole = Store(spark, fresh_folder(spark, "whole"), batched=True)
    ingest.BatchImporter(whole, small_dir)(lines, 0)
    assert sorted(map(str, store.facts().collect())) == sorted(map(str, whole.facts().collect()))
    assert ingest.compact_facts(store)
    assert sorted(map(str, store.facts().collect())) == sorted(map(str, whole.facts().collect()))
    assert all(r.files == 1 for r in ingest.stored_requests(store).collect())
