"""Streams stopped and restarted over growing input give the batch result."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from factloom.operators import reports as R
from factloom.operators.normalize import api_facts, with_reasons
from factloom.operators.upsert import FACT_TABLE_COLUMNS, dedup_by_hash, stored_from_facts_long
from factloom.plans import store as stores
from factloom.plans.store import FactStore
from factloom.sources.pages import api_page_unnest
from factloom.sources.specs import with_spec_checks
from factloom.streaming.ingest import start_api_ingest, start_file_ingest, start_live_ingest, table_stream
from factloom.streaming.reports import category_stats_from_rollup, start_category_rollup
from test_normalize import PAGE_SCHEMA, SPEC_SCHEMA, _spec

FACTS_SCHEMA = (
    "fact_id bigint, kategori string, elemen string, tahun int, nilai decimal(18,4), "
    "satuan string, raw_json string, source_type string, source_ref string, hash_key string, "
    "ingested_at timestamp_ntz, updated_at timestamp_ntz"
)


def _page(fetch_id, day, records, offset=0):
    # Responses made up for the test.
    return (fetch_id, "res-1", offset, 100, 1, dt.datetime(2025, 1, day), 200, True,
            ("res-1", [json.dumps(r) for r in records], 10, 100, offset), None)


def test_api_stream_restart_equals_batch(spark, tmp_path):
    specs = spark.createDataFrame(
        [_spec(1, "res-1", year_column_regex=r"Data (\d{4})", unit_field="Satuan")], SPEC_SCHEMA)
    facts_long = spark.createDataFrame([], FACTS_SCHEMA)
    a = {"_id": 1, "Elemen": "A", "Satuan": "Unit", "Data 2020": "1", "Data 2021": 2}
    a_late = dict(a, Keterangan="revisi")
    b = {"_id": 2, "Elemen": "B", "Data 2020": "5"}
    parts = [[_page(2, 5, [a_late, b])], [_page(1, 1, [a]), _page(1, 1, [a])], [_page(3, 6, [b], 1)]]
    folder = tmp_path / "in"
    for i, rows in enumerate(parts[:1]):
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(str(folder / f"api_pages_{i}.parquet"))
    store = FactStore(spark, str(tmp_path / "store"))
    store.bootstrap(stored_from_facts_long(facts_long))
    schema = spark.createDataFrame([], PAGE_SCHEMA).schema
    checkpoint = str(tmp_path / "ckpt")
    start_api_ingest(table_stream(spark, str(folder), "api_pages", schema, 1), specs, store,
                     checkpoint).awaitTermination()
    for i, rows in enumerate(parts[1:], start=1):
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(str(folder / f"api_pages_{i}.parquet"))
    start_api_ingest(table_stream(spark, str(folder), "api_pages", schema, 1), specs, store,
                     checkpoint).awaitTermination()
    streamed = {r.hash_key: r for r in store.fact_table().collect()}

    every = spark.createDataFrame([r for p in parts for r in p], PAGE_SCHEMA)
    facts = with_reasons(api_facts(api_page_unnest(every), with_spec_checks(specs)))
    batch = {r.hash_key: r for r in dedup_by_hash(facts.where(F.size("reasons") == 0)).collect()}
    assert set(streamed) == set(batch)
    for key, row in batch.items():
        assert json.loads(streamed[key].raw_json) == json.loads(row.raw_json)
        assert streamed[key].source_ref == row.source_ref
    assert any("Keterangan" in json.loads(r.raw_json) for r in streamed.values())
    assert list(store.fact_table().columns) == list(FACT_TABLE_COLUMNS)


def test_category_stream_restart_never_double_counts(spark, tmp_path):
    ts = dt.datetime(2025, 1, 1)
    rows = [(i, k, e, y, None, None, None, "api", s, f"h{i}", ts, ts)
            for i, (k, e, y, s) in enumerate([
                ("kesehatan", "A", 2020, "r1"), ("Kesehatan", "a", 2021, "r1"),
                ("kesehatan", "B", None, "r2"), ("pendidikan", "C", 2019, None),
                ("kesehatan", "Á", 2018, "r3")])]
    folder = tmp_path / "in"
    spark.createDataFrame(rows[:3], FACTS_SCHEMA).write.parquet(str(folder / "facts_long_0.parquet"))
    schema = spark.createDataFrame([], FACTS_SCHEMA).schema
    rollup, checkpoint = str(tmp_path / "rollup"), str(tmp_path / "ckpt")
    start_category_rollup(table_stream(spark, str(folder), "facts_long", schema), rollup,
                          checkpoint).awaitTermination()
    start_category_rollup(table_stream(spark, str(folder), "facts_long", schema), rollup,
                          checkpoint).awaitTermination()
    spark.createDataFrame(rows[3:], FACTS_SCHEMA).write.parquet(str(folder / "facts_long_1.parquet"))
    start_category_rollup(table_stream(spark, str(folder), "facts_long", schema), rollup,
                          checkpoint).awaitTermination()
    got = sorted(category_stats_from_rollup(spark, rollup).collect())
    want = sorted(R.category_stats(spark.createDataFrame(rows, FACTS_SCHEMA)).collect())
    assert got == want


def _serve(folder, resource, rows, start, page=2):
    # Responses made up for the test: pages of two rows from ``start`` on.
    (folder / resource).mkdir(parents=True, exist_ok=True)
    for offset in {0, *range(start, len(rows), page)}:
        body = {"success": True, "result": {"records": rows[offset:offset + page], "total": len(rows),
                                            "limit": page, "offset": offset}}
        (folder / resource / f"{offset}.json").write_text(json.dumps(body))


def test_live_stream_reads_new_rows_only_and_survives_restarts(spark, tmp_path, monkeypatch):
    specs = spark.createDataFrame(
        [_spec(i, f"res-{i}", year_column_regex=r"Data (\d{4})", unit_field="Satuan") for i in (1, 2)], SPEC_SCHEMA)
    store, api = FactStore(spark, str(tmp_path / "store")), tmp_path / "api"
    store.bootstrap(stored_from_facts_long(spark.createDataFrame([], FACTS_SCHEMA)))
    row = lambda i, value: {"_id": i, "Elemen": f"E{i}", "Satuan": "Unit", "Data 2020": str(value)}

    def catch_up():
        start_live_ingest(specs, store, f"file://{api}/{{resource}}/{{offset}}.json", str(tmp_path / "ckpt"),
                          page_size=4, backoff=0, pause=0, attempts=2, pages_per_partition=1).awaitTermination()

    def stored():
        return sorted((r.source_ref, r.elemen, int(r.nilai)) for r in store.fact_table().collect())

    _serve(api, "res-1", [row(i, i) for i in range(5)], 0)
    _serve(api, "res-2", [row(i, i) for i in range(2)], 0)
    catch_up()
    first = [("res-1", f"E{i}", i) for i in range(5)] + [("res-2", f"E{i}", i) for i in range(2)]
    assert stored() == first
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "facts").rglob("*.parquet")}
    catch_up()
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "facts").rglob("*.parquet")}

    # Rows read already are edited, and a run stops after its facts were written.
    _serve(api, "res-1", [row(i, 10 * i) for i in range(8)], 5)
    published = FactStore._publish

    def stopped(self, staging):
        published(self, staging)
        raise RuntimeError("stopped")

    monkeypatch.setattr(FactStore, "_publish", stopped)
    with pytest.raises(StreamingQueryException):
        catch_up()
    monkeypatch.setattr(FactStore, "_publish", published)
    catch_up()
    expected = sorted(first + [("res-1", f"E{i}", 10 * i) for i in (5, 6, 7)])
    assert stored() == expected

    # A page that cannot be read ends the stream; the next one reads it.
    _serve(api, "res-2", [row(i, i) for i in range(6)], 2)
    page = (api / "res-2" / "4.json")
    text = page.read_text()
    page.write_text("<html>")
    with pytest.raises(StreamingQueryException):
        catch_up()
    page.write_text(text)
    catch_up()
    assert stored() == sorted(expected + [("res-2", f"E{i}", i) for i in range(2, 6)])
    assert stores.finished_folders(spark, str(tmp_path / "ckpt" / "pages" / "*"))


def test_facts_without_source_are_rewritten_only_when_repeated(spark, tmp_path):
    ts = dt.datetime(2025, 1, 1)
    fact = lambda name, source, key: (1, "k", name, 2020, None, None, "{}", "api", source, key, ts, ts)
    store = FactStore(spark, str(tmp_path / "store"))
    store.bootstrap(stored_from_facts_long(spark.createDataFrame(
        [fact("old", None, "h1"), fact("other", "r1", "h2")], FACTS_SCHEMA)))

    def unnamed_files():
        return {p.name for p in (tmp_path / "store" / "facts").rglob("*.parquet") if "HIVE_DEFAULT" in str(p)}

    def load(*facts):
        columns = ["hash_key", "kategori", "elemen", "tahun", "nilai", "satuan", "raw_json", "source_type", "source_ref"]
        batch = spark.createDataFrame(list(facts), FACTS_SCHEMA).select(*columns).withColumns({
            "load_ts": F.lit(ts).cast("timestamp_ntz"), "origin_id": F.lit(1).cast("bigint"),
            "src_row": F.lit(0).cast("bigint"), "src_col": F.lit(0)})
        store.upsert(batch, ts, "run")
        return {(r.elemen, r.source_ref) for r in store.fact_table().collect()}

    before = unnamed_files()
    assert before
    assert load(fact("new", "r1", "h3")) == {("old", None), ("other", "r1"), ("new", "r1")}
    assert unnamed_files() == before
    assert load(fact("old", "r1", "h1")) == {("old", "r1"), ("other", "r1"), ("new", "r1")}
    assert unnamed_files() != before


def test_file_stream_restarts_and_loads_a_file_for_its_owner_only(spark, tmp_path):
    file_spec = dict(source_type="csv", elemen_field="nama", tahun_field="tahun", nilai_field="jumlah",
                     delimiter=",", has_header=True, encoding="utf8")
    specs = spark.createDataFrame([
        _spec(1, None, file_path="./data/x.csv", **file_spec),
        _spec(2, None, file_path="./data/y.csv", **file_spec | {"tahun_field": None}),  # owns y.csv, but is incomplete
        _spec(3, None, file_path="./other/y.csv", **file_spec)], SPEC_SCHEMA)
    schema = "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp_ntz, content binary"
    store = FactStore(spark, str(tmp_path / "store"))
    store.bootstrap(stored_from_facts_long(spark.createDataFrame([], FACTS_SCHEMA)))

    def land(number, path, text):
        # Files made up for the test.
        row = (number, f"/landing/{path}", len(text), dt.datetime(2025, 1, number), text.encode())
        spark.createDataFrame([row], schema).write.parquet(str(tmp_path / "in" / f"landed_files_{number}.parquet"))
        stream = table_stream(spark, str(tmp_path / "in"), "landed_files", spark.createDataFrame([], schema).schema, 1)
        start_file_ingest(stream, specs, store, str(tmp_path / "ckpt")).awaitTermination()
        return {(r.elemen, int(r.nilai), r.source_ref) for r in store.fact_table().collect()}

    first = land(1, "x.csv", "nama,tahun,jumlah\nA,2020,1\n")
    assert first == {("A", 1, "x.csv")}
    assert land(2, "y.csv", "nama,tahun,jumlah\nB,2020,2\n") == first
    assert land(3, "x.csv", "nama,tahun,jumlah\nA,2020\n") == first
    assert land(4, "x.csv", "nama,tahun,jumlah\nA,2020,1\nC,2021,3\n") == first | {("C", 3, "x.csv")}
    failures = spark.read.parquet(str(tmp_path / "store" / "file_failures"))
    assert [r.file_id for r in failures.collect()] == [3]
