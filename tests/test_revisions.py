"""Corrections, reconciliation, saved offsets, live runs and interrupted merges.

All tables are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest

from factloom.operators import reports as R
from factloom.operators.upsert import dedup_by_hash
from factloom.plans import ingest as I
from factloom.plans import revisions as V
from factloom.plans.store import FactStore
from factloom.sources.datastore import ScanOptions, read_pages
from factloom.sources.pages import offset_repair
from test_normalize import PAGE_SCHEMA
from test_runs import OFFSETS_SCHEMA, PATCH_SCHEMA, RUN_TS, _folder
from test_streaming import FACTS_SCHEMA


def _day(n):
    return dt.datetime(2025, 1, n)


def test_offset_repair_stops_at_the_first_undelivered_row(spark):
    def page(fetch_id, offset, day, n=2):
        return (fetch_id, "r", offset, n, 1, _day(day), 200, True, ("r", ["{}"] * n, 6, n, offset), None)

    pages = spark.createDataFrame(
        [page(1, 0, 1), page(1, 0, 1), page(2, 4, 2), page(3, 2, 3),
         (4, "r", 6, 2, 1, _day(1), 500, None, None, "failed")], PAGE_SCHEMA)
    offsets = spark.createDataFrame([
        (1, "api", "r", 99, _day(2)), (2, "api", "r", None, _day(3)), (3, "api", "r", 5, None),
        (4, "api", "none", 5, _day(3)), (5, "csv", "x.csv", 7, _day(3)),
        (6, "api", "r", 5, dt.datetime(2024, 1, 1))], OFFSETS_SCHEMA)
    fixed = offset_repair(offsets, pages)
    assert {r.checkpoint_id: (r.old_offset, r.last_offset) for r in fixed.collect()} == {
        1: (99, 2), 2: (None, 6), 3: (5, 0), 4: (5, 0), 5: (7, 7), 6: (5, 0)}


def test_sources_are_compared_by_folded_name_and_exact_unit(spark):
    def fact(i, elemen, year, value, source, unit="Unit"):
        return (i, "k", elemen, year, None if value is None else Decimal(value), unit, "{}", "api", source,
                str(i), _day(1), _day(i))

    facts = spark.createDataFrame([
        fact(1, "Angka", 2020, 9, "a"), fact(2, "Angka", 2020, 1, "a"), fact(3, "ángka ", 2020, 1, "b"),
        fact(4, "Angka", 2021, 1, "a"), fact(5, "Angka", 2021, 1, "b", None),
        fact(6, "Angka", 2022, 1, "a"), fact(7, "angka", 2022, 2, "a"), fact(8, "Angka", 2022, 1, None),
        fact(9, "Angka", 2023, None, "a"), fact(10, "Angka", 2023, None, "b"),
    ], FACTS_SCHEMA)
    rows = R.cross_source_comparison(facts).collect()
    assert sorted((r.tahun, r.source_ref, r.n_sources, r.agree) for r in rows) == [
        (2020, "a", 2, True), (2020, "b", 2, True), (2021, "a", 2, False), (2021, "b", 2, False),
        (2023, "a", 2, True), (2023, "b", 2, True)]


def test_latest_revision_is_by_time_then_id(spark):
    def fact(i, value, at):
        return (i, "k", "e", 2020, Decimal(value), "u", "{}", "api", "s", str(i), at, at)

    late = dt.datetime(2025, 3, 1, 12, 0, 0, 2)
    facts = spark.createDataFrame(
        [fact(9, 1, late.replace(microsecond=1)), fact(3, 2, late), fact(4, 3, late), fact(2, 4, late)], FACTS_SCHEMA)
    assert [r.nilai for r in R.trend_series(facts).collect()] == [3]
    history = R.revision_history(facts).collect()[0]
    assert (history.first_nilai, history.latest_nilai) == (1, 3)
    assert "SortAggregate" not in R.trend_series(facts)._jdf.queryExecution().executedPlan().toString()


def test_corrections_add_figures_and_ignore_bad_patches(spark, tmp_path):
    patches = [(1, "res-1", 1, '{"Data 2020": "7"}', _day(1)), (2, "res-1", 2, '{"Data 2020": 8', _day(1)),
               (3, "res-1", 77, '{"Data 2020": 9}', _day(1))]
    tables = _folder(spark, tmp_path).replaced(record_patches=spark.createDataFrame(patches, PATCH_SCHEMA))
    store = FactStore(spark, str(tmp_path / "store"))
    first = V.load_corrections(tables, store, RUN_TS, "a").collect()
    assert sorted((r.elemen, r.tahun, int(r.nilai)) for r in first) == [("A", 2020, 1), ("A", 2020, 7)]
    new = next(r for r in first if r.nilai == 7)
    assert json.loads(new.raw_json)["Data 2020"] == "7" and new.ingested_at == RUN_TS
    assert sorted(V.load_corrections(tables, store, RUN_TS, "b").collect()) == sorted(first)
    assert [r.reasons for r in spark.read.parquet(f"{store.root}/quarantine").where("run_id = 'a'").collect()] == [
        ["value_out_of_range"]]


def test_reconciliation_lists_revised_gone_and_missing_facts(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    gone = spark.createDataFrame([
        (2, "kesehatan", "Z", None, None, "Unit", "{}", "api", "res-1", "zz", _day(1), _day(1)),
        (3, "kesehatan", "Z", None, None, "Unit", "{}", "api", "res-2", "yy", _day(1), _day(1))], FACTS_SCHEMA)
    tables = tables.replaced(facts_long=tables.facts.unionByName(gone))
    rows = V.source_reconciliation(tables, FactStore(spark, str(tmp_path / "work")), "r").collect()
    assert sorted((r.status, r.fact_id or 0, r.elemen, r.tahun or 0) for r in rows) == [
        ("gone", 2, "Z", 0), ("missing", 0, "A", 2020), ("missing", 0, "B", 2020), ("missing", 0, "C", 2021),
        ("revised", 1, "A", 2020)]


def test_live_runs_continue_at_the_stores_own_offsets(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    store = FactStore(spark, str(tmp_path / "store"))
    api = tmp_path / "api" / "res-1"
    api.mkdir(parents=True)

    def serve(offset, total, *names):
        records = [{"_id": offset + i, "Elemen": n, "Data 2020": 5} for i, n in enumerate(names)]
        (api / f"{offset}.json").write_text(json.dumps({"success": True, "result": {
            "resource_id": "res-1", "records": records, "total": total, "limit": 100, "offset": offset}}))

    def run(run_id, day):
        fetch = lambda resources: read_pages(
            spark, resources, f"file://{tmp_path}/api/{{resource}}/{{offset}}.json", backoff=0, pause=0)
        facts = I.run_live_ingest(tables, store, fetch, run_ts=_day(day), run_id=run_id).facts()
        asked = spark.read.parquet(f"{store.run_dir(run_id)}/pages").where("resource_id = 'res-1'")
        return {r.elemen for r in facts.where("nilai = 5").collect()}, {r.req_offset for r in asked.collect()}

    serve(0, 2, "P", "Q")
    assert run("one", 1) == ({"P", "Q"}, {0})
    serve(0, 3, "changed", "Q")
    serve(2, 3, "R")
    assert run("two", 2) == ({"P", "Q", "R"}, {2})
    serve(3, 3)
    assert run("three", 3) == ({"P", "Q", "R"}, {3})
    assert {r.source_ref: r.last_offset for r in store.read_offsets().collect()} == {"res-1": 3, "res-9": 7}


def test_live_pages_are_asked_for_in_a_fixed_order():
    assert ScanOptions("http://x/q?id={resource}&offset={offset}&limit={limit}").url("r", 0, 5).endswith("&sort=_id")


def test_an_interrupted_publish_is_finished_by_the_next_writer(spark, tmp_path, monkeypatch):
    tables = _folder(spark, tmp_path)
    store = FactStore(spark, str(tmp_path / "store"))

    def stop(self, staging):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(FactStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            I.run_ingest(tables, store, I.RunOptions("api", fail_fast=False), RUN_TS, "x")
    assert store.fact_table().where("elemen = 'B'").isEmpty()
    store.recover()
    assert store.fact_table().where("elemen = 'B'").count() == 1
    monkeypatch.setattr(FactStore, "_publish", stop)
    store.recover()  # nothing is left to publish


def test_the_first_merge_becomes_the_table_without_a_copy(spark, tmp_path, monkeypatch):
    tables, store = _folder(spark, tmp_path), FactStore(spark, str(tmp_path / "store"))
    written = []
    publish = FactStore._publish

    def watched(self, staging):
        written.append({p.name: p.stat().st_ino for p in Path(staging).rglob("*.parquet")})
        publish(self, staging)

    monkeypatch.setattr(FactStore, "_publish", watched)
    run = lambda run_id: I.run_ingest(
        tables, store, I.RunOptions("api", use_offsets=False, fail_fast=False), RUN_TS, run_id)
    facts = run("x").facts().collect()
    assert {p.name: p.stat().st_ino for p in Path(store.facts_path).rglob("*.parquet")} == written[0] != {}
    assert sorted(run("y").facts().collect(), key=str) == sorted(facts, key=str)


def test_upsert_reads_only_the_partitions_of_its_sources(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    store = FactStore(spark, str(tmp_path / "store"))
    I.run_ingest(tables, store, I.RunOptions("api", fail_fast=False), RUN_TS, "x")
    load = spark.read.parquet(f"{store.run_dir('x')}/load").where("size(reasons) = 0")
    plan = store.read_sources(dedup_by_hash(load))._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
