"""Ingest runs over small tables written by the test."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from factloom.plans import ingest as I
from factloom.plans.store import FactStore
from factloom.tables import Tables
from test_normalize import PAGE_SCHEMA, SPEC_SCHEMA, _spec
from test_streaming import FACTS_SCHEMA

FILES_SCHEMA = "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp_ntz, content binary"
OFFSETS_SCHEMA = ("checkpoint_id bigint, source_type string, source_ref string, last_offset int, "
                  "last_processed_at timestamp_ntz")
LOG_SCHEMA = ("log_id bigint, source_type string, source_ref string, kategori string, status string, "
              "total_records int, new_records int, updated_records int, error_message string, "
              "started_at timestamp_ntz, completed_at timestamp_ntz")
PATCH_SCHEMA = ("patch_id bigint, resource_id string, record_id bigint, patch_json string, "
                "submitted_at timestamp_ntz")
RUN_TS = dt.datetime(2026, 6, 1)


def _folder(spark, tmp_path):
    # Every table below is made up for the test.
    ts = dt.datetime(2025, 1, 1)
    good = [{"_id": 1, "Elemen": "A", "Satuan": "Unit", "Data 2020": "1", "Data 2021": 1e15},
            {"_id": 2, "Elemen": "B", "Satuan": "Unit", "Data 2020": "2"}]
    pages = [
        (1, "res-1", 0, 100, 1, ts, 200, True, ("res-1", [json.dumps(r) for r in good], 2, 100, 0), None),
        (2, "res-2", 0, 100, 1, ts, 503, None, None, "Request failed with status code 503"),
    ]
    specs = [
        _spec(1, "res-1", year_column_regex=r"Data (\d{4})", unit_field="Satuan"),
        _spec(2, "res-2", year_column_regex=r"Data (\d{4})"),
        _spec(3, None, source_type="csv", file_path="./data/x.csv", elemen_field="nama",
              tahun_field="tahun", nilai_field="jumlah", satuan_field="satuan", delimiter=",",
              has_header=True, encoding="utf8"),
    ]
    csv = b"nama,tahun,jumlah,satuan\nC,2021,5,Unit\n"
    stored = [(1, "kesehatan", "A", 2020, decimal.Decimal("1"), "Unit", "{}", "api", "res-1",
               "d3f6a4e0b1a0d1c6f4a2a3cbd08b5ad0e9b0f1a2c3d4e5f60718293a4b5c6d7e", ts, ts)]
    tables = {
        "api_pages": spark.createDataFrame(pages, PAGE_SCHEMA),
        "source_specs": spark.createDataFrame(specs, SPEC_SCHEMA),
        "landed_files": spark.createDataFrame([(1, "/landing/x.csv", len(csv), ts, csv)], FILES_SCHEMA),
        "facts_long": spark.createDataFrame(stored, FACTS_SCHEMA),
        "load_offsets": spark.createDataFrame([(1, "api", "res-9", 7, ts)], OFFSETS_SCHEMA),
        "run_log": spark.createDataFrame([], LOG_SCHEMA),
        "record_patches": spark.createDataFrame([], PATCH_SCHEMA),
    }
    folder = tmp_path / "tables"
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return Tables(spark, str(folder))


def test_fail_fast_run(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    store = FactStore(spark, str(tmp_path / "store"))
    result = I.run_ingest(tables, store, I.RunOptions("all"), RUN_TS, "r1")
    fates = {r.source_id: r.fate for r in result.plan.collect()}
    assert fates == {1: "written", 2: "failed", 3: "skipped"}
    facts = {(r.source_ref, r.elemen, r.tahun): r for r in result.facts().collect()}
    assert ("res-1", "B", 2020) in facts and ("res-1", "A", 2020) in facts
    assert ("res-1", "A", 2021) not in facts
    assert all(r.source_ref != "x.csv" for r in facts.values())
    assert facts[("res-1", "B", 2020)].ingested_at == RUN_TS
    quarantined = spark.read.parquet(f"{store.root}/quarantine").collect()
    assert [q.reasons for q in quarantined] == [["value_out_of_range"]]
    log = sorted((r.source_ref, r.seq, r.status) for r in store.read_run_log().collect())
    assert log == [("res-1", 1, "started"), ("res-1", 2, "completed"),
                   ("res-2", 1, "started"), ("res-2", 2, "failed")]
    offsets = {r.source_ref: r.last_offset for r in store.read_offsets("r1").collect()}
    assert offsets == {"res-1": 2, "res-9": 7}


def test_rerun_gives_equal_rows_and_filtered_run_saves_no_offsets(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    first = FactStore(spark, str(tmp_path / "a"))
    second = FactStore(spark, str(tmp_path / "b"))
    rows_a = sorted(I.run_ingest(tables, first, I.RunOptions("api"), RUN_TS, "x").facts().collect())
    rows_b = sorted(I.run_ingest(tables, second, I.RunOptions("api"), RUN_TS, "x").facts().collect())
    assert rows_a == rows_b
    again = sorted(I.run_ingest(tables, first, I.RunOptions("api"), RUN_TS, "y").facts().collect())
    assert again == rows_a
    third = FactStore(spark, str(tmp_path / "c"))
    I.run_ingest(tables, third, I.RunOptions("api", since=2021), RUN_TS, "z")
    assert not (tmp_path / "c" / "offsets").exists()


def test_full_refresh_skips_failures_and_loads_files(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    store = FactStore(spark, str(tmp_path / "store"))
    opts = I.RunOptions("all", use_offsets=False, fail_fast=False)
    result = I.run_ingest(tables, store, opts, RUN_TS, "f")
    fates = {r.source_id: r.fate for r in result.plan.collect()}
    assert fates == {1: "written", 2: "failed", 3: "written"}
    refs = {r.source_ref for r in result.facts().where(F.col("elemen") == "C").collect()}
    assert refs == {"x.csv"}
