"""Decimal commas, and complete rows of files that are refused as a whole."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factloom.functions.numbers import has_decimal_comma, value_prefix, with_decimal_point
from factloom.plans.ingest import RunOptions, run_ingest
from factloom.plans.salvage import salvage_files
from factloom.plans.store import FactStore
from factloom.sources.decoders import parse_uneven
from test_normalize import SPEC_SCHEMA, _spec
from test_runs import FILES_SCHEMA, RUN_TS, _folder


@pytest.mark.parametrize(("text", "value"), [
    ("12,5", 12.5), ("1.234,56", 1234.56), ("85,5%", 85.5), ("1,250", 1250.0), ("1,2,3", 123.0),
    ("1,5.2", 15.2), ("12,5\n", 12.5), (",5", 0.5), ("7", 7.0), ("-", None), (None, None)])
def test_decimal_commas(spark, text, value):
    cell = F.lit(text).cast("string")
    read = value_prefix(F.when(has_decimal_comma(cell), with_decimal_point(cell)).otherwise(cell))
    assert spark.range(1).select(read).first()[0] == value


def _with_file(spark, tables, name, content, **fields):
    """The tables with one made-up landed file and its spec added."""
    spec = _spec(9, None, source_type="csv", file_path=name, delimiter=",", has_header=True, encoding="utf8",
                 **{"elemen_field": "nama", "tahun_field": "tahun", "nilai_field": "jumlah"} | fields)
    landed = [(9, f"/landing/{name}", len(content), dt.datetime(2025, 1, 1), content)]
    return tables.replaced(
        source_specs=tables.specs.unionByName(spark.createDataFrame([spec], SPEC_SCHEMA)),
        landed_files=tables.files.unionByName(spark.createDataFrame(landed, FILES_SCHEMA)))


def _values(store, ref):
    return {(r.elemen, r.nilai) for r in store.fact_table().where(F.col("source_ref") == ref).collect()}


def test_reload_with_decimal_commas_replaces_misread_facts(spark, tmp_path):
    tables = _with_file(spark, _folder(spark, tmp_path), "c.csv",
                        b'nama,tahun,jumlah\nA,2020,"12,5"\nB,2020,"1,250"\nC,2020,"2,5"\nC,2020,25\n')
    store = FactStore(spark, str(tmp_path / "store"))
    options = RunOptions("all", use_offsets=False, fail_fast=False)
    run_ingest(tables, store, options, RUN_TS, "usual")
    assert _values(store, "c.csv") == {("A", Decimal(125)), ("B", Decimal(1250)), ("C", Decimal(25))}

    none = tables.replaced(source_specs=tables.specs.withColumn("decimal_comma", F.lit(False)))
    before = sorted(store.fact_table().collect(), key=str)
    run_ingest(none, store, options, RUN_TS, "none")
    assert sorted(store.fact_table().collect(), key=str) == before

    comma = tables.replaced(source_specs=tables.specs.withColumn("decimal_comma", F.lit(True)))
    for run in ("first", "again"):
        run_ingest(comma, store, options, RUN_TS, run)
        # 25 is also stated as such, so it stays
        assert _values(store, "c.csv") == {
            ("A", Decimal("12.5")), ("B", Decimal(1250)), ("C", Decimal("2.5")), ("C", Decimal(25))}
    assert _values(store, "x.csv") == {("C", Decimal(5))}


def test_fact_stored_without_its_source_is_not_repeated(spark, tmp_path):
    tables = _folder(spark, tmp_path)
    options = RunOptions("all", use_offsets=False, fail_fast=False)
    expected = {r.hash_key for r in run_ingest(
        tables, FactStore(spark, str(tmp_path / "a")), options, RUN_TS, "a").facts().collect()}
    known = FactStore(spark, str(tmp_path / "a")).fact_table().where("elemen = 'C'")
    lost = known.select(F.lit(7).cast("bigint").alias("fact_id"), *known.columns).withColumn(
        "source_ref", F.lit(None).cast("string"))
    store = FactStore(spark, str(tmp_path / "b"))
    run_ingest(tables.replaced(facts_long=tables.facts.unionByName(lost)), store, options, RUN_TS, "b")
    rows = store.fact_table().collect()
    assert len(rows) == len(expected) and {r.hash_key for r in rows} == expected
    assert all(r.source_ref for r in rows)


def test_uneven_records():
    assert parse_uneven(b"a,b\n1,2\n") == ([], [])
    assert parse_uneven(b"a,b\n1,2\n3\n") == (["a", "b"], [["1", "2"], ["3"]])
    assert parse_uneven(b"1,2\n3\n4,5,6\n7,8,9\n8,9\n", has_header=False)[0] == ["0", "1", "2"]


def test_complete_records_of_a_refused_file_are_loaded(spark, tmp_path):
    tables = _with_file(spark, _folder(spark, tmp_path), "u.CSV",
                        b"nama,tahun,jumlah\nA,2020,1\nB,2020\nC,2021,3\nD,2021,4,x\n")
    store = FactStore(spark, str(tmp_path / "store"))
    first = sorted(salvage_files(tables, store, RUN_TS, "s").collect(), key=str)
    assert _values(store, "u.CSV") == {("A", Decimal(1)), ("C", Decimal(3))}
    assert _values(store, "x.csv") == set()  # an accepted file adds nothing
    left = spark.read.parquet(f"{store.root}/incomplete_records")
    assert {(r.file_id, r.src_row, tuple(r.record)) for r in left.collect()} == {
        (9, 2, ("B", "2020")), (9, 4, ("D", "2021", "4", "x"))}
    assert {(r.source_ref, r.status, r.total_records) for r in store.read_run_log().collect()} == {
        ("u.CSV", "started", 0), ("u.CSV", "completed", 2)}
    assert sorted(salvage_files(tables, store, RUN_TS, "t").collect(), key=str) == first


def test_a_refused_file_without_a_mapped_column_fails(spark, tmp_path):
    tables = _with_file(spark, _folder(spark, tmp_path), "u.csv", b"nama,tahun,jumlah\nA,2020,1\nB,2020\n",
                        satuan_field="unit")
    store = FactStore(spark, str(tmp_path / "store"))
    salvage_files(tables, store, RUN_TS, "s")
    assert _values(store, "u.csv") == set()
    (end,) = store.read_run_log().where("seq = 2").collect()
    assert (end.status, end.error_message) == ("failed", "missing columns: unit")
