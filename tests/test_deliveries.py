"""Nested records, rebuilt facts, published periods and source profiles.

All tables are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from factloom.operators import deliveries as D
from factloom.operators import normalize as N
from factloom.plans.nested import incomplete_resources
from factloom.plans.rebuild import rebuilt_facts
from test_normalize import PAGE_SCHEMA
from test_streaming import FACTS_SCHEMA

RECORDS = "fetch_id bigint, resource_id string, fetched_at timestamp_ntz, src_row bigint, record string"
SPECS = ("source_id bigint, source_type string, kategori string, resource_id string, file_path string, "
         "elemen_field string, tahun_field string, nilai_field string, satuan_field string, "
         "year_column_regex string, unit_field string")


def _day(n):
    return dt.datetime(2025, 1, n)


def test_each_listed_observation_is_a_fact(spark):
    specs = spark.createDataFrame([
        (1, "k", "objects", "", "names.0", "obs", "at.year", "value", "unit.0"),
        (2, "k", "pairs", "", "name", "series.data", "0", "1", None),
        (3, "k", "single", "", "name", None, "dims.1.label", "values.0", "unit"),
    ], "source_id bigint, kategori string, resource_id string, description string, elemen_field string, "
       "list_field string, tahun_field string, nilai_field string, satuan_field string")
    records = [
        ("objects", {"names": [" A "], "unit": ["Km"], "obs": [{"at": {"year": 2020}, "value": "1,5"}, {"value": 2}, None]}),
        ("objects", {"names": ["A"], "obs": []}), ("objects", {"names": ["A"]}), ("objects", {"names": ["A"], "obs": {"value": 1}}),
        ("objects", {"names": [" "], "obs": [{"value": 1}]}),
        ("pairs", {"name": "B", "series": {"data": [["2021/2022", 3.25], [2022]]}}),
        ("single", {"name": "C", "dims": [{}, {"label": " 2019"}], "values": [7, "x"], "unit": "M"}),
    ]
    table = spark.createDataFrame([(i, r, _day(1), 0, json.dumps(x)) for i, (r, x) in enumerate(records)], RECORDS)
    rows = N.nested_api_facts(table, specs).collect()
    assert sorted(((r.origin_id, r.src_col), r.elemen, r.tahun, r.nilai, r.satuan) for r in rows) == [
        ((0, 0), "A", 2020, 15.0, "Km"), ((0, 1), "A", None, 2.0, "Km"), ((0, 2), "A", None, None, "Km"),
        ((5, 0), "B", 2021, 3.25, None), ((5, 1), "B", 2022, None, None), ((6, 0), "C", 2019, 7.0, "M")]
    assert N.nested_api_facts(table.limit(0), specs).count() == 0


def test_a_page_lost_after_all_attempts_is_found(spark):
    def page(fetch_id, resource, offset, ok):
        return (fetch_id, resource, offset, 2, 1, _day(1), 200 if ok else 500, ok or None,
                (resource, ["{}"], 4, 2, offset) if ok else None, None)

    pages = spark.createDataFrame([
        page(1, "a", 0, False), page(2, "a", 0, True), page(3, "b", 0, True), page(4, "b", 2, False)], PAGE_SCHEMA)
    assert [tuple(r) for r in incomplete_resources(pages).collect()] == [("b", 1)]


def test_facts_follow_a_changed_mapping(spark):
    specs = spark.createDataFrame([
        (1, "api", "new", "wide", None, "Elemen", None, None, None, r"Data (\d{4})", "Satuan"),
        (2, "api", "late", "wide", None, "Kode", None, None, None, r"Data (\d{4})", None),
        (3, "csv", "file", None, "in/x.csv", "nama", "tahun", "nilai", None, None, None),
    ], SPECS)
    wide = {"Elemen": " A ", "Satuan": "Km", "Data 2020": "1", "Data 2021": "2,5"}

    def fact(i, raw, source_type, ref, value, day):
        raw = raw if isinstance(raw, str) else json.dumps(raw)
        return (i, "old", "Old", 1999, Decimal(value), None, raw, source_type, ref, f"hash-{i}", _day(day), _day(day + i))

    facts = spark.createDataFrame([
        fact(1, wide | {"__value_from__": "Data 2021"}, "api", "wide", 9, 3),
        fact(2, wide | {"__value_from__": "Data 2021"}, "api", "wide", 8, 1),
        fact(3, wide | {"__value_from__": "Data 1990"}, "api", "wide", 7, 1), fact(4, wide, "api", "wide", 6, 1),
        fact(5, {"nama": "B", "tahun": "Tahun 2022", "nilai": "Rp 12,5"}, "csv", "x.csv", 5, 1),
        fact(6, "no json", "api", "wide", 4, 1), fact(7, wide, "api", "unknown", 3, 1),
    ], FACTS_SCHEMA)
    rows = rebuilt_facts(facts, specs)
    found = sorted((r.kategori, r.elemen, r.tahun, r.nilai, r.satuan, r.ingested_at.day, r.updated_at.day)
                   for r in rows.where("kategori <> 'old'").collect())
    assert found == [("file", "B", 2022, 125, None, 1, 6), ("new", "A", 2021, 25, "Km", 1, 4)]
    assert sorted(r.hash_key for r in rows.where("kategori = 'old'").collect()) == ["hash-3", "hash-4", "hash-6", "hash-7"]
    again = rebuilt_facts(rows.withColumn("fact_id", F.monotonically_increasing_id()), specs)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))
    comma = rebuilt_facts(facts, specs.withColumn(N.DECIMAL_COMMA, F.col("source_id") == 3))
    assert comma.where("elemen = 'B'").collect()[0].nilai == Decimal("12.5")


def test_periods_of_published_values(spark):
    def fact(day, value, year=2020, fetch=0, row=0, unit=None):
        return ("api", "r", "k", "A", unit, year, _day(day), value, fetch, row, 0)

    facts = spark.createDataFrame([
        fact(1, 1.0), fact(2, 1.00001), fact(3, 2.0), fact(3, 5.0, row=1), fact(4, None), fact(5, None), fact(6, 1.0),
        fact(1, 1.0, None), fact(9, 1e15), fact(2, 3.0, unit="Km"),
    ], "source_type string, source_ref string, kategori string, elemen string, satuan string, tahun int, "
       "load_ts timestamp_ntz, nilai double, origin_id bigint, src_row bigint, src_col int")
    rows = D.published_history(facts).collect()
    assert sorted((r.satuan or "", r.valid_from.day, r.valid_to and r.valid_to.day, r.nilai and float(r.nilai), r.n_readings)
                  for r in rows) == [
        ("", 1, 3, 1.0, 2), ("", 3, 4, 5.0, 1), ("", 4, 6, None, 2), ("", 6, None, 1.0, 1), ("Km", 2, None, 3.0, 1)]


def test_fields_of_records():
    assert D.record_fields('{"a":{"b":[1.50,{"c":null}],"d":[]},"e":" x ","f":true,"g":1e3,"h":-0.0,"e":"later"}') == {
        "a.b.0": "1.5", "a.b.1.c": None, "e": " x ", "f": "true", "g": "1000", "h": "0"}
    assert D.record_fields('{"a":"\\ud83d","b":1e999999,"c":NaN}') == {"a": "\\ud83d", "b": "1e999999", "c": "NaN"}
    assert [D.record_fields(x) for x in (None, "", "[1]", "{", "[" * 100_000)] == [{}] * 5


def test_profile_counts_every_delivery(spark):
    records = spark.createDataFrame([
        (1, "r", _day(1), 0, '{"v": 1, "t": "x", "n": null}'), (2, "r", _day(2), 0, '{"v": " 1 ", "t": " ", "n": ""}'),
        (3, "r", _day(2), 1, '{"v": "-"}'), (4, "r", _day(2), 1, None)], RECORDS)
    files = spark.createDataFrame([("x.csv", {"v": "2.5", "w": None})], "source_ref string, cells map<string,string>")
    rows = D.source_profile(records, files).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        ("r", "n", 2, 0, 0, 0, "empty"), ("r", "t", 2, 1, 1, 0, "text"), ("r", "v", 3, 3, 2, 2, "number"),
        ("x.csv", "v", 1, 1, 1, 1, "number"), ("x.csv", "w", 1, 0, 0, 0, "empty")]
