import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from factloom.functions.json import record_map
from factloom.operators import normalize as N
from factloom.sources.pages import api_page_unnest
from factloom.sources.specs import spec_validation, with_spec_checks

PAGE_SCHEMA = (
    "fetch_id bigint, resource_id string, req_offset bigint, req_limit int, attempt int, "
    "fetched_at timestamp_ntz, http_status int, success boolean, "
    "result struct<resource_id:string, records:array<string>, total:bigint, `limit`:int, "
    "`offset`:bigint>, error string"
)
SPEC_SCHEMA = (
    "source_id bigint, source_type string, kategori string, resource_id string, "
    "file_path string, description string, elemen_field string, tahun_field string, "
    "nilai_field string, satuan_field string, year_column_regex string, unit_field string, "
    "delimiter string, has_header boolean, encoding string, maintainer_email string"
)

WIDE_RECORDS = [
    {"_id": 1, "Elemen": " Puskesmas ", "Satuan": "Unit", "Data 2019": "1,250", "Data 2020": 25,
     "Data 2021": "-"},
    {"_id": 2, "Elemen": "Posyandu", "Satuan": " ", "Data 2020": None},
    {"_id": 3, "Elemen": "  ", "Data 2019": "7"},
    {"_id": 4, "Elemen": "Klinik", "Satuan": "Unit", "Sumber Data 2021": "Dinas", "data 2022": "9"},
]
LONG_RECORDS = [
    {"indicator": {"name": "Sekolah"}, "period": {"year": "2020/2021"}, "value": "1,234.5"},
    {"indicator": {"name": " "}, "period": {"year": 2021}, "value": 3},
]


def _spec(source_id, resource_id, **fields):
    row = {c.split()[0]: None for c in SPEC_SCHEMA.split(", ")}
    row.update(source_id=source_id, source_type="api", kategori="kesehatan",
               resource_id=resource_id, description="made-up source", elemen_field="Elemen")
    row.update(fields)
    return row


def _inputs(spark):
    ts = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame([
        (1, "res-1", 0, 100, 1, ts, 200, True,
         ("res-1", [json.dumps(r) for r in WIDE_RECORDS], 4, 100, 0), None),
        (1, "res-1", 0, 100, 1, ts, 200, True,
         ("res-1", [json.dumps(r) for r in WIDE_RECORDS], 4, 100, 0), None),
        (2, "res-2", 0, 100, 1, ts, 200, True,
         ("res-2", [json.dumps(r) for r in LONG_RECORDS], 2, 100, 0), None),
        (3, "res-2", 2, 100, 1, ts, 502, None, None, "Request failed"),
    ], PAGE_SCHEMA)
    specs = spark.createDataFrame([
        _spec(1, "res-1", year_column_regex=r"Data (\d{4})", unit_field="Satuan"),
        _spec(2, "res-2", elemen_field="indicator.name", tahun_field="period.year",
              nilai_field="value", satuan_field="meta.unit"),
        _spec(3, "res-3", year_column_regex=r"Data (\d{4}"),
        _spec(4, "res-4", year_column_regex=r"Data \d{4}"),
        _spec(5, None, source_type="csv", file_path="./data/x.txt", elemen_field="a"),
    ], SPEC_SCHEMA)
    return pages, specs


def test_unnest_counts_copies_once(spark):
    pages, _ = _inputs(spark)
    rows = api_page_unnest(pages).collect()
    assert len(rows) == 6
    assert sorted(r.src_row for r in rows if r.resource_id == "res-1") == [0, 1, 2, 3]


def test_wide_records_unpivot(spark):
    pages, specs = _inputs(spark)
    recs = N.api_records_with_specs(api_page_unnest(pages), with_spec_checks(specs))
    facts = N.wide_api_facts(recs).collect()
    got = sorted((f.elemen, f.tahun, f.nilai, f.satuan) for f in facts)
    assert got == sorted([
        ("Puskesmas", 2019, 1250.0, "Unit"), ("Puskesmas", 2020, 25.0, "Unit"),
        ("Puskesmas", 2021, None, "Unit"), ("Posyandu", 2020, None, None),
        ("Klinik", 2021, None, "Unit"),
    ])
    posyandu = [f for f in facts if f.elemen == "Posyandu"][0]
    assert posyandu.hash_key == "13597fb88b772a2a20b163b563b04cee3f098b5019e53151aceac3bc4d8501fc"
    klinik = [f for f in facts if f.elemen == "Klinik"][0]
    assert klinik.src_col == 3
    assert json.loads(klinik.raw_json)["__value_from__"] == "Sumber Data 2021"
    assert json.loads(klinik.raw_json)["data 2022"] == "9"


def test_provenance_marks_every_fact_but_writes_its_record_once(spark):
    """The records are made up for the test."""
    texts = ['{"Elemen":"a \\"b\\" é\\n","Data \\"1\\" 2020":1,"x":{"y":[null,1.50]},"Data 2021":null}',
             '{"__value_from__":"old","Elemen":"c","Data 2022":"7"}', '{"__value_from__":"Data 2023"}']
    recs = spark.createDataFrame([(1, row, text) for row, text in enumerate(texts)], "fetch_id bigint, src_row bigint, record string")
    recs = recs.select("*", F.lit("wide").alias("layout"), F.lit(True).alias("pattern_ok"), F.lit(1).alias("pattern_groups"),
                       F.when(F.col("src_row") == 2, "__value_from__").otherwise("Elemen").alias("elemen_field"),
                       F.lit(r"(?:Data .*|__value_from__)(\d{4})?").alias("year_column_regex"), record_map(F.col("record")).alias("m"))
    facts = N.fact_provenance(recs)
    found = facts.collect()
    assert len(found) == 5
    for fact in found:
        assert json.loads(fact.raw_json) == json.loads(texts[fact.src_row]) | {"__value_from__": fact.value_from}
    assert [f.raw_json for f in found if f.src_row == 2] == ['{"__value_from__":"__value_from__"}']
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert "map_filter" not in plan[:plan.index("posexplode(")]


def test_long_records_follow_dotted_paths(spark):
    pages, specs = _inputs(spark)
    recs = N.api_records_with_specs(api_page_unnest(pages), with_spec_checks(specs))
    facts = N.long_api_facts(recs).collect()
    assert [(f.elemen, f.tahun, f.nilai, f.satuan) for f in facts] == [
        ("Sekolah", 2020, 1234.5, None)]


def test_spec_problems_listed_in_order(spark):
    _, specs = _inputs(spark)
    got = {r.source_id: r.problems for r in spec_validation(specs).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == ["bad_regex"]
    assert got[4] == ["no_group"]
    assert got[5] == ["no_mapping", "bad_extension"]


def test_since_limit_and_reasons(spark):
    rows = [("api", 1, i, 0, "r", y, v, "k" * (70 if i == 3 else 3))
            for i, (y, v) in enumerate([(None, 1.0), (0, 2.0), (2019, 3.0), (2020, 1e15),
                                        (2021, 99999999999999.99995)])]
    df = spark.createDataFrame(rows, "source_type string, origin_id long, src_row long, "
                               "src_col int, source_ref string, tahun int, nilai double, "
                               "kategori string").withColumns({
        "elemen": F.lit("e"), "satuan": F.lit(None).cast("string"),
        "load_ts": F.lit(None).cast("timestamp")})
    kept = sorted(r.src_row for r in N.since_filter(df, 2020).collect())
    assert kept == [0, 1, 3, 4]
    first_two = sorted(r.src_row for r in N.limit_per_source(df, 2).collect())
    assert first_two == [0, 1]
    reasons = {r.src_row: r.reasons for r in N.with_reasons(df).collect()}
    assert reasons[3] == ["kategori_too_long", "value_out_of_range"]
    assert reasons[4] == ["value_out_of_range"]
    assert reasons[0] == []


@pytest.mark.parametrize("n", [10, 1_001, 50_000])
def test_limit_keeps_the_first_facts_of_every_source(spark, n):
    source = F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    facts = spark.range(90_000).repartition(13).select(
        F.lit("api").alias("source_type"), F.when(F.col("id") % 11 > 0, source).alias("source_ref"),
        F.lit(None).cast("timestamp_ntz").alias("load_ts"), F.floor(F.col("id") / 700).alias("origin_id"),
        (F.col("id") % 700).alias("src_row"), F.lit(0).alias("src_col"), "id",
        F.repeat(F.lit("payload"), 9).alias("raw_json"))
    by_source = {}
    for row in facts.select("source_ref", "id").collect():
        by_source.setdefault(row["source_ref"], []).append(row["id"])
    expected = {i for ids in by_source.values() for i in sorted(ids)[:n]}
    found = [row["id"] for row in N.limit_per_source(facts, n).select("id").collect()]
    assert len(found) == len(expected) and set(found) == expected
