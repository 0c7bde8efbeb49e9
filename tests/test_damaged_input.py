"""One damaged input fails alone; sizes and small counts are exact."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from factloom.functions.numbers import byte_size_text
from factloom.operators.quality import payload_merge, payload_parse
from factloom.operators.reports import approx_category_stats
from factloom.plans.ingest import RunOptions, run_ingest
from factloom.plans.store import FactStore, new_store_root
from factloom.sources.decoders import parse_delimited
from factloom.sources.files import decode_latest
from factloom.tables import Tables


def test_carriage_return_and_long_cells_stay_in_their_record():
    long = "x" * 200_000
    header, rows = parse_delimited(f"a,b\r\n1,one\rtwo\n2,{long}\n".encode())
    assert header == ["a", "b"] and rows == [["1", "one\rtwo"], ["2", long]]


def test_damaged_workbook_does_not_stop_other_files(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("xl/workbook.xml", "<workbook>" + "made up for the test" * 9 + "</workbook>")
    damaged = packed.getvalue().replace(b"made up for", b"damaged for", 1)
    stamp = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    files = spark.createDataFrame(
        [(1, "/landing/bad.xlsx", damaged), (2, "/landing/good.csv", b"a,b\n1,2\n")],
        "file_id bigint, file_path string, content binary").withColumn("modified_at", stamp).withColumn(
        "size_bytes", F.length("content").cast("bigint"))
    specs = spark.createDataFrame(
        [(1, "csv", "bad.xlsx"), (2, "csv", "good.csv")],
        "source_id bigint, source_type string, file_path string").withColumns({
            "delimiter": F.lit(","), "has_header": F.lit(True), "encoding": F.lit("utf8")})
    found = {r["file_id"]: r["error"] for r in decode_latest(files, specs).where("kind = 'file'").collect()}
    assert found[1] and found[2] is None


PAYLOADS = {1: '\n\t{"x": 2}\n', 2: '{"a":1}] x', 3: "{'a': 1}", 4: "NaN", 5: None, 6: " [] ", 7: '{"x":2}]'}


def test_payloads_are_valid_only_as_a_whole(spark):
    patches = spark.createDataFrame(list(PAYLOADS.items()), "patch_id bigint, patch_json string")
    found = {r["patch_id"]: (r["valid"], r["is_object"], r["parsed"]) for r in payload_parse(patches).collect()}
    assert found == {1: (True, True, '{"x":2}'), 6: (True, False, "[]")} | {
        i: (False, True, "{}") for i in (2, 3, 4, 5, 7)}


def test_only_whole_objects_are_merged(spark):
    stamp = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    patches = spark.createDataFrame([("r", 5, i, p) for i, p in PAYLOADS.items()],
                                    "resource_id string, record_id bigint, patch_id bigint, patch_json string"
                                    ).withColumn("submitted_at", stamp)
    records = spark.createDataFrame([("r", 1, 0, '{"_id":5,"x":1}')],
                                    "resource_id string, fetch_id bigint, src_row bigint, record string"
                                    ).withColumn("fetched_at", stamp)
    (row,) = payload_merge(records, patches).collect()
    assert (row["n_patches"], row["merged"]) == (1, '{"_id":5,"x":2}')


@pytest.mark.parametrize(("size", "text"), [
    (0, "0 Bytes"), (1023, "1023 Bytes"), (1536, "1.5 KB"), (1048576, "1 MB"), (1074790, "1.02 MB"),
    (2**60, "1048576 TB")])
def test_sizes_are_rounded_once(spark, size, text):
    assert spark.range(1).select(byte_size_text(F.lit(size).cast("bigint"))).first()[0] == text


def test_small_distinct_counts_are_exact(spark):
    facts = spark.range(20_000).select(
        F.concat(F.lit("k"), F.floor(F.col("id") / 10)).alias("kategori"),
        F.concat(F.lit("e"), "id").alias("elemen"), F.concat(F.lit("s"), "id").alias("source_ref"),
        F.lit(2020).alias("tahun"))
    rows = approx_category_stats(facts)
    assert rows.where("unique_elements = 10 and data_sources = 10").count() == 2000


def test_unknown_source_is_logged_as_failed(spark, data_dir):
    store = FactStore(spark, new_store_root(spark, "test-unknown"))
    run_ingest(Tables(spark, f"{data_dir}/sf0.001"), store, RunOptions(mode="single", source="no-such-source"))
    (event,) = store.read_run_log().collect()
    assert (event["source_ref"], event["status"]) == ("no-such-source", "failed")
