import datetime as dt
import re

from factloom.operators.upsert import STORE_COLUMNS, dedup_by_hash, merge_facts, merge_rows, merged_rows
from factloom.functions.fingerprint import fingerprint_of_double

LOAD = ("kategori string, elemen string, tahun int, nilai double, satuan string, "
        "raw_json string, source_type string, source_ref string, source_id long, "
        "load_ts timestamp_ntz, origin_id long, src_row long, src_col int")


def _load(spark, facts, origin):
    rows = [("k", e, t, v, "Unit", f'{{"run":{origin},"i":{i}}}', "api", "r", 1,
             dt.datetime(2025, 1, origin), origin, i, 0) for i, (e, t, v) in enumerate(facts)]
    df = spark.createDataFrame(rows, LOAD)
    return df.withColumn("hash_key", fingerprint_of_double())


def _empty_store(spark):
    schema = ("kategori string, elemen string, tahun int, nilai decimal(18,4), satuan string, "
              "raw_json string, source_type string, source_ref string, hash_key string, "
              "ingested_at timestamp_ntz, updated_at timestamp_ntz, load_ts timestamp_ntz, "
              "origin_id bigint, src_row bigint, src_col int")
    return spark.createDataFrame([], schema)


def test_upsert_sequence(spark):
    runs = [
        [("A", 2021, 25.0), ("A", 2021, 25.0), ("B", 2022, 45.0)],
        [("A", 2021, 25.0), ("A", 2021, 25.0), ("B", 2022, 45.0)],
        [("A", 2021, 26.0)],
        [("A", 2021, 25.0)],
    ]
    expected_rows = [2, 2, 3, 3]
    expected_new = [2, 0, 1, 0]
    stored = _empty_store(spark)
    for n, facts in enumerate(runs, start=1):
        batch = dedup_by_hash(_load(spark, facts, n))
        known = {r.hash_key for r in stored.collect()}
        new = sum(1 for r in batch.collect() if r.hash_key not in known)
        stored = spark.createDataFrame(
            merge_facts(stored, batch, dt.datetime(2026, 1, n)).collect(),
            _empty_store(spark).schema)
        assert stored.count() == expected_rows[n - 1]
        assert new == expected_new[n - 1]
    rows = {(r.elemen, float(r.nilai)): r for r in stored.collect()}
    a25 = rows[("A", 25.0)]
    assert a25.ingested_at == dt.datetime(2026, 1, 1)
    assert a25.updated_at == dt.datetime(2026, 1, 4)
    assert rows[("A", 26.0)].updated_at == dt.datetime(2026, 1, 3)
    assert list(stored.columns) == list(STORE_COLUMNS)


def test_dedup_keeps_last_payload_and_counts_copies(spark):
    batch = dedup_by_hash(_load(spark, [("A", 2021, 25.0), ("A", 2021, 25.0)], 1)).collect()
    assert len(batch) == 1
    assert batch[0].n_copies == 2 and batch[0].src_row == 1


def test_merge_shuffles_every_payload_once(spark):
    load = _load(spark, [("A", 2021, 25.0), ("A", 2021, 25.0), ("B", 2022, 45.0)], 1)
    merged = merged_rows(merge_rows(_empty_store(spark), load), dt.datetime(2026, 1, 1))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [("rangepartitioning", "_source")]
    assert merged.count() == 2


def test_merge_finds_facts_stored_without_their_source_and_repeated_ones(spark):
    batch = _load(spark, [("A", 2021, 25.0)], 3)
    key = batch.first().hash_key
    row = lambda source, day, unit, key: ("k", "A", 2021, None, unit, "{}", "api", source, key, dt.datetime(2025, 1, 1),
                                          dt.datetime(2025, 1, day), None, None, None, None)
    stored = spark.createDataFrame(
        [row(None, 1, "old", key), row("r", 2, "old", "other"), row(None, 3, "latest", "other")],
        _empty_store(spark).schema)
    merged = {r.hash_key: r for r in merge_facts(stored, batch, dt.datetime(2026, 1, 1)).collect()}
    assert (merged[key].source_ref, merged[key].ingested_at) == ("r", dt.datetime(2025, 1, 1))
    assert merged["other"].satuan == "latest" and len(merged) == 2
    kept = merge_facts(stored, batch, dt.datetime(2026, 1, 1), withdrawn=stored.where("satuan = 'latest'")).collect()
    assert [r.hash_key for r in kept] == [key]


def test_merge_shuffles_packed_fingerprints_and_returns_them_unchanged(spark):
    keys = ["0f" * 32, "0F" * 32, "0f" * 16, "0f" * 32 + "\n", "", "é", "a\x00", None]
    day = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(
        [("k", "A", 2021, None, "Unit", "{}", "api", "r", key, day, day, None, None, None, None) for key in keys],
        _empty_store(spark).schema)
    merged = merged_rows(merge_rows(stored, _load(spark, [("A", 2021, 25.0)], 1).limit(0)), day)
    assert sorted(map(repr, (r.hash_key for r in merged.collect()))) == sorted(map(repr, keys))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):]
    assert "unhex(hash_key" in shuffled
