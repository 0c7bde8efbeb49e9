import json

from factloom.operators import quality as Q
from factloom.operators.runlog import run_log_patch


def test_email_rule(spark):
    emails = [("a@b.c",), ("a @b.c",), ("a@@b.c",), ("a@b.c\n",), ("a@bc",), (None,), ("A@B.CO",)]
    specs = spark.createDataFrame([(i, e) for i, (e,) in enumerate(emails)],
                                  "source_id long, maintainer_email string")
    got = [r.valid for r in Q.email_validity_audit(specs).orderBy("source_id").collect()]
    assert got == [True, False, False, False, False, False, True]


def test_year_validity(spark):
    facts = spark.createDataFrame([("api", "r", y) for y in (None, 1899, 1900, 2035, 2036)],
                                  "source_type string, source_ref string, tahun int")
    row = Q.year_validity_audit(facts, 2025).collect()[0]
    assert (row.n_facts, row.n_invalid) == (5, 2)


def test_payload_parse_validity(spark):
    texts = ['{"a":1}', ' [1,2] ', "[1,2] x", "{'Satuan': 'Unit'}", None, "NaN", "", '"s"',
             '{"a":1,}']
    # The payloads are made up for the test, including the malformed ones.
    patches = spark.createDataFrame(list(enumerate(texts)), "patch_id long, patch_json string")
    got = {r.patch_id: (r.valid, r.is_object, r.parsed)
           for r in Q.payload_parse(patches).collect()}
    assert got[0] == (True, True, '{"a":1}')
    assert got[1][:2] == (True, False)
    for i in (2, 3, 4, 5, 6, 8):
        assert got[i] == (False, True, "{}")
    assert got[7][:2] == (True, False)


def test_payloads_keep_half_characters_and_numbers_of_any_size(spark):
    # Made up for the test: half a character, numbers that no float or short integer holds, deep nesting.
    texts = ['{"a":"\\ud83d","b":"\\ud83d\\ude00é"}', '{"a":1e999}', "9" * 5000, "[" * 100_000, '{"a":1.50}']
    patches = spark.createDataFrame(list(enumerate(texts)), "patch_id long, patch_json string")
    got = {r.patch_id: (r.valid, r.parsed) for r in Q.payload_parse(patches).collect()}
    assert got == {0: (True, '{"a":"\\ud83d","b":"😀é"}'), 1: (True, texts[1]),
                   2: (True, texts[2]), 3: (False, "{}"), 4: (True, texts[4])}


def test_recursive_merge():
    target = {"a": {"x": 1, "y": 2}, "b": [1]}
    assert Q.merge_json(target, {"a": {"y": None}, "b": [2]}) == {"a": {"x": 1, "y": None}, "b": [2]}
    assert Q.merge_json({"a": 5}, {"a": {"z": {"q": 1}}}) == {"a": {"z": {"q": 1}}}


def test_payload_merge_applies_in_order(spark):
    import datetime as dt

    ts = dt.datetime(2025, 1, 1)
    records = spark.createDataFrame([
        (1, "r", ts, 0, json.dumps({"_id": 7, "Data 2020": "1", "meta": {"u": "a", "k": 1}})),
        (2, "r", dt.datetime(2025, 2, 1), 0, json.dumps({"_id": 7, "Data 2020": "2",
                                                         "meta": {"u": "a", "k": 1}})),
    ], "fetch_id long, resource_id string, fetched_at timestamp_ntz, src_row long, record string")
    patches = spark.createDataFrame([
        (1, "r", 7, '{"meta": {"u": "b"}}', dt.datetime(2025, 3, 2)),
        (2, "r", 7, '{"Data 2020": null}', dt.datetime(2025, 3, 1)),
        (3, "r", 7, "not json", dt.datetime(2025, 3, 3)),
        (4, "r", 8, '{"x": 1}', dt.datetime(2025, 3, 3)),
    ], "patch_id long, resource_id string, record_id long, patch_json string, "
       "submitted_at timestamp_ntz")
    rows = Q.payload_merge(records, patches).collect()
    assert len(rows) == 1 and rows[0].n_patches == 2
    assert json.loads(rows[0].merged) == {"_id": 7, "Data 2020": None, "meta": {"u": "b", "k": 1}}


def test_run_log_patch_folds_events(spark):
    import datetime as dt

    t = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    events = [
        (1, "started", t[0], None), (2, "completed", t[1], t[1]),
        (3, "started", t[2], None), (4, "started", t[3], None), (5, "failed", t[4], None),
        (6, "failed", t[5], None),
    ]
    log = spark.createDataFrame(
        [("api", "r", i, "k", s, 10, 5, 5, None, st, c) for i, s, st, c in events],
        "source_type string, source_ref string, log_id long, kategori string, status string, "
        "total_records int, new_records int, updated_records int, error_message string, "
        "started_at timestamp_ntz, completed_at timestamp_ntz")
    runs = {r.first_log_id: (r.status, r.completed_at) for r in run_log_patch(log).collect()}
    assert runs == {1: ("completed", t[1]), 3: ("started", None), 4: ("failed", t[4]),
                    6: ("failed", t[5])}
