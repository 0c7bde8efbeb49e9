"""API normalisers against a plain-Python version of the same rules."""

import hashlib
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from factloom import jobs
from factloom.sources.decoders import shortest_number

WS = "".join(chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                               *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                               0x3000, 0xFEFF))


def js_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return shortest_number(repr(float(v)))
    if isinstance(v, str):
        return v
    return json.dumps(v)


def clean(s):
    if s is None:
        return None
    s = s.strip(WS)
    return s or None


def year_prefix(s):
    if s is None:
        return None
    t = s.strip(WS)
    m = re.match(r"[+-]?\d+", t)
    if not t or not m:
        return None
    v = int(m.group(0))
    return v if -2**31 <= v < 2**31 else None


def value_prefix(s):
    if s is None or s == "":
        return None
    t = s.replace(",", "").strip(WS)
    m = re.match(r"[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?", t)
    return float(m.group(0)) if m else None


def path(record, p):
    if not p:
        return (False, None)
    cur = record
    for key in p.split("."):
        if isinstance(cur, dict) and key in cur:
            cur = cur[key]
        elif isinstance(cur, list) and key.isdigit() and int(key) < len(cur):
            cur = cur[int(key)]
        else:
            return (False, None)
    return (True, cur)


def hash_of(k, e, t, n, s, r):
    parts = [k, e, None if t is None else str(t), None if n is None else js_text(n), s, r]
    text = "|".join("null" if p is None else p for p in parts)
    return hashlib.sha256(text.encode()).hexdigest()


def load(folder):
    pages = pq.read_table(f"{folder}/api_pages.parquet").to_pylist()
    specs = pq.read_table(f"{folder}/source_specs.parquet").to_pylist()
    seen, records = set(), []
    for p in pages:
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        if p["success"] and p["result"] is not None:
            for i, rec in enumerate(p["result"]["records"]):
                records.append((p["fetch_id"], p["resource_id"], p["result"]["offset"] + i, rec))
    return records, [s for s in specs if s["source_type"] == "api"]


def expected_facts(folder):
    records, specs = load(folder)
    by_res = {}
    for s in specs:
        by_res.setdefault(s["resource_id"], []).append(s)
    out = []
    for fetch_id, res, row, text in records:
        rec = json.loads(text)
        for s in by_res.get(res, []):
            found, ev = path(rec, s["elemen_field"])
            elemen = clean(js_text(ev)) if found else None
            if elemen is None:
                continue
            if s["tahun_field"] and s["nilai_field"]:
                t = year_prefix(js_text(path(rec, s["tahun_field"])[1]))
                n = value_prefix(js_text(path(rec, s["nilai_field"])[1]))
                sat = clean(js_text(path(rec, s["satuan_field"])[1]))
                out.append((fetch_id, row, 0, elemen, t, n, sat,
                            hash_of(s["kategori"], elemen, t, n, sat, res)))
                continue
            try:
                pattern = re.compile(s["year_column_regex"] or "")
            except re.error:
                continue
            if not s["year_column_regex"]:
                continue
            found_u, u = path(rec, s["unit_field"])
            raw_unit = u if (s["unit_field"] and found_u and u is not None) else rec.get("Satuan")
            sat = clean(js_text(raw_unit))
            for col, (key, cell) in enumerate(rec.items()):
                m = pattern.search(key)
                if not m:
                    continue
                t = year_prefix(m.group(1)) if pattern.groups else None
                n = value_prefix(js_text(cell))
                out.append((fetch_id, row, col, elemen, t, n, sat,
                            hash_of(s["kategori"], elemen, t, n, sat, res)))
    return out


def _key(r):
    return tuple("" if x is None else (round(x, 9) if isinstance(x, float) and not math.isinf(x)
                                       else str(x)) for x in r)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_api_facts_match_plain_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    want = expected_facts(folder)
    got = jobs.unpivot_year_columns(spark, folder).unionByName(
        jobs.normalize_long_api(spark, folder)).collect()
    got = [(r.origin_id, r.src_row, r.src_col, r.elemen, r.tahun, r.nilai, r.satuan, r.hash_key)
           for r in got]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_clean_text_columns_match_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    records, _ = load(folder)
    want = []
    for fetch_id, _res, row, text in records:
        rec = json.loads(text)
        if "Elemen" in rec:
            raw = js_text(rec["Elemen"])
            want.append((fetch_id, row, raw, clean(raw)))
    got = [(r.fetch_id, r.src_row, r.elemen_raw, r.elemen)
           for r in jobs.clean_text_columns(spark, folder).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_file_ingest_matches_direct_decoding(spark, data_dir):
    from factloom.sources.decoders import FileDecodeError, decode_file

    folder = os.path.join(data_dir, "sf0.1")
    specs = [s for s in pq.read_table(f"{folder}/source_specs.parquet").to_pylist()
             if s["source_type"] == "csv"]
    owner = {}
    for s in sorted(specs, key=lambda s: s["source_id"]):
        owner.setdefault(s["file_path"].rsplit("/", 1)[-1], s)
    want = []
    for f in pq.read_table(f"{folder}/landed_files.parquet").to_pylist():
        name = f["file_path"].rsplit("/", 1)[-1]
        spec = owner.get(name)
        if spec is None:
            continue
        ext = ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""
        try:
            header, body = decode_file(f["content"], ext, spec["delimiter"], spec["has_header"],
                                       spec["encoding"])
        except FileDecodeError:
            continue
        for i, row in enumerate(body, start=1):
            want.append((f["file_id"], spec["source_id"], name, i,
                         json.dumps(dict(zip(header, row)), sort_keys=True)))
    got = [(r.file_id, r.source_id, r.source_ref, r.src_row, json.dumps(r.cells, sort_keys=True))
           for r in jobs.file_ingest(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_payload_merge_matches_plain_python(spark, data_dir):
    from factloom.operators.quality import merge_json

    folder = os.path.join(data_dir, "sf0.01")
    records, _ = load(folder)
    fetched = {p["fetch_id"]: p["fetched_at"]
               for p in pq.read_table(f"{folder}/api_pages.parquet").to_pylist()}
    latest = {}
    for fetch_id, res, _row, text in records:
        rec = json.loads(text)
        if not isinstance(rec.get("_id"), int):
            continue
        key = (res, rec["_id"])
        order = (fetched[fetch_id], fetch_id)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, rec)
    patches = {}
    for p in pq.read_table(f"{folder}/record_patches.parquet").to_pylist():
        try:
            value = json.loads(p["patch_json"]) if p["patch_json"] is not None else None
        except ValueError:
            continue
        if isinstance(value, dict):
            patches.setdefault((p["resource_id"], p["record_id"]), []).append(
                ((p["submitted_at"], p["patch_id"]), value))
    want = {}
    for key, items in patches.items():
        if key in latest:
            merged = latest[key][1]
            for _, patch in sorted(items, key=lambda x: x[0]):
                merged = merge_json(merged, patch)
            want[key] = (len(items), merged)
    got = {(r.resource_id, r.record_id): (r.n_patches, json.loads(r.merged))
           for r in jobs.payload_merge(spark, folder).collect()}
    assert got == want


def test_file_version_diff_matches_plain_python(spark, data_dir):
    from collections import Counter

    from factloom.sources.decoders import FileDecodeError, decode_file

    folder = os.path.join(data_dir, "sf0.1")
    specs = [s for s in pq.read_table(f"{folder}/source_specs.parquet").to_pylist()
             if s["source_type"] == "csv"]
    owner = {}
    for s in sorted(specs, key=lambda s: s["source_id"]):
        owner.setdefault(s["file_path"].rsplit("/", 1)[-1], s)
    versions = {}
    for f in pq.read_table(f"{folder}/landed_files.parquet").to_pylist():
        name = f["file_path"].rsplit("/", 1)[-1]
        spec = owner.get(name)
        if spec is None:
            continue
        ext = ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""
        try:
            header, body = decode_file(f["content"], ext, spec["delimiter"], spec["has_header"],
                                       spec["encoding"])
            rows = Counter(json.dumps(dict(zip(header, r)), sort_keys=True) for r in body)
        except FileDecodeError:
            rows = None
        versions.setdefault(f["file_path"], []).append((f["modified_at"], f["file_id"], rows))
    want = set()
    for path_, vs in versions.items():
        vs.sort(key=lambda v: (v[0], v[1]))
        for (_, prev_id, prev), (_, fid, cur) in zip(vs, vs[1:]):
            if prev is None or cur is None:
                want.add((fid, prev_id, path_, None, None, None))
            else:
                both = sum((cur & prev).values())
                want.add((fid, prev_id, path_, sum(cur.values()), sum(cur.values()) - both,
                          sum(prev.values()) - both))
    got = {(r.file_id, r.prev_file_id, r.file_path, r.n_rows, r.n_added, r.n_removed)
           for r in jobs.file_version_diff(spark, folder).collect()}
    assert got == want
