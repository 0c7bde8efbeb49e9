"""The paged API source against saved responses read through file:// URLs."""

import http.client
import io
import json
import time
import urllib.request

import pytest

from factloom.sources.datastore import DatastoreReader, PageRange, ScanOptions, read_pages, read_range
from factloom.sources.pages import api_page_unnest, fetch_health_report


def _save(folder, resource, offset, records, total, limit=100, success=True):
    # Responses made up for the test.
    body = {"success": success, "result": {"resource_id": resource, "records": records,
                                           "total": total, "limit": limit, "offset": offset}}
    path = folder / resource
    path.mkdir(exist_ok=True)
    (path / f"{offset}.json").write_text(json.dumps(body))


def test_paged_scan_steps_by_rows_received(spark, tmp_path):
    rows = [{"_id": i, "Elemen": f"E{i}", "Data 2020": i} for i in range(120)]
    for off in range(0, 120, 50):
        _save(tmp_path, "capped", off, rows[off:off + 50], 120, limit=50)
    _save(tmp_path, "broken", 0, rows[:10], 30, limit=100)
    template = f"file://{tmp_path}/{{resource}}/{{offset}}.json"
    pages = read_pages(spark, [{"resource_id": "capped"}, {"resource_id": "broken"}], template,
                       backoff=0, pause=0, pages_per_partition=1)
    records = api_page_unnest(pages).collect()
    capped = sorted(r.src_row for r in records if r.resource_id == "capped")
    assert capped == list(range(120))
    health = {r.resource_id: r for r in fetch_health_report(pages).collect()}
    assert health["capped"].capped and health["capped"].rows_missing == 0
    assert health["broken"].n_failed == 3 and health["broken"].rows_missing == 20


def test_paged_scan_without_url_reports_failures(spark):
    pages = read_pages(spark, [{"resource_id": "r", "start_offset": 5}], None,
                       backoff=0, pause=0, attempts=2)
    rows = pages.collect()
    assert [(r.req_offset, r.attempt, r.success, r.error) for r in rows] == [
        (5, 1, None, "no datastore URL configured")]


class _CutOff(io.BytesIO):
    """A response whose connection is lost before its end."""

    def read(self, *args):
        raise http.client.IncompleteRead(b'{"succ', 100)


@pytest.mark.parametrize("first", [_CutOff(), io.BytesIO(b"[1, 2]"), io.BytesIO(b"<html>"), io.BytesIO(b'{"result": [1]}')])
def test_a_failed_page_is_asked_for_again(monkeypatch, first):
    good = {"success": True, "result": {"records": [{"_id": 1}], "total": 1, "offset": 0}}
    responses = iter([first, io.BytesIO(json.dumps(good).encode())])
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: next(responses))
    rows = list(read_range(ScanOptions("http://example/{resource}?offset={offset}", backoff=0, pause=0), PageRange("r", 0, 1)))
    assert [(r[4], bool(r[7])) for r in rows] == [(1, False), (2, True)]
    assert rows[0][9] and rows[1][8][1] == ['{"_id":1}']


def test_totals_are_asked_for_at_the_same_time(monkeypatch):
    def slow(url, timeout):
        time.sleep(0.05)
        return io.BytesIO(b'{"success": true, "result": {"total": 250}}')

    monkeypatch.setattr(urllib.request, "urlopen", slow)
    resources = [{"resource_id": f"r{i}", "start_offset": 100 * (i % 3)} for i in range(200)]
    reader = DatastoreReader({"resources": json.dumps(resources), "url_template": "http://example/{resource}",
                              "pages_per_partition": "1"})
    started = time.monotonic()
    parts = reader.partitions()
    assert time.monotonic() - started < 5  # one after another they take 10 seconds
    assert [(p.start, p.end) for p in parts if p.resource_id == "r1"] == [(100, 200), (200, 250)]
    assert len(parts) == sum(3 - i % 3 for i in range(200))


def test_short_ranges_share_a_task(spark, tmp_path):
    # A resource that does not answer is asked in a task of its own.
    names = [f"r{i}" for i in range(30)]
    for i, name in enumerate(names):
        _save(tmp_path, name, 0, [{"_id": n} for n in range(i + 1)], i + 1)
    resources = [{"resource_id": name, "start_offset": 0} for name in ["silent", *names]]
    template = f"file://{tmp_path}/{{resource}}/{{offset}}.json"
    pages = read_pages(spark, resources, template, backoff=0, pause=0)
    assert pages.rdd.getNumPartitions() == 4
    found = {r.resource_id: r.rows_delivered for r in fetch_health_report(pages).collect()}
    assert found == {"silent": 0} | {name: i + 1 for i, name in enumerate(names)}
