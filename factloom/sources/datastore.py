"""Paged reads from a CKAN-style datastore API, as a PySpark data source.

``spark.read.format("datastore_pages")`` fetches resources page by page and
returns one row per delivered response, in the shape of the saved
``api_pages`` table, so everything downstream (unnesting, health reports,
normalisation) is the same for live and saved responses.

Planning (``partitions``) runs on the driver: with ``probe_total`` it asks
each resource for one record to learn its total, ``probes`` resources at a
time, and cuts ``[start, total)`` into ranges of ``pages_per_partition``
pages, so executors fetch ranges of one resource in parallel.  Shorter ranges of
several resources share a task, up to the same number of pages.  Inside a range the offset advances by the rows
actually received (servers may cap the page size), each page gets
``attempts`` tries with a doubling delay, and ``pause`` seconds separate
pages.  A page that fails every attempt ends its range.

``spark.readStream`` follows the same resources.  Its progress is one position
per resource, counted in rows, so each batch and each restart asks for new
rows only.  There a page that fails every attempt fails the batch, which the
restarted stream repeats; a resource that cannot be asked for its total keeps
its position until it answers again.

Options: ``url_template`` (with ``{resource}``, ``{offset}``, ``{limit}``;
``file://`` URLs read saved responses), ``resources`` (JSON list of
``{"resource_id": ..., "start_offset": ...}``), ``page_size`` (100),
``attempts`` (3), ``backoff`` (1.0 s), ``pause`` (0.1 s), ``timeout``
(30 s), ``probe_total`` (true), ``probes`` (32), ``pages_per_partition`` (10).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from http.client import HTTPException

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

RESULT_TYPE = StructType([
    StructField("resource_id", StringType()),
    StructField("records", ArrayType(StringType())),
    StructField("total", LongType()),
    StructField("limit", IntegerType()),
    StructField("offset", LongType()),
])
PAGES_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("resource_id", StringType()),
    StructField("req_offset", LongType()),
    StructField("req_limit", IntegerType()),
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("success", BooleanType()),
    StructField("result", RESULT_TYPE),
    StructField("error", StringType()),
])


@dataclass(frozen=True)
class PageRange(InputPartition):
    resource_id: str
    start: int
    end: int | None  # exclusive; None reads until an empty page or the total
    more: tuple[PageRange, ...] = ()  # ranges that the same task reads afterwards


@dataclass(frozen=True)
class ScanOptions:
    url_template: str | None
    page_size: int = 100
    attempts: int = 3
    backoff: float = 1.0
    pause: float = 0.1
    timeout: float = 30.0

    def url(self, resource: str, offset: int, limit: int) -> str:
        """The request for one page, with rows in a fixed order, so that pages
        read at different times neither skip nor repeat rows."""
        url = self.url_template.format(resource=resource, offset=offset, limit=limit)
        return url if "?" not in url or "sort=" in url else f"{url}&sort=_id"


def _fetch_id(resource: str, offset: int, attempt: int, stamp: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{resource}|{offset}|{attempt}|{stamp.isoformat()}".encode(),
                             digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def fetch_page(opts: ScanOptions, resource: str, offset: int, limit: int):
    """One request: (http_status, parsed body or None, error text or None)."""
    if not opts.url_template:
        return None, None, "no datastore URL configured"
    try:
        with urllib.request.urlopen(opts.url(resource, offset, limit),
                                    timeout=opts.timeout) as response:
            status = getattr(response, "status", None) or 200
            body = json.loads(response.read().decode("utf-8"))
        if not isinstance(body, dict) or not isinstance(body.get("result") or {}, dict):
            return status, None, "the response is not a datastore result"
        return status, body, None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"Request failed with status code {exc.code}"
    except (HTTPException, OSError, ValueError) as exc:  # also a connection lost within the response
        return None, None, str(exc) or type(exc).__name__


def _response_row(resource, offset, limit, attempt, status, body, error):
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    success = None if body is None else bool(body.get("success"))
    result = None
    if success:
        raw = body.get("result") or {}
        records = [json.dumps(r, ensure_ascii=False, separators=(",", ":"))
                   for r in raw.get("records") or []]
        result = (raw.get("resource_id", resource), records, raw.get("total"),
                  raw.get("limit"), raw.get("offset", offset))
    elif body is not None:
        error = json.dumps(body.get("error")) if body.get("error") is not None else error
    return (_fetch_id(resource, offset, attempt, stamp), resource, offset, limit, attempt,
            stamp, status, success, result, error)


def read_range(opts: ScanOptions, part: PageRange):
    """Yield response rows for one page range, stepping by rows received."""
    offset = part.start
    while part.end is None or offset < part.end:
        limit = opts.page_size if part.end is None else min(opts.page_size, part.end - offset)
        delivered = None
        for attempt in range(1, opts.attempts + 1):
            status, body, error = fetch_page(opts, part.resource_id, offset, limit)
            row = _response_row(part.resource_id, offset, limit, attempt, status, body, error)
            yield row
            if row[7] and row[8] is not None:
                delivered = row[8]
                break
            if not opts.url_template:
                return
            if attempt < opts.attempts:
                time.sleep(opts.backoff * 2 ** (attempt - 1))
        if delivered is None:
            return
        records, total = delivered[1], delivered[2]
        if not records:
            return
        offset += len(records)
        if total is not None and offset >= total:
            return
        time.sleep(opts.pause)


class _Resources:
    """What batch and stream readers share: the options, totals and page ranges."""

    def __init__(self, options: dict):
        self.opts = ScanOptions(
            url_template=options.get("url_template"),
            page_size=int(options.get("page_size", 100)),
            attempts=int(options.get("attempts", 3)),
            backoff=float(options.get("backoff", 1.0)),
            pause=float(options.get("pause", 0.1)),
            timeout=float(options.get("timeout", 30)),
        )
        self.starts = {spec["resource_id"]: int(spec.get("start_offset") or 0)
                       for spec in json.loads(options.get("resources", "[]"))}
        self.probes = int(options.get("probes", 32))
        self.pages = int(options.get("pages_per_partition", 10))
        self.span = self.opts.page_size * self.pages

    def _total(self, resource: str) -> int | None:
        _, body, _ = fetch_page(self.opts, resource, 0, 1)
        return (body.get("result") or {}).get("total") if body and body.get("success") else None

    def totals(self) -> dict[str, int | None]:
        """The row count of every resource, None where it cannot be learned."""
        with ThreadPoolExecutor(self.probes) as pool:
            return dict(zip(self.starts, pool.map(self._total, self.starts)))

    def ranges(self, resource: str, start: int, end: int) -> list[PageRange]:
        return [PageRange(resource, low, min(low + self.span, end)) for low in range(start, end, self.span)]

    def tasks(self, ranges: list[PageRange], alone: frozenset[str] = frozenset()) -> list[PageRange]:
        """The ranges dealt over tasks of about ``pages_per_partition`` pages.

        Resources in ``alone`` share no task: they may have any number of pages, or not answer.
        """
        tasks, room = [], 0
        for part in ranges:
            rows = (part.end or part.start) - part.start
            pages = self.pages if part.resource_id in alone else max(1, -(-rows // self.opts.page_size))
            if pages > room:
                tasks.append([])
                room = self.pages
            tasks[-1].append(part)
            room -= pages
        return [replace(first, more=tuple(more)) for first, *more in tasks]


class DatastoreReader(_Resources, DataSourceReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.probe_total = options.get("probe_total", "true").lower() == "true"

    def partitions(self):
        totals = self.totals() if self.probe_total and self.opts.url_template else {}
        parts = []
        for resource, start in self.starts.items():
            # Without new rows, or without a total, one open range asks until nothing more comes.
            parts += self.ranges(resource, start, totals.get(resource) or 0) or [PageRange(resource, start, None)]
        return self.tasks(parts, frozenset(r for r in self.starts if totals.get(r) is None))

    def read(self, partition: PageRange):
        for part in (partition, *partition.more):
            yield from read_range(self.opts, part)


class DatastoreStreamReader(_Resources, DataSourceStreamReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.positions: dict[str, int] = {}

    def initialOffset(self):
        self.positions = dict(self.starts)
        return self.positions

    def latestOffset(self):
        found = {}
        for resource, total in self.totals().items():
            if total is None and resource not in self.positions:
                raise ConnectionError(f"{resource} does not answer, and its position is not known yet")
            found[resource] = max(total or 0, self.positions.get(resource, 0))
        return found

    def partitions(self, start: dict, end: dict):
        self.positions = dict(end)
        return self.tasks([part for resource, last in end.items()
                           for part in self.ranges(resource, start.get(resource, self.starts.get(resource, 0)), last)])

    def read(self, partition: PageRange):
        for part in (partition, *partition.more):
            row = None
            for row in read_range(self.opts, part):
                yield row
            if row is not None and row[8] is None:
                raise ConnectionError(f"{part.resource_id}, row {row[2]}: {row[9]}")


class DatastorePageSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "datastore_pages"

    def schema(self):
        return PAGES_SCHEMA

    def reader(self, schema):
        return DatastoreReader(self.options)

    def streamReader(self, schema):
        return DatastoreStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(DatastorePageSource)


def _load(reader, resources: list[dict], url_template: str | None, options: dict):
    reader = reader.format("datastore_pages").option("resources", json.dumps(resources))
    if url_template:
        reader = reader.option("url_template", url_template)
    return reader.options(**options).load()


def read_pages(spark, resources: list[dict], url_template: str | None, **options):
    """Responses of the given resources; ``resources`` holds ``resource_id``
    and optional ``start_offset``."""
    register(spark)
    return _load(spark.read, resources, url_template, options)


def stream_pages(spark, resources: list[dict], url_template: str, **options):
    """The same responses as a stream that follows the resources as they grow."""
    register(spark)
    return _load(spark.readStream, resources, url_template, options)
