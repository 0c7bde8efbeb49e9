"""Ingest runs: selected sources from raw inputs into the published fact table.

A run goes through these steps, each a Spark job:

1. validate specs, API responses and landed files, deciding which sources
   fail (``source_failures``);
2. order the selected sources (API before files, then ``source_id``); with
   ``fail_fast`` the first failing source stops the run, sources before it
   are written and it and later ones are not;
3. normalise the written sources' records into facts (resuming API
   sources at the offsets last saved in the store, or at the given ones in
   a new store), apply the year filter and per-source
   limit, mark facts that cannot be stored, and write this checked load to
   the run folder, which cuts the lineage for everything that follows
   (landed files are decoded once per run and the decoded rows serve both
   validation and loading);
4. quarantine rejected facts, deduplicate the storable ones by fingerprint
   and merge them into the touched partitions of the fact table;
5. append a start and an end event per processed source to the run log and,
   for unfiltered runs, save API offsets in source rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.stamps import stamp
from factloom.operators.normalize import (
    DECIMAL_COMMA,
    api_facts,
    file_facts,
    limit_per_source,
    since_filter,
    with_reasons,
)
from factloom.operators.runlog import run_events
from factloom.operators.upsert import (
    checkpoint_advance,
    load_metrics,
    stored_from_facts_long,
)
from factloom.plans.store import RUN_LOG_SCHEMA, FactStore
from factloom.sources.files import decode_latest, owned_rows, source_validation
from factloom.sources.folder import decode_folder, folder_rows
from factloom.sources.pages import (
    api_page_unnest,
    checkpoint_resume,
    delivered_next_row,
    pages_past,
    saved_offsets,
    fetch_health_report,
)
from factloom.sources.specs import source_selection, with_spec_checks
from factloom.tables import Tables

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1)


@dataclass(frozen=True)
class RunOptions:
    mode: str = "all"
    only: str | None = None
    source: str | None = None
    since: int | None = None
    limit: int = 0
    use_offsets: bool = True
    fail_fast: bool = True

    @property
    def filtered(self) -> bool:
        return self.since is not None or self.limit != 0


def source_failures(tables: Tables, decoded: DataFrame | None = None) -> DataFrame:
    """Per spec: ``failed`` and the reason, as load metrics define failure.

    A spec fails when validation lists problems; a file source also when
    its latest file is missing, unreadable, empty or lacks a mapped column;
    an API source also when its resource has no successful response or lost
    a page after all attempts.
    """
    checked = with_spec_checks(tables.specs)
    health = fetch_health_report(tables.pages).select(
        F.col("resource_id"), "n_responses", "n_failed", "n_offsets_lost")
    files = source_validation(tables.files, tables.specs, decoded).select(
        "source_id", "file_found", "data_rows", "missing_fields", "is_valid")
    joined = checked.join(health, "resource_id", "left").join(files, "source_id", "left")
    is_api = F.col("source_type") == "api"
    no_success = is_api & (F.coalesce(F.col("n_responses") - F.col("n_failed"), F.lit(0)) == 0)
    lost = is_api & (F.coalesce("n_offsets_lost", F.lit(0)) > 0)
    bad_file = (F.col("source_type") == "csv") & ~F.coalesce("is_valid", F.lit(False))
    reason = (
        F.when(~F.col("valid"), F.concat(F.lit("invalid spec: "),
                                         F.array_join("problems", ", ")))
        .when(no_success, F.lit("no successful API response"))
        .when(lost, F.concat(F.lit("pages lost after retries: "),
                             F.col("n_offsets_lost").cast("string")))
        .when(bad_file & ~F.coalesce("file_found", F.lit(False)), F.lit("no landed file"))
        .when(bad_file & F.col("data_rows").isNull(), F.lit("file unsupported or unreadable"))
        .when(bad_file & (F.col("data_rows") < 1), F.lit("file has no data rows"))
        .when(bad_file, F.concat(F.lit("missing columns: "),
                                 F.array_join("missing_fields", ", ")))
    )
    return joined.select(
        "source_id", "source_type", "kategori", "source_ref",
        (~F.col("valid") | no_success | lost | bad_file).alias("failed"),
        reason.alias("error"),
    )


def plan_sources(tables: Tables, opts: RunOptions, decoded: DataFrame | None = None) -> DataFrame:
    """Selected sources with their run order and fate: written, failed or skipped."""
    selected = source_selection(tables.specs, opts.mode, opts.only, opts.source).select(
        "source_id")
    plan = source_failures(tables, decoded).join(selected, "source_id", "left_semi").withColumn(
        "seq", F.struct(F.when(F.col("source_type") == "api", 0).otherwise(1).alias("t"),
                        F.col("source_id").alias("id")))
    if not opts.fail_fast:
        return plan.withColumn(
            "fate", F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("written")))
    first = plan.where("failed").agg(F.min("seq").alias("first_fail")).withColumn(
        "_one", F.lit(1))
    plan = plan.withColumn("_one", F.lit(1)).join(first, "_one", "left").drop("_one")
    first_fail = F.col("first_fail")
    fate = (
        F.when(first_fail.isNull() | (F.col("seq") < first_fail), F.lit("written"))
        .when(F.col("seq") == first_fail, F.lit("failed"))
        .otherwise(F.lit("skipped"))
    )
    return plan.withColumn("fate", fate).drop("first_fail")


def load_facts(tables: Tables, written: DataFrame, opts: RunOptions,
               decoded: DataFrame | None = None, landing: str | None = None) -> DataFrame:
    """Facts of the written sources, before the year filter and limit.

    ``decoded`` (``decode_latest`` output) avoids decoding the files again;
    with a ``landing`` folder it is that folder's ``decode_folder`` output."""
    checked = with_spec_checks(tables.specs).join(
        written.select("source_id"), "source_id", "left_semi")
    if opts.use_offsets:
        records = checkpoint_resume(api_page_unnest(pages_past(tables.pages, tables.offsets)), tables.offsets)
    else:
        records = api_page_unnest(tables.pages)
    from_api = api_facts(records, checked)
    if decoded is None:
        decoded = decode_latest(tables.files, tables.specs)
    rows = folder_rows(decoded, tables.specs) if landing else owned_rows(decoded, tables.files, tables.specs)
    rows = rows.join(written.select("source_id"), "source_id", "left_semi")
    from_files = file_facts(rows, tables.specs)
    return from_api.unionByName(from_files)


def filtered_load(facts: DataFrame, opts: RunOptions) -> DataFrame:
    return with_reasons(limit_per_source(since_filter(facts, opts.since), opts.limit))


def dry_run_preview(tables: Tables, opts: RunOptions) -> DataFrame:
    """Facts each selected source would write; nothing is written."""
    preview = RunOptions(opts.mode, opts.only, opts.source, opts.since, opts.limit,
                         opts.use_offsets, fail_fast=False)
    decoded = decode_latest(tables.files, tables.specs)
    plan = plan_sources(tables, preview, decoded)
    facts = since_filter(
        load_facts(tables, plan.where(F.col("fate") == "written"), preview, decoded), opts.since)
    counts = limit_per_source(facts, opts.limit).groupBy("source_id").agg(
        F.count("*").alias("n"))
    return plan.join(counts, "source_id", "left").select(
        "source_id", "source_type", "failed",
        F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("n", F.lit(0)))
        .cast("bigint").alias("n_facts"),
    )


@dataclass
class RunResult:
    run_id: str
    store: FactStore
    plan: DataFrame
    metrics: DataFrame

    def facts(self) -> DataFrame:
        return self.store.fact_table()


def run_ingest(tables: Tables, store: FactStore, opts: RunOptions,
               run_ts: dt.datetime = DEFAULT_RUN_TS, run_id: str | None = None,
               landing: str | None = None) -> RunResult:
    """Run an ingest into ``store``; a store without a table starts from facts_long.

    File sources are read from the table of landed files, or from the folder
    tree ``landing``."""
    spark = tables.spark
    run_id = run_id or uuid.uuid4().hex
    store.start_from(stored_from_facts_long(tables.facts))

    own_offsets = store.read_offsets()
    if own_offsets is not None:
        tables = tables.replaced(load_offsets=own_offsets)

    selected = source_selection(tables.specs, opts.mode, opts.only, opts.source).select("source_id")
    specs = tables.specs.join(selected, "source_id", "left_semi")
    keep = lambda df, name: store.checkpoint(df, run_id, name)
    decoded = keep(decode_folder(spark, landing, specs, keep) if landing else decode_latest(tables.files, specs), "decoded")
    plan = store.checkpoint(plan_sources(tables, opts, decoded), run_id, "plan")
    written = plan.where(F.col("fate") == "written")
    processed = plan.where(F.col("fate") != "skipped")

    raw = load_facts(tables, written, opts, decoded, landing)
    if opts.filtered:
        raw = store.checkpoint(raw, run_id, "facts")
    load = store.checkpoint(filtered_load(raw, opts), run_id, "load")
    totals = (raw if opts.filtered else load).groupBy("source_id").agg(
        F.count("*").alias("total_before_filters"))

    rejected = load.where(F.size("reasons") > 0)
    store.write_quarantine(rejected, run_id)

    metrics = load_metrics(load, processed.select("source_id", "failed"), store.read_sources(load))
    metrics = metrics.join(totals, "source_id", "left").withColumn(
        "total", F.when(F.col("failed"), F.lit(0)).otherwise(
            F.coalesce("total_before_filters", F.lit(0))).cast("bigint")
    ).drop("total_before_filters").join(plan.select("source_id", "error"), "source_id", "left")
    metrics = store.checkpoint(metrics, run_id, "metrics")

    withdrawn = None
    if DECIMAL_COMMA in tables.specs.columns:
        # earlier loads may have stored 125 for 12,5
        withdrawn = load.where("misread_key is not null").select(
            "source_ref", "elemen", F.col("misread_key").alias("hash_key"))
    store.upsert(load.where(F.size("reasons") == 0), run_ts, run_id, withdrawn=withdrawn)

    sources = plan.select("source_id", "source_type", "source_ref", "kategori")
    store.append_run_log(run_events(metrics, sources, run_id, run_ts))
    if opts.source is not None and plan.isEmpty():
        store.append_run_log(spark.createDataFrame(
            [(run_id, 1, None, opts.source, None, "failed", 0, 0, 0, "no configured source matches",
              run_ts, None)], RUN_LOG_SCHEMA))

    if not opts.filtered:
        api_written = written.where(F.col("source_type") == "api").select(
            F.col("source_ref").alias("resource_id"))
        advanced = delivered_next_row(tables.pages).join(api_written, "resource_id",
                                                         "left_semi")
        offsets = checkpoint_advance(
            tables.offsets,
            advanced.select(F.col("resource_id").alias("source_ref"),
                            F.col("next_row").alias("next_offset")),
            run_ts)
        store.save_offsets(offsets, run_id)
    return RunResult(run_id, store, plan, metrics)


def run_live_ingest(tables: Tables, store: FactStore, fetch: Callable[[list[dict]], DataFrame],
                    opts: RunOptions | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    run_id: str | None = None) -> RunResult:
    """Fetch what is new at the API and ingest it into ``store``.

    ``fetch`` gets one ``{"resource_id", "start_offset"}`` per usable API source
    and returns their responses in the shape of ``api_pages``.  The responses
    are saved in the run folder.  Ranges of a resource are fetched in
    parallel, so load order follows the source rows, not the fetch times.
    """
    run_id = run_id or uuid.uuid4().hex
    own_offsets = store.read_offsets()
    offsets = tables.offsets if own_offsets is None else own_offsets
    usable = with_spec_checks(tables.specs).where((F.col("source_type") == "api") & F.col("valid"))
    starts = usable.select("resource_id").distinct().join(saved_offsets(offsets), "resource_id", "left")
    pages = store.checkpoint(fetch([
        {"resource_id": r["resource_id"], "start_offset": r["last_offset"] or 0} for r in starts.collect()
    ]), run_id, "pages")
    in_order = pages.withColumns({
        "fetch_id": F.col("req_offset") * 1_000 + F.col("attempt"), "fetched_at": stamp(run_ts)})
    return run_ingest(tables.replaced(api_pages=in_order), store,
                      opts or RunOptions("api", fail_fast=False), run_ts, run_id)
