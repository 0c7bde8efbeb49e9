"""Ready-made jobs over a workspace folder of input tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(see ``factloom.tables``) and returns a DataFrame.  Jobs that write (ingest
runs, exports, streams) write below a fresh store root in the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.fingerprint import fingerprint_of_stored
from factloom.functions.json import bind, path_values, record_map, value_text
from factloom.functions.numbers import value_stripped, year_prefix, year_stripped
from factloom.functions.text import clean_text, trim_ws
from factloom.operators import deliveries as D
from factloom.operators import normalize as N
from factloom.operators import quality as Q
from factloom.operators import reports as R
from factloom.operators import runlog as L
from factloom.operators import upsert as U
from factloom.plans import ingest as I
from factloom.plans import revisions as V
from factloom.plans.nested import load_nested
from factloom.plans.rebuild import rebuilt_facts
from factloom.plans.salvage import salvage_files
from factloom.plans.store import FactStore, new_store_root
from factloom.sources import files as FS
from factloom.sources import pages as P
from factloom.sources import specs as S
from factloom.tables import Tables

RUN_TS = I.DEFAULT_RUN_TS


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _records(t: Tables) -> DataFrame:
    return P.api_page_unnest(t.pages)


def _recs(t: Tables) -> DataFrame:
    return N.api_records_with_specs(_records(t), S.with_spec_checks(t.specs))


def _file_rows(t: Tables) -> DataFrame:
    return FS.file_rows(t.files, t.specs)


def _all_facts(t: Tables) -> DataFrame:
    """Facts of every API record and every landed file version."""
    recs = _recs(t)
    return (N.long_api_facts(recs).unionByName(N.wide_api_facts(recs))
            .unionByName(N.file_facts(_file_rows(t), t.specs)))


def _public(facts: DataFrame) -> DataFrame:
    return facts.select(*N.FACT_COLUMNS)


# -- Sources ---------------------------------------------------------------

def api_page_unnest(spark, folder):
    return _records(_t(spark, folder))


def api_failed_responses(spark, folder):
    return P.failed_responses(_t(spark, folder).pages)


def fetch_health_report(spark, folder):
    return P.fetch_health_report(_t(spark, folder).pages)


def checkpoint_resume(spark, folder):
    t = _t(spark, folder)
    return P.checkpoint_resume(_records(t), t.offsets).select("fetch_id", "src_row", "resource_id")


def checkpoint_audit(spark, folder):
    t = _t(spark, folder)
    return P.checkpoint_audit(t.offsets, t.pages, t.specs)


def offset_repair(spark, folder):
    """Recompute all saved API offsets and save them in place of the old ones."""
    t = _t(spark, folder)
    store = FactStore(spark, new_store_root(spark, "offset-repair"))
    repaired = store.checkpoint(P.offset_repair(t.offsets, t.pages), "repair", "offsets")
    store.save_offsets(repaired.drop("checkpoint_id", "old_offset"), "repair")
    return repaired


def csv_scan(spark, folder):
    t = _t(spark, folder)
    return FS.csv_scan(t.files, t.specs)


def workbook_scan(spark, folder):
    t = _t(spark, folder)
    return FS.workbook_scan(t.files, t.specs)


def file_ingest(spark, folder):
    t = _t(spark, folder)
    return FS.file_ingest(t.files, t.specs)


def file_failures(spark, folder):
    t = _t(spark, folder)
    return FS.file_failures(t.files, t.specs)


def source_validation(spark, folder):
    t = _t(spark, folder)
    return FS.source_validation(t.files, t.specs)


def file_version_diff(spark, folder):
    t = _t(spark, folder)
    return FS.file_version_diff(t.files, t.specs)


def spec_validation(spark, folder):
    return S.spec_validation(_t(spark, folder).specs)


def source_selection(spark, folder, mode="all", only=None, source=None):
    return S.source_selection(_t(spark, folder).specs, mode, only, source)


def schema_drift_report(spark, folder):
    return Q.schema_drift_report(_recs(_t(spark, folder)))


# -- Cleaning and parsing ----------------------------------------------------

def clean_text_columns(spark, folder):
    recs = bind(_records(_t(spark, folder)), {"m": record_map(F.col("record"))})
    with_key = recs.where(F.map_contains_key("m", F.lit("Elemen")))
    raw = value_text(F.try_element_at("m", F.lit("Elemen")))
    return with_key.select("fetch_id", "src_row", raw.alias("elemen_raw"),
                           clean_text(raw).alias("elemen"))


def coerce_year_prefix(spark, folder):
    recs = _recs(_t(spark, folder)).where(F.col("layout") == "long")
    recs = path_values(recs, "m", {"_t": F.col("tahun_field")})
    text = value_text(F.col("_t"))
    return recs.select("fetch_id", "src_row", text.alias("year_text"),
                       year_prefix(text).alias("year"))


def coerce_value_prefix(spark, folder):
    recs = bind(_records(_t(spark, folder)), {"m": record_map(F.col("record"))})
    return N.year_cells(recs)


def _file_cells(t: Tables, field: str) -> DataFrame:
    rows = _file_rows(t).join(t.specs.select("source_id", field), "source_id")
    text = trim_ws(F.try_element_at(F.col("cells"), F.col(field)))
    return rows.select("file_id", "src_row", text.alias("_text"))


def coerce_year_stripped(spark, folder):
    cells = _file_cells(_t(spark, folder), "tahun_field")
    return cells.select("file_id", "src_row", F.col("_text").alias("year_text"),
                        year_stripped(F.col("_text")).alias("year"))


def coerce_value_stripped(spark, folder):
    cells = _file_cells(_t(spark, folder), "nilai_field")
    return cells.select("file_id", "src_row", F.col("_text").alias("value_text"),
                        value_stripped(F.col("_text")).alias("value"))


def fact_fingerprint(spark, folder):
    facts = _t(spark, folder).facts
    return facts.select("fact_id", fingerprint_of_stored().alias("fingerprint"))


def payload_parse(spark, folder):
    return Q.payload_parse(_t(spark, folder).patches)


def payload_merge(spark, folder):
    t = _t(spark, folder)
    return Q.payload_merge(_records(t), t.patches)


def email_validity_audit(spark, folder):
    return Q.email_validity_audit(_t(spark, folder).specs)


def year_validity_audit(spark, folder, as_of_year=2026):
    return Q.year_validity_audit(_t(spark, folder).facts, as_of_year)


# -- Normalisation -----------------------------------------------------------

def field_mapping(spark, folder):
    t = _t(spark, folder)
    return N.field_mapping(_records(t), S.with_spec_checks(t.specs))


def drop_blank_indicator(spark, folder):
    t = _t(spark, folder)
    return N.drop_blank_indicator(_records(t), S.with_spec_checks(t.specs))


def normalize_long_api(spark, folder):
    return _public(N.long_api_facts(_recs(_t(spark, folder))))


def unpivot_year_columns(spark, folder):
    return _public(N.wide_api_facts(_recs(_t(spark, folder))))


def unit_fallback(spark, folder):
    t = _t(spark, folder)
    return N.unit_fallback(_records(t), S.with_spec_checks(t.specs))


def fact_provenance(spark, folder):
    return N.fact_provenance(_recs(_t(spark, folder)))


def normalize_long_file(spark, folder):
    t = _t(spark, folder)
    return _public(N.file_facts(_file_rows(t), t.specs))


def since_filter(spark, folder, since=2020):
    facts = N.since_filter(_all_facts(_t(spark, folder)), since)
    return facts.select("source_type", "origin_id", "src_row", "src_col", "source_ref", "tahun")


def limit_per_source(spark, folder, n=100, since=None):
    facts = N.limit_per_source(N.since_filter(_all_facts(_t(spark, folder)), since), n)
    return facts.select("source_type", "origin_id", "src_row", "src_col", "source_ref", "tahun")


def reject_bad_rows(spark, folder):
    store = FactStore(spark, new_store_root(spark, "reject-bad-rows"))
    facts = store.checkpoint(N.with_reasons(_all_facts(_t(spark, folder))), "check", "facts")
    store.write_quarantine(facts.where(F.size("reasons") > 0), "check")
    return facts.select(*N.FACT_KEY, "reasons")


# -- Deduplication, merge and metrics ----------------------------------------

def _standalone_load(t: Tables) -> tuple[DataFrame, DataFrame]:
    """All facts with reasons, and per-spec failure flags."""
    failures = I.source_failures(t).select("source_id", "failed")
    facts = N.with_reasons(_all_facts(t))
    return facts, failures


def _storable_load(t: Tables) -> DataFrame:
    facts, failures = _standalone_load(t)
    ok = failures.where(~F.col("failed")).select("source_id")
    return facts.where(F.size("reasons") == 0).join(ok, "source_id", "left_semi")


def dedup_by_hash(spark, folder):
    deduped = U.dedup_by_hash(_storable_load(_t(spark, folder)))
    return deduped.select("hash_key", "kategori", "elemen", "tahun", "nilai", "satuan",
                          "raw_json", "source_type", "source_ref", "src_row", "src_col",
                          "n_copies")


def classify_changes(spark, folder):
    t = _t(spark, folder)
    return U.classify_changes(U.dedup_by_hash(_storable_load(t)), t.facts)


def load_metrics(spark, folder):
    t = _t(spark, folder)
    facts, failures = _standalone_load(t)
    return U.load_metrics(facts, failures, t.facts)


def fact_upsert(spark, folder, run_ts=RUN_TS):
    t = _t(spark, folder)
    store = FactStore(spark, new_store_root(spark, "fact-upsert"))
    store.start_from(U.stored_from_facts_long(t.facts))
    store.upsert(store.checkpoint(_storable_load(t), "upsert", "load"), run_ts, "upsert")
    return store.fact_table()


def checkpoint_advance(spark, folder, run_ts=RUN_TS):
    """Load all API sources, then save their offsets; returns the saved offsets."""
    store = FactStore(spark, new_store_root(spark, "checkpoint-advance"))
    run = I.run_ingest(_t(spark, folder), store,
                       I.RunOptions(mode="api", use_offsets=False, fail_fast=False), run_ts)
    return store.read_offsets(run.run_id)


def corrections_ingest(spark, folder, run_ts=RUN_TS):
    """Load the figures of all corrected API records into the fact table."""
    store = FactStore(spark, new_store_root(spark, "corrections"))
    return V.load_corrections(_t(spark, folder), store, run_ts, "corrections")


def source_reconciliation(spark, folder):
    """Stored facts that their sources revised or dropped, and facts never stored."""
    store = FactStore(spark, new_store_root(spark, "reconciliation"))
    return V.source_reconciliation(_t(spark, folder), store, "reconciliation")


def run_log_append(spark, folder, run_id="run-2027-01-01", run_ts=RUN_TS):
    t = _t(spark, folder)
    store = FactStore(spark, new_store_root(spark, "run-log"))
    failures = store.checkpoint(I.source_failures(t), run_id, "failures")
    facts = N.with_reasons(_all_facts(t))
    metrics = U.load_metrics(facts, failures.select("source_id", "failed"), t.facts).join(
        failures.select("source_id", "error"), "source_id", "left")
    sources = failures.select("source_id", "source_type", "source_ref", "kategori")
    events = L.run_events(metrics, sources, run_id, run_ts)
    store.append_run_log(events)
    return store.read_run_log().where(F.col("run_id") == run_id)


def run_log_patch(spark, folder):
    return L.run_log_patch(_t(spark, folder).run_log)


def run_history_summary(spark, folder):
    return L.run_history_summary(_t(spark, folder).run_log)


# -- Runs --------------------------------------------------------------------

def _run(spark, folder, label, opts, run_ts=RUN_TS) -> DataFrame:
    t = _t(spark, folder)
    store = FactStore(spark, new_store_root(spark, label))
    return I.run_ingest(t, store, opts, run_ts).facts()


def api_ingest_run(spark, folder, run_ts=RUN_TS, since=None, limit=0):
    return _run(spark, folder, "api-run", I.RunOptions("api", since=since, limit=limit), run_ts)


def file_ingest_run(spark, folder, run_ts=RUN_TS, since=None, limit=0):
    return _run(spark, folder, "file-run", I.RunOptions("csv", since=since, limit=limit), run_ts)


def folder_ingest_run(spark, folder, landing, run_ts=RUN_TS, store_root=None):
    """Load every file source from the folder tree ``landing``; unusable files stop no other source."""
    t = _t(spark, folder)
    t = t.replaced(api_pages=spark.createDataFrame([], t.pages.schema))
    store = FactStore(spark, store_root or new_store_root(spark, "folder-run"))
    return I.run_ingest(t, store, I.RunOptions("csv", fail_fast=False), run_ts, landing=landing).facts()


def ingest_all_sources(spark, folder, run_ts=RUN_TS, since=None, limit=0):
    return _run(spark, folder, "all-run", I.RunOptions("all", since=since, limit=limit), run_ts)


def full_refresh_ingest(spark, folder, run_ts=RUN_TS):
    opts = I.RunOptions("all", use_offsets=False, fail_fast=False)
    return _run(spark, folder, "full-refresh", opts, run_ts)


def decimal_comma_ingest(spark, folder, run_ts=RUN_TS, comma_sources=None):
    """Reload all sources, reading ``12,5`` as 12.5 in ``comma_sources`` (source ids; default all)."""
    t = _t(spark, folder)
    chosen = F.lit(True) if comma_sources is None else F.col("source_id").isin(list(comma_sources))
    store = FactStore(spark, new_store_root(spark, "decimal-comma"))
    return I.run_ingest(t.replaced(source_specs=t.specs.withColumn(N.DECIMAL_COMMA, chosen)), store,
                        I.RunOptions("all", use_offsets=False, fail_fast=False), run_ts).facts()


def file_salvage_ingest(spark, folder, run_ts=RUN_TS):
    """Load the complete rows of delimited files that are refused for incomplete ones."""
    store = FactStore(spark, new_store_root(spark, "file-salvage"))
    return salvage_files(_t(spark, folder), store, run_ts, "salvage")


def nested_api_ingest(spark, folder, run_ts=RUN_TS):
    """Load the API sources whose records nest lists of observations."""
    store = FactStore(spark, new_store_root(spark, "nested-api"))
    return load_nested(_t(spark, folder), store, run_ts, "nested")


def payload_rebuild(spark, folder, comma_sources=()):
    """Write the fact table anew under the present mappings, from the kept raw records.

    The table goes to a new place; the one it was made from stays as it is.
    Values like ``12,5`` are read as 12.5 for the source ids in ``comma_sources``.
    """
    t = _t(spark, folder)
    specs = t.specs.withColumn(N.DECIMAL_COMMA, F.col("source_id").isin(list(comma_sources)))
    store = FactStore(spark, new_store_root(spark, "rebuild"))
    store.bootstrap(U.stored_layout(rebuilt_facts(t.facts, specs)), unique=True)
    return store.fact_table()


def first_api_source(t: Tables) -> str | None:
    """Resource id of the API spec with the lowest source_id."""
    row = (t.specs.where((F.col("source_type") == "api") & F.col("resource_id").isNotNull())
           .orderBy("source_id").select("resource_id").limit(1).collect())
    return row[0][0] if row else None


def single_source_run(spark, folder, source=None, run_ts=RUN_TS, since=None, limit=0):
    t = _t(spark, folder)
    source = source if source is not None else first_api_source(t)
    opts = I.RunOptions("single", source=source, since=since, limit=limit)
    return _run(spark, folder, "single-run", opts, run_ts)


def dry_run_preview(spark, folder, mode="all", only=None, source=None, since=None, limit=0):
    opts = I.RunOptions(mode, only, source, since, limit)
    return I.dry_run_preview(_t(spark, folder), opts)


def published_history(spark, folder):
    return D.published_history(_all_facts(_t(spark, folder)))


def source_profile(spark, folder):
    t = _t(spark, folder)
    return D.source_profile(_records(t).unionByName(P.api_page_unnest(t.nested_pages)), _file_rows(t))


# -- Reports -----------------------------------------------------------------

def category_stats(spark, folder):
    return R.category_stats(_t(spark, folder).facts)


def approx_category_stats(spark, folder):
    return R.approx_category_stats(_t(spark, folder).facts)


def yearly_trends(spark, folder):
    return R.yearly_trends(_t(spark, folder).facts)


def kpi_summary(spark, folder):
    return R.kpi_summary(_t(spark, folder).facts)


def run_statistics(spark, folder):
    return R.run_statistics(_t(spark, folder).facts)


def year_range(spark, folder):
    return R.year_range(_t(spark, folder).facts)


def category_counts(spark, folder):
    return R.category_counts(_t(spark, folder).facts)


def trend_series(spark, folder):
    return R.trend_series(_t(spark, folder).facts)


def multi_year_comparison(spark, folder, years=R.DEFAULT_YEARS):
    return R.multi_year_comparison(_t(spark, folder).facts, years)


def category_breakdown(spark, folder):
    return R.category_breakdown(_t(spark, folder).facts)


def yoy_change(spark, folder):
    return R.yoy_change(_t(spark, folder).facts)


def cross_source_comparison(spark, folder):
    return R.cross_source_comparison(_t(spark, folder).facts)


def explorer_filter(spark, folder, kategori=None, year_from=None, year_to=None, search=None):
    return R.explorer_filter(_t(spark, folder).facts, kategori, year_from, year_to, search)


def explorer_page(spark, folder, page=1, size=50):
    return R.explorer_page(_t(spark, folder).facts, page, size)


def report_formatting(spark, folder, max_len=40):
    return R.report_formatting(_t(spark, folder).facts, max_len)


def source_volume_report(spark, folder):
    return R.source_volume_report(_t(spark, folder).facts)


def completeness_profile(spark, folder):
    return R.completeness_profile(_t(spark, folder).facts)


def revision_history(spark, folder):
    return R.revision_history(_t(spark, folder).facts)


def series_gap_report(spark, folder):
    return R.series_gap_report(_t(spark, folder).facts)


def source_freshness_report(spark, folder, as_of=dt.datetime(2027, 1, 1)):
    t = _t(spark, folder)
    return R.source_freshness_report(t.specs, t.facts, t.run_log, as_of)


def case_variant_audit(spark, folder):
    return Q.case_variant_audit(_t(spark, folder).facts)


def unit_conflict_audit(spark, folder):
    return Q.unit_conflict_audit(_t(spark, folder).facts)


def fingerprint_audit(spark, folder):
    return Q.fingerprint_audit(_t(spark, folder).facts)


# -- Streams -----------------------------------------------------------------

def _stream_store(spark, t: Tables, label: str) -> FactStore:
    store = FactStore(spark, new_store_root(spark, label))
    store.start_from(U.stored_from_facts_long(t.facts))
    return store


def stream_api_ingest(spark, folder, files_per_trigger=None):
    """API responses as a stream merged into the fact table; runs until caught up."""
    from factloom.streaming.ingest import start_api_ingest, table_stream

    t = _t(spark, folder)
    store = _stream_store(spark, t, "api-stream")
    pages = table_stream(spark, folder, "api_pages", t.pages.schema, files_per_trigger)
    start_api_ingest(pages, t.specs, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.fact_table()


def stream_file_ingest(spark, folder, files_per_trigger=None):
    """Landed file versions as a stream merged into the fact table."""
    from factloom.streaming.ingest import start_file_ingest, table_stream

    t = _t(spark, folder)
    store = _stream_store(spark, t, "file-stream")
    files = table_stream(spark, folder, "landed_files", t.files.schema, files_per_trigger)
    start_file_ingest(files, t.specs, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.fact_table()


def stream_category_stats(spark, folder, files_per_trigger=None):
    """Category statistics maintained over the fact table read as a stream."""
    from factloom.streaming.ingest import table_stream
    from factloom.streaming.reports import category_stats_from_rollup, start_category_rollup

    t = _t(spark, folder)
    root = new_store_root(spark, "category-stream")
    facts = table_stream(spark, folder, "facts_long", t.facts.schema, files_per_trigger)
    start_category_rollup(facts, f"{root}/rollup", f"{root}/_checkpoint").awaitTermination()
    return category_stats_from_rollup(spark, f"{root}/rollup")


# -- Live API ------------------------------------------------------------------

def live_ingest_run(spark, folder, store_root, url_template, run_ts=None, **options):
    """Ingest what is new at the live API into the store at ``store_root``.

    Scheduled runs on one store each continue where the last one ended.
    ``options`` are those of ``factloom.sources.datastore``.
    """
    from factloom.sources.datastore import read_pages

    return I.run_live_ingest(
        _t(spark, folder), FactStore(spark, store_root),
        lambda resources: read_pages(spark, resources, url_template, **options),
        run_ts=run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).facts()


DATASTORE_URL_CONF = "spark.factloom.datastore.urlTemplate"


def api_paged_scan(spark, folder, url_template=None):
    """Read every configured API resource from the live datastore, resuming at
    saved offsets.  The URL template comes from the argument or the session
    setting ``spark.factloom.datastore.urlTemplate``; without one every
    resource reports a failed response."""
    from factloom.sources.datastore import read_pages

    t = _t(spark, folder)
    template = url_template or spark.conf.get(DATASTORE_URL_CONF, None)
    starts = (t.specs.where((F.col("source_type") == "api") & F.col("resource_id").isNotNull())
              .select("resource_id").distinct()
              .join(P.saved_offsets(t.offsets), "resource_id", "left"))
    resources = [{"resource_id": r.resource_id, "start_offset": r.last_offset or 0}
                 for r in starts.collect()]
    return read_pages(spark, resources, template)
