"""Corrected and revised figures: loading corrections, and finding stored facts
that no longer agree with their sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.stamps import stamp
from factloom.operators.normalize import api_facts, file_facts, with_reasons
from factloom.operators.quality import latest_records, payload_merge
from factloom.operators.upsert import dedup_by_hash, stored_from_facts_long
from factloom.plans.ingest import source_failures
from factloom.plans.store import FactStore
from factloom.sources.files import decode_latest, owned_rows
from factloom.sources.pages import api_page_unnest
from factloom.sources.specs import with_spec_checks
from factloom.tables import Tables


def load_corrections(tables: Tables, store: FactStore, run_ts: dt.datetime, run_id: str) -> DataFrame:
    """Merge the facts of all corrected API records; returns the fact table.

    A corrected value is a new fact beside the old one; the record's other
    facts are refreshed.  Where a load has equal facts, the greatest record
    id, then the greatest year key, supplies the payload.
    """
    store.start_from(stored_from_facts_long(tables.facts))
    corrected = payload_merge(api_page_unnest(tables.pages), tables.patches).select(
        F.lit(0).cast("bigint").alias("fetch_id"), "resource_id", stamp(run_ts).alias("fetched_at"),
        F.col("record_id").alias("src_row"), F.col("merged").alias("record"))
    facts = api_facts(corrected, with_spec_checks(tables.specs).where("valid"))
    load = store.checkpoint(with_reasons(facts), run_id, "load")
    store.write_quarantine(load.where(F.size("reasons") > 0), run_id)
    year_key = F.get_json_object("raw_json", "$.__value_from__")
    store.upsert(dedup_by_hash(load.where(F.size("reasons") == 0), F.struct("src_row", year_key)), run_ts, run_id)
    return store.fact_table()


def current_facts(tables: Tables, healthy: DataFrame, decoded: DataFrame) -> DataFrame:
    """Facts that the ``healthy`` sources state now.

    An API record counts in its latest delivered copy, or in every copy if it
    has no id; a file in its latest landed version (``decoded``).
    """
    records = api_page_unnest(tables.pages)
    has_id = F.get_json_object("record", "$._id").try_cast("bigint").isNotNull()
    latest = latest_records(records).drop("record_id").unionByName(
        records.where(~has_id))
    specs = with_spec_checks(tables.specs).join(healthy.select("source_id"), "source_id", "left_semi")
    rows = owned_rows(decoded, tables.files, tables.specs).join(
        healthy.select("source_id"), "source_id", "left_semi")
    return api_facts(latest, specs).unionByName(file_facts(rows, tables.specs))


def source_reconciliation(tables: Tables, store: FactStore, run_id: str) -> DataFrame:
    """Differences between the stored facts and what healthy sources state now.

    ``revised``: stored, but the source now has another value or unit for the
    indicator and year; ``gone``: stored, but the source no longer has it;
    ``missing``: stated and storable, but not stored.  ``store`` only holds
    working data.
    """
    decoded = store.checkpoint(decode_latest(tables.files, tables.specs), run_id, "decoded")
    healthy = store.checkpoint(source_failures(tables, decoded).where(~F.col("failed")), run_id, "healthy")
    about = ["source_type", "source_ref", "kategori", "elemen", "tahun"]
    current = store.checkpoint(
        with_reasons(current_facts(tables, healthy, decoded)).select(
            "hash_key", *about, (F.size("reasons") == 0).alias("storable")), run_id, "current")

    stored = tables.facts.select("fact_id", "hash_key", *about).join(
        healthy.select("source_type", "source_ref").distinct(), ["source_type", "source_ref"], "left_semi")
    unmatched = stored.join(current.select("hash_key"), "hash_key", "left_anti")
    subjects = current.select(*[F.col(c).alias(f"_{c}") for c in about]).distinct().withColumn(
        "_known", F.lit(True))
    same = F.lit(True)
    for c in about:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    outdated = unmatched.join(subjects, same, "left").select(
        "fact_id", "hash_key", *about, F.when(F.col("_known"), "revised").otherwise("gone").alias("status"))

    missing = current.where("storable").groupBy("hash_key").agg(F.min(F.struct(*about)).alias("fact")).join(
        tables.facts.select("hash_key"), "hash_key", "left_anti").select(
        F.lit(None).cast("bigint").alias("fact_id"), "hash_key", "fact.*", F.lit("missing").alias("status"))
    return outdated.unionByName(missing)
