"""Loading what is usable of delimited files that are refused as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.operators.normalize import file_facts, with_reasons
from factloom.operators.runlog import run_events
from factloom.operators.upsert import load_metrics, stored_from_facts_long
from factloom.plans.store import FactStore
from factloom.sources.files import missing_fields, uneven_rows
from factloom.sources.specs import with_spec_checks
from factloom.tables import Tables


def salvage_files(tables: Tables, store: FactStore, run_ts: dt.datetime, run_id: str) -> DataFrame:
    """Merge the complete records of files whose records differ in cell count.

    Incomplete records go to ``incomplete_records`` in the store, with their
    file and position.  A source fails, and loads nothing, if its file lacks
    a mapped column.  Returns the fact table.
    """
    store.start_from(stored_from_facts_long(tables.facts))
    specs = with_spec_checks(tables.specs)
    rows = store.checkpoint(uneven_rows(tables.files, tables.specs, specs.where("valid")), run_id, "records")
    store.write_quarantine(
        rows.where("cells is null").select("source_id", "source_ref", "file_id", "file_path", "src_row", "record"),
        run_id, "incomplete_records")

    missing = F.when(F.col("cells").isNotNull(), F.array_join(missing_fields(F.map_keys("cells")), ", "))
    sources = store.checkpoint(
        rows.join(specs.select("source_id", "elemen_field", "tahun_field", "nilai_field", "satuan_field"), "source_id")
        .groupBy("source_id").agg(F.max(missing).alias("missing")).select(
            "source_id", (F.coalesce("missing", F.lit("")) != "").alias("failed"),
            F.concat(F.lit("missing columns: "), "missing").alias("error")), run_id, "sources")

    complete = rows.where("cells is not null").join(sources.where("not failed"), "source_id", "left_semi")
    load = store.checkpoint(with_reasons(file_facts(complete.drop("record"), tables.specs)), run_id, "load")
    store.write_quarantine(load.where(F.size("reasons") > 0), run_id)
    metrics = store.checkpoint(
        load_metrics(load, sources.select("source_id", "failed"), store.read_sources(load))
        .join(sources.select("source_id", "error"), "source_id"), run_id, "metrics")
    store.upsert(load.where(F.size("reasons") == 0), run_ts, run_id)
    store.append_run_log(run_events(
        metrics, specs.select("source_id", "source_type", "source_ref", "kategori"), run_id, run_ts))
    return store.fact_table()
