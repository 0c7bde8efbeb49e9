"""Loading API sources whose records nest lists of observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.operators.normalize import nested_api_facts, with_reasons
from factloom.operators.runlog import run_events
from factloom.operators.upsert import load_metrics, stored_from_facts_long
from factloom.plans.store import FactStore
from factloom.sources.pages import api_page_unnest, response_outcomes
from factloom.tables import Tables


def incomplete_resources(pages: DataFrame) -> DataFrame:
    """Resources with an offset that no response delivered, and how many such offsets."""
    offsets = response_outcomes(pages).groupBy("resource_id", "req_offset").agg(F.max("succeeded").alias("read"))
    return offsets.where("not read").groupBy("resource_id").agg(F.count("*").alias("lost"))


def load_nested(tables: Tables, store: FactStore, run_ts: dt.datetime, run_id: str) -> DataFrame:
    """Merge the facts of all nested API sources; returns the fact table.

    A source with a lost page fails and loads nothing.
    """
    store.start_from(stored_from_facts_long(tables.facts))
    specs = tables.nested_specs
    sources = store.checkpoint(
        specs.join(incomplete_resources(tables.nested_pages), "resource_id", "left").select(
            "source_id", F.lit("api").alias("source_type"), F.col("resource_id").alias("source_ref"), "kategori",
            F.col("lost").isNotNull().alias("failed"),
            F.concat(F.lit("pages lost after retries: "), F.col("lost").cast("string")).alias("error")),
        run_id, "sources")
    complete = specs.join(sources.where("not failed"), "source_id", "left_semi")
    load = store.checkpoint(with_reasons(nested_api_facts(api_page_unnest(tables.nested_pages), complete)), run_id, "load")
    store.write_quarantine(load.where(F.size("reasons") > 0), run_id)
    metrics = store.checkpoint(
        load_metrics(load, sources.select("source_id", "failed"), store.read_sources(load))
        .join(sources.select("source_id", "error"), "source_id"), run_id, "metrics")
    store.upsert(load.where(F.size("reasons") == 0), run_ts, run_id)
    store.append_run_log(run_events(
        metrics, sources.select("source_id", "source_type", "source_ref", "kategori"), run_id, run_ts))
    return store.fact_table()
