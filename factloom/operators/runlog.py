"""Run log: events of ingest runs and their folding into runs.

The stored log has one row per status event and no run key, so runs are
reconstructed: a ``started`` event opens a run, the next ``completed`` or
``failed`` event of the same source closes it, and a terminal event with
no open run forms a run by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.stamps import null_stamp, stamp


def run_events(metrics: DataFrame, sources: DataFrame, run_id: str,
               run_ts: dt.datetime) -> DataFrame:
    """One start and one end event per source of a run.

    ``metrics`` is ``load_metrics`` output (optionally with ``error``);
    ``sources`` maps ``source_id`` to ``source_type``, ``source_ref`` and
    ``kategori``.
    """
    ts = stamp(run_ts)
    base = metrics.join(sources, "source_id")
    if "error" not in base.columns:
        base = base.withColumn("error", F.lit(None).cast("string"))
    common = [F.lit(run_id).alias("run_id")]
    zero = F.lit(0).cast("bigint")
    start = base.select(
        *common, F.lit(1).alias("seq"), "source_type", "source_ref", "kategori",
        F.lit("started").alias("status"),
        zero.alias("total_records"), zero.alias("new_records"), zero.alias("updated_records"),
        F.lit(None).cast("string").alias("error_message"),
        ts.alias("started_at"), null_stamp().alias("completed_at"),
    )
    failed = F.col("failed")
    end = base.select(
        *common, F.lit(2).alias("seq"), "source_type", "source_ref", "kategori",
        F.when(failed, F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
        F.when(failed, zero).otherwise(F.col("total")).alias("total_records"),
        F.when(failed, zero).otherwise(F.col("inserted")).alias("new_records"),
        F.when(failed, zero).otherwise(F.col("updated")).alias("updated_records"),
        F.when(failed, F.coalesce("error", F.lit("source failed"))).alias("error_message"),
        ts.alias("started_at"), ts.alias("completed_at"),
    )
    return start.unionByName(end)


def run_log_patch(run_log: DataFrame) -> DataFrame:
    """One row per run of every source, terminal fields overriding the start."""
    ordered = Window.partitionBy("source_type", "source_ref").orderBy("started_at", "log_id")
    ev = run_log.select(
        "source_type", "source_ref", "log_id", "status", "started_at", "completed_at",
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("new_records").cast("bigint").alias("new_records"),
        F.col("updated_records").cast("bigint").alias("updated_records"),
        "error_message",
    )
    nxt = {c: F.lead(c).over(ordered) for c in (
        "status", "completed_at", "started_at", "total_records", "new_records",
        "updated_records", "error_message")}
    ev = ev.withColumn("prev_status", F.lag("status").over(ordered))
    for c, expr in nxt.items():
        ev = ev.withColumn(f"next_{c}", expr)
    is_start = F.col("status") == "started"
    terminal_next = F.col("next_status").isin("completed", "failed")
    opened = ev.where(is_start).select(
        "source_type", "source_ref", F.col("log_id").alias("first_log_id"),
        F.when(terminal_next, F.col("next_status")).otherwise(F.lit("started")).alias("status"),
        "started_at",
        *[F.when(terminal_next, F.col(f"next_{c}")).alias(c)
          for c in ("total_records", "new_records", "updated_records", "error_message")],
        F.when(terminal_next, F.coalesce("next_completed_at", "next_started_at"))
        .alias("completed_at"),
    )
    alone = ev.where(~is_start & (F.col("prev_status").isNull()
                                  | (F.col("prev_status") != "started"))).select(
        "source_type", "source_ref", F.col("log_id").alias("first_log_id"), "status",
        "started_at", "total_records", "new_records", "updated_records", "error_message",
        F.coalesce("completed_at", "started_at").alias("completed_at"),
    )
    return opened.unionByName(alone)


def run_history_summary(run_log: DataFrame) -> DataFrame:
    """Per logged source: event counts, unclosed runs, rows loaded and outcome times."""
    status = F.col("status")
    events = run_log.groupBy("source_type", "source_ref").agg(
        F.count_if(status == "started").alias("n_started"),
        F.count_if(status == "completed").alias("n_completed"),
        F.count_if(status == "failed").alias("n_failed"),
        F.coalesce(F.sum(F.when(status == "completed",
                                F.coalesce(F.col("total_records").cast("bigint"), F.lit(0)))),
                   F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.max(F.when(status == "completed", F.col("completed_at"))).alias("last_completed"),
        F.max(F.when(status == "failed", F.col("started_at"))).alias("last_failed"),
    )
    unclosed = run_log_patch(run_log).groupBy("source_type", "source_ref").agg(
        F.count_if(F.col("status") == "started").alias("n_unclosed")
    )
    return events.join(unclosed, ["source_type", "source_ref"], "left").select(
        "source_type", "source_ref", "n_started", "n_completed", "n_failed",
        F.coalesce("n_unclosed", F.lit(0)).cast("bigint").alias("n_unclosed"),
        "rows_loaded", "last_completed", "last_failed",
    )


# Expected-result SQL (DuckDB dialect) over the stored run log.

RUN_LOG_PATCH_SQL = """
WITH ev AS (
  SELECT *,
         lag(status) OVER w AS prev_status,
         lead(status) OVER w AS next_status,
         lead(completed_at) OVER w AS next_completed_at,
         lead(started_at) OVER w AS next_started_at,
         lead(total_records) OVER w AS next_total,
         lead(new_records) OVER w AS next_new,
         lead(updated_records) OVER w AS next_updated,
         lead(error_message) OVER w AS next_error
  FROM run_log
  WINDOW w AS (PARTITION BY source_type, source_ref ORDER BY started_at, log_id))
SELECT source_type, source_ref, log_id AS first_log_id,
       CASE WHEN next_status IN ('completed', 'failed') THEN next_status ELSE 'started' END
         AS status,
       started_at,
       CASE WHEN next_status IN ('completed', 'failed') THEN next_total END AS total_records,
       CASE WHEN next_status IN ('completed', 'failed') THEN next_new END AS new_records,
       CASE WHEN next_status IN ('completed', 'failed') THEN next_updated END AS updated_records,
       CASE WHEN next_status IN ('completed', 'failed') THEN next_error END AS error_message,
       CASE WHEN next_status IN ('completed', 'failed')
            THEN coalesce(next_completed_at, next_started_at) END AS completed_at
FROM ev WHERE status = 'started'
UNION ALL
SELECT source_type, source_ref, log_id, status, started_at, total_records, new_records,
       updated_records, error_message, coalesce(completed_at, started_at)
FROM ev WHERE status <> 'started' AND (prev_status IS NULL OR prev_status <> 'started')
"""

RUN_HISTORY_SUMMARY_SQL = f"""
WITH runs AS ({RUN_LOG_PATCH_SQL}),
unclosed AS (
  SELECT source_type, source_ref, count(*) FILTER (WHERE status = 'started') AS n_unclosed
  FROM runs GROUP BY ALL)
SELECT l.source_type, l.source_ref,
       count(*) FILTER (WHERE status = 'started') AS n_started,
       count(*) FILTER (WHERE status = 'completed') AS n_completed,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       coalesce(max(u.n_unclosed), 0) AS n_unclosed,
       coalesce(sum(coalesce(total_records, 0)) FILTER (WHERE status = 'completed'), 0)
         AS rows_loaded,
       max(completed_at) FILTER (WHERE status = 'completed') AS last_completed,
       max(started_at) FILTER (WHERE status = 'failed') AS last_failed
FROM run_log l LEFT JOIN unclosed u USING (source_type, source_ref)
GROUP BY l.source_type, l.source_ref
"""
