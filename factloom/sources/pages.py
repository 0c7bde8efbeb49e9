"""Saved responses of a paged datastore API.

Each ``api_pages`` row is one delivered response: a request (resource,
offset, limit, attempt), its outcome and, when it succeeded, a ``result``
holding the page of records.  Rows repeating a ``fetch_id`` are copies of
one response and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ("fetch_id", "resource_id", "fetched_at", "src_row", "record")


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One row per fetch_id, with a ``succeeded`` flag.

    Rows sharing a fetch_id are identical copies, so whole-row ``distinct``
    removes them; it groups on the row itself (a hash aggregate without
    buffers), where keeping one row per id would need a sort-based
    aggregate over the page payloads.
    """
    return pages.distinct().withColumn(
        "succeeded",
        F.coalesce(F.col("success"), F.lit(False)) & F.col("result").isNotNull(),
    )


def response_outcomes(pages: DataFrame) -> DataFrame:
    """One row per fetch_id with the outcome and extent of a response.

    The records are only counted, so no payload is shuffled.
    """
    return pages.select(
        "fetch_id", "resource_id", "req_offset", "req_limit", "attempt", "fetched_at", "error",
        (F.coalesce(F.col("success"), F.lit(False)) & F.col("result").isNotNull()).alias("succeeded"),
        F.col("result.offset").alias("first_row"),
        F.coalesce(F.size("result.records"), F.lit(0)).alias("n_records"),
        F.col("result.limit").alias("page_limit"),
        F.col("result.total").alias("total"),
    ).distinct()


def delivered_rows(outcomes: DataFrame) -> DataFrame:
    """``resource_id, src_row, fetched_at`` of every row that a response delivered."""
    last = F.col("first_row") + F.col("n_records") - 1
    return outcomes.where(F.col("succeeded") & (F.col("n_records") > 0)).select(
        "resource_id", F.explode(F.sequence("first_row", last)).alias("src_row"), "fetched_at")


def api_page_unnest(pages: DataFrame) -> DataFrame:
    """One row per delivered record with its source position.

    ``src_row`` is the page's ``result.offset`` plus the record's 0-based
    position; the same position delivered by several responses gives one
    row per response.
    """
    ok = distinct_responses(pages).where("succeeded")
    return ok.select(
        "fetch_id",
        "resource_id",
        "fetched_at",
        F.col("result.offset").alias("_offset"),
        F.posexplode("result.records").alias("_pos", "record"),
    ).select(
        "fetch_id",
        "resource_id",
        "fetched_at",
        (F.col("_offset") + F.col("_pos")).alias("src_row"),
        "record",
    )


def failed_responses(pages: DataFrame) -> DataFrame:
    """Per resource: responses without records, with their last error."""
    failed = response_outcomes(pages).where(~F.col("succeeded"))
    return failed.groupBy("resource_id").agg(
        F.count("*").alias("n_failed"),
        F.countDistinct("req_offset").alias("n_offsets"),
        F.max_by("error", F.struct("fetched_at", "fetch_id")).alias("last_error"),
        F.max("fetched_at").alias("last_failed_at"),
    )


def fetch_health_report(pages: DataFrame) -> DataFrame:
    """Per resource: responses, failures, lost pages, page caps, missing rows."""
    responses = response_outcomes(pages)
    per_offset = responses.groupBy("resource_id", "req_offset").agg(
        F.max(F.col("succeeded").cast("int")).alias("offset_ok")
    )
    lost = per_offset.groupBy("resource_id").agg(
        F.count_if(F.col("offset_ok") == 0).alias("n_offsets_lost")
    )
    summary = responses.groupBy("resource_id").agg(
        F.count("*").alias("n_responses"),
        F.count_if(~F.col("succeeded")).alias("n_failed"),
        F.coalesce(
            F.max(F.col("succeeded") & (F.col("page_limit") < F.col("req_limit"))),
            F.lit(False),
        ).alias("capped"),
        F.max(F.when(F.col("succeeded"), F.col("total"))).alias("total"),
    )
    delivered = delivered_rows(responses).groupBy("resource_id").agg(
        F.countDistinct("src_row").alias("rows_delivered"))
    return (
        summary.join(lost, "resource_id", "left")
        .join(delivered, "resource_id", "left")
        .select(
            "resource_id",
            "n_responses",
            "n_failed",
            F.coalesce("n_offsets_lost", F.lit(0)).cast("bigint").alias("n_offsets_lost"),
            "capped",
            F.coalesce("rows_delivered", F.lit(0)).cast("bigint").alias("rows_delivered"),
            "total",
            F.when(
                F.col("total").isNotNull(),
                F.greatest(F.col("total") - F.coalesce("rows_delivered", F.lit(0)), F.lit(0)),
            ).cast("bigint").alias("rows_missing"),
        )
    )


def saved_offsets(offsets: DataFrame) -> DataFrame:
    """Saved API offsets, one row per resource (the greatest if repeated)."""
    return (
        offsets.where(F.col("source_type") == "api")
        .groupBy(F.col("source_ref").alias("resource_id"))
        .agg(F.max("last_offset").cast("bigint").alias("last_offset"))
    )


def checkpoint_resume(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records at or past their resource's saved offset (0 when none)."""
    return (
        records.join(saved_offsets(offsets), "resource_id", "left")
        .where(F.col("src_row") >= F.coalesce("last_offset", F.lit(0)))
        .drop("last_offset")
    )


def pages_past(pages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Responses with rows at or past their resource's saved offset.

    Responses wholly before it are dropped before any record is unpacked.
    """
    end = F.col("result.offset") + F.size("result.records")
    return (
        pages.join(saved_offsets(offsets), "resource_id", "left")
        .where(end > F.coalesce("last_offset", F.lit(0)))
        .select(*pages.columns)
    )


def delivered_next_row(pages: DataFrame) -> DataFrame:
    """Per resource: greatest delivered src_row plus one."""
    responses = pages.where(F.col("success") & (F.size("result.records") > 0))
    return responses.groupBy("resource_id").agg(
        F.max(F.col("result.offset") + F.size("result.records"))
        .cast("bigint")
        .alias("next_row")
    )


def offset_repair(offsets: DataFrame, pages: DataFrame) -> DataFrame:
    """Every saved API offset recomputed from the rows delivered when it was saved.

    The new offset is the first source row that no response had delivered by
    ``last_processed_at``, so a load resuming there skips nothing.  It is 0
    without that time or without delivered rows.  Offsets of other source
    types stay.
    """
    rows = delivered_rows(response_outcomes(pages)).groupBy("resource_id", "src_row").agg(
        F.min("fetched_at").alias("delivered_at"))
    following = rows.select("resource_id", (F.col("src_row") + 1).alias("src_row")).unionByName(
        rows.select("resource_id", F.lit(0).cast("bigint").alias("src_row")).distinct())
    never = following.join(rows, ["resource_id", "src_row"], "left_anti").groupBy("resource_id").agg(
        F.min("src_row").alias("never"))
    api = offsets.where((F.col("source_type") == "api") & F.col("last_processed_at").isNotNull()).select(
        "checkpoint_id", F.col("source_ref").alias("resource_id"), "last_processed_at")
    later = rows.join(api, "resource_id").where(F.col("delivered_at") > F.col("last_processed_at")).groupBy(
        "checkpoint_id").agg(F.min("src_row").alias("later"))
    found = api.join(never, "resource_id", "left").join(later, "checkpoint_id", "left").select(
        "checkpoint_id", F.least("never", "later").alias("repaired"))
    old = F.col("last_offset").cast("bigint")
    return offsets.join(found, "checkpoint_id", "left").select(
        "checkpoint_id", "source_type", "source_ref", old.alias("old_offset"),
        F.when(F.col("source_type") == "api", F.coalesce("repaired", F.lit(0))).otherwise(old)
        .cast("bigint").alias("last_offset"),
        "last_processed_at",
    )


def checkpoint_audit(offsets: DataFrame, pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Every saved offset against the rows its resource delivered."""
    api_refs = (
        specs.where(F.col("source_type") == "api")
        .select(F.col("resource_id").alias("source_ref"))
        .where(F.col("source_ref").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    nxt = delivered_next_row(pages).withColumnRenamed("resource_id", "source_ref")
    joined = offsets.join(api_refs, "source_ref", "left").join(nxt, "source_ref", "left")
    last = F.col("last_offset").cast("bigint")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_source"))
        .when(F.col("next_row").isNull(), F.lit("no_rows"))
        .when(last > F.col("next_row"), F.lit("beyond_end"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "checkpoint_id",
        "source_ref",
        last.alias("last_offset"),
        "next_row",
        (last - F.col("next_row")).alias("overshoot"),
        status.alias("status"),
    )


# Expected-result SQL (DuckDB dialect) for the page operators, over the input
# tables registered as views under their own names.

API_PAGE_UNNEST_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (fetch_id) *
  FROM api_pages
  WHERE success AND result IS NOT NULL)
SELECT fetch_id, resource_id, fetched_at,
       result.offset + generate_subscripts(result.records, 1) - 1 AS src_row,
       unnest(result.records) AS record
FROM ok
"""

CHECKPOINT_AUDIT_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (fetch_id) *
  FROM api_pages
  WHERE success AND result IS NOT NULL AND len(result.records) > 0),
nxt AS (
  SELECT resource_id AS source_ref, max(result.offset + len(result.records)) AS next_row
  FROM ok GROUP BY ALL),
known AS (
  SELECT DISTINCT resource_id AS source_ref FROM source_specs
  WHERE source_type = 'api' AND resource_id IS NOT NULL)
SELECT o.checkpoint_id, o.source_ref, CAST(o.last_offset AS BIGINT) AS last_offset, n.next_row,
       o.last_offset - n.next_row AS overshoot,
       CASE WHEN k.source_ref IS NULL THEN 'unknown_source'
            WHEN n.next_row IS NULL THEN 'no_rows'
            WHEN o.last_offset > n.next_row THEN 'beyond_end'
            ELSE 'ok' END AS status
FROM load_offsets o
LEFT JOIN known k USING (source_ref)
LEFT JOIN nxt n USING (source_ref)
"""

FETCH_HEALTH_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (fetch_id) *,
         coalesce(success, false) AND result IS NOT NULL AS ok
  FROM api_pages),
lost AS (
  SELECT resource_id, count(*) FILTER (WHERE NOT any_ok) AS n_offsets_lost
  FROM (SELECT resource_id, req_offset, bool_or(ok) AS any_ok FROM r GROUP BY ALL)
  GROUP BY ALL),
rows AS (
  SELECT resource_id, count(DISTINCT result.offset + i) AS rows_delivered
  FROM r, range(0, len(r.result.records)) t(i)
  WHERE ok GROUP BY ALL),
s AS (
  SELECT resource_id, count(*) AS n_responses, count(*) FILTER (WHERE NOT ok) AS n_failed,
         coalesce(bool_or(ok AND result.limit < req_limit), false) AS capped,
         max(result.total) FILTER (WHERE ok) AS total
  FROM r GROUP BY ALL)
SELECT s.resource_id, s.n_responses, s.n_failed, coalesce(l.n_offsets_lost, 0) AS n_offsets_lost,
       s.capped, coalesce(w.rows_delivered, 0) AS rows_delivered, s.total,
       CASE WHEN s.total IS NULL THEN NULL
            ELSE greatest(s.total - coalesce(w.rows_delivered, 0), 0) END AS rows_missing
FROM s LEFT JOIN lost l USING (resource_id) LEFT JOIN rows w USING (resource_id)
"""
