"""Reports over the stored fact table.

Category, indicator and source names are compared through ``fold_key``
(ignoring case, accents and trailing spaces) and each group is labelled by
its smallest member in code-point order.  Every grouped report first
aggregates on the exact text (a cheap hash aggregate with map-side
combine) and only then folds the far fewer distinct names.

A *series* is ``(kategori, elemen, satuan, source_ref)`` compared exactly;
its current value per year is the revision with the greatest
``(updated_at, fact_id)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.numbers import byte_size_text, indonesian_number
from factloom.functions.stamps import stamp
from factloom.functions.text import fold_key, fold_text, is_blank, shorten_label

SERIES = ("kategori", "elemen", "satuan", "source_ref")


def _name_groups(facts: DataFrame) -> DataFrame:
    """Exact (kategori, elemen, source_ref) combinations with row counts and years."""
    return facts.groupBy("kategori", "elemen", "source_ref").agg(
        F.count("*").alias("n"),
        F.min("tahun").alias("min_year"),
        F.max("tahun").alias("max_year"),
    )


def category_stats(facts: DataFrame) -> DataFrame:
    """Per category group: facts, distinct indicators, year span and sources."""
    names = _name_groups(facts).select(
        "kategori", "n", "min_year", "max_year",
        fold_key(F.col("kategori")).alias("k_key"),
        fold_key(F.col("elemen")).alias("e_key"),
        fold_key(F.col("source_ref")).alias("s_key"),
    )
    return names.groupBy("k_key").agg(
        F.min("kategori").alias("kategori"),
        F.sum("n").cast("bigint").alias("total_records"),
        F.countDistinct("e_key").alias("unique_elements"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.countDistinct("s_key").alias("data_sources"),
    ).drop("k_key")


def approx_category_stats(facts: DataFrame, log_entries: int = 14) -> DataFrame:
    """As ``category_stats`` in a single aggregation, distinct counts estimated
    with theta sketches that merge map-side.  A sketch counts exactly until it
    holds ``2 ** log_entries`` different values."""
    def distinct(name):
        # The sketch skips empty text, which is a name like any other.
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), fold_key(F.col(name))), log_entries))

    return facts.groupBy(fold_key(F.col("kategori")).alias("k_key")).agg(
        F.min("kategori").alias("kategori"),
        F.count("*").alias("total_records"),
        distinct("elemen").alias("unique_elements"),
        F.min("tahun").alias("min_year"),
        F.max("tahun").alias("max_year"),
        distinct("source_ref").alias("data_sources"),
    ).drop("k_key")


def yearly_trends(facts: DataFrame) -> DataFrame:
    """Per year and category group: facts and distinct indicators."""
    exact = facts.where(F.col("tahun").isNotNull()).groupBy("tahun", "kategori", "elemen").agg(
        F.count("*").alias("n"))
    keyed = exact.select(
        "tahun", "kategori", "n",
        fold_key(F.col("kategori")).alias("k_key"),
        fold_key(F.col("elemen")).alias("e_key"),
    )
    return keyed.groupBy("tahun", "k_key").agg(
        F.min("kategori").alias("kategori"),
        F.sum("n").cast("bigint").alias("record_count"),
        F.countDistinct("e_key").alias("unique_elements"),
    ).select("tahun", "kategori", "record_count", "unique_elements")


def run_statistics(facts: DataFrame) -> DataFrame:
    """One row: facts, categories, indicators, year range, latest update."""
    kinds = facts.groupBy("kategori", "elemen").agg(
        F.count("*").alias("n"), F.min("tahun").alias("min_year"),
        F.max("tahun").alias("max_year"), F.max("updated_at").alias("last_update"),
    )
    return kinds.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.countDistinct(fold_key(F.col("kategori"))).alias("total_kategori"),
        F.countDistinct(fold_key(F.col("elemen"))).alias("total_elemen"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.max("last_update").alias("last_update"),
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    return run_statistics(facts).select(
        "total_records", "total_kategori", "total_elemen", "last_update")


def year_range(facts: DataFrame) -> DataFrame:
    return facts.agg(F.min("tahun").alias("min_year"), F.max("tahun").alias("max_year"))


def category_counts(facts: DataFrame) -> DataFrame:
    """Facts per category group, ranked largest first (ties by label)."""
    exact = facts.groupBy("kategori").agg(F.count("*").alias("n"))
    groups = exact.groupBy(fold_key(F.col("kategori")).alias("k_key")).agg(
        F.min("kategori").alias("kategori"), F.sum("n").cast("bigint").alias("n"))
    ranked = Window.orderBy(F.desc("n"), F.asc("kategori"))
    return groups.select("kategori", "n", F.row_number().over(ranked).alias("rank"))


def revision_order(stamp_col: str = "updated_at") -> F.Column:
    """``(stamp_col, fact_id)`` as one number, which keeps the aggregates that
    pick the latest revision hash-based (a struct would sort all rows)."""
    at = F.col(stamp_col)
    seconds = (F.datediff(at, F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400
               + F.hour(at) * 3_600 + F.minute(at) * 60)
    micros = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")
    scale = F.lit("10000000000000000000").cast("decimal(20,0)")
    return micros.cast("decimal(17,0)") * scale + F.col("fact_id").cast("decimal(19,0)")


def trend_series(facts: DataFrame) -> DataFrame:
    """Current value of every series in every known year."""
    return facts.where(F.col("tahun").isNotNull()).groupBy(*SERIES, "tahun").agg(
        F.max_by("nilai", revision_order()).alias("nilai"),
        F.count("*").alias("n_revisions"),
    )


DEFAULT_YEARS = (2020, 2021, 2022, 2023, 2024)


def multi_year_comparison(facts: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Series' current values for the given years side by side."""
    years = [int(y) for y in years]
    current = trend_series(facts).where(F.col("tahun").isin(*years))
    wide = current.groupBy(*SERIES).pivot("tahun", years).agg(F.max("nilai"))
    return wide.select(*SERIES, *[F.col(str(y)).cast("decimal(18,4)").alias(f"y{y}")
                                  for y in years])


def category_breakdown(facts: DataFrame) -> DataFrame:
    """Per category, unit and year: series and sum/min/max of current values."""
    current = trend_series(facts)
    return current.groupBy("kategori", "satuan", "tahun").agg(
        F.count("*").alias("n_series"),
        F.count("nilai").alias("n_values"),
        F.sum("nilai").cast("decimal(38,4)").alias("total"),
        F.min("nilai").alias("low"),
        F.max("nilai").alias("high"),
    )


def percent_change(old: F.Column, new: F.Column) -> F.Column:
    """``(new - old) / old * 100``; from a zero base 0 if new is 0, else 100."""
    o = old.cast("double")
    n = new.cast("double")
    return (
        F.when(o.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when((o == 0) & (n == 0), F.lit(0.0))
        .when(o == 0, F.lit(100.0))
        .otherwise((n - o) / o * 100)
    )


def yoy_change(facts: DataFrame) -> DataFrame:
    """Change of each series' current value from its previous available year.

    The series/year aggregate comes first (map-side combine, balanced even
    if one series were very large); the window then sees at most one row
    per series and year.
    """
    current = trend_series(facts)
    by_year = Window.partitionBy(*SERIES).orderBy("tahun")
    return current.select(
        *SERIES, "tahun", "nilai",
        F.lag("tahun").over(by_year).alias("prev_year"),
        F.lag("nilai").over(by_year).alias("prev_nilai"),
    ).withColumn("pct_change", percent_change(F.col("prev_nilai"), F.col("nilai")))


def cross_source_comparison(facts: DataFrame) -> DataFrame:
    """Current figures that at least two sources report for one indicator and year.

    ``agree`` tells whether all of them have the same value and unit.
    """
    current = trend_series(facts).where(F.col("source_ref").isNotNull()).withColumns(
        {"k_key": fold_key(F.col("kategori")), "e_key": fold_key(F.col("elemen"))})
    groups = current.groupBy("tahun", "k_key", "e_key").agg(
        F.countDistinct("source_ref").alias("n_sources"),
        (F.countDistinct(F.struct("nilai", "satuan")) == 1).alias("agree"),
    ).where("n_sources >= 2")
    return current.join(groups, ["tahun", "k_key", "e_key"]).select(
        *SERIES, "tahun", "nilai", "n_sources", "agree")


def explorer_filter(facts: DataFrame, kategori: Sequence[str] | None = None,
                    year_from: int | None = None, year_to: int | None = None,
                    search: str | None = None) -> DataFrame:
    """Facts matching categories, a year range and a text search (accent- and
    case-insensitive)."""
    out = facts
    if kategori is not None:
        keys = sorted({fold_text(k) for k in kategori})
        out = out.where(fold_key(F.col("kategori")).isin(*keys))
    if year_from is not None:
        out = out.where(F.col("tahun") >= F.lit(int(year_from)))
    if year_to is not None:
        out = out.where(F.col("tahun") <= F.lit(int(year_to)))
    if search is not None and search.strip() != "":
        needle = fold_text(search.strip())
        out = out.where(F.contains(fold_key(F.col("elemen")), F.lit(needle)))
    return out.select("fact_id", "kategori", "elemen", "tahun", "nilai", "satuan", "source_ref")


def explorer_page(facts: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of facts in a total order.

    ``orderBy().offset().limit()`` is planned as a top-k per partition, so a
    page costs one pass and a bounded merge; positions are numbered on the
    page itself.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    order = [F.asc("kategori"), F.asc("elemen"), F.asc_nulls_first("tahun"), F.asc("hash_key")]
    start = (page - 1) * size
    rows = facts.select("fact_id", "kategori", "elemen", "tahun", "nilai", "satuan",
                        "hash_key").orderBy(*order).offset(start).limit(size)
    numbered = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(numbered) + F.lit(start)).cast("bigint").alias("position"),
        "fact_id", "kategori", "elemen", "tahun", "nilai", "satuan", "hash_key",
    )


def report_formatting(facts: DataFrame, max_len: int = 40) -> DataFrame:
    """Display text for current series values."""
    current = trend_series(facts)
    return current.select(
        *SERIES, "tahun",
        indonesian_number(F.col("nilai")).alias("nilai_text"),
        shorten_label(F.col("elemen"), max_len).alias("label"),
    )


def source_volume_report(facts: DataFrame) -> DataFrame:
    """Per stored source: facts and payload bytes, also in base-1024 units."""
    sized = facts.groupBy("source_type", "source_ref").agg(
        F.count("*").alias("n_facts"),
        F.coalesce(F.sum(F.octet_length("raw_json")), F.lit(0)).cast("bigint")
        .alias("payload_bytes"),
    )
    return sized.withColumn("size_text", byte_size_text(F.col("payload_bytes")))


FACT_TABLE_FIELDS = (
    "fact_id", "kategori", "elemen", "tahun", "nilai", "satuan", "raw_json", "source_type",
    "source_ref", "hash_key", "ingested_at", "updated_at",
)


def completeness_profile(facts: DataFrame) -> DataFrame:
    """Per column: rows and empty values (null or blank text; zero is a value)."""
    types = dict(facts.dtypes)

    def empty(c: str) -> F.Column:
        if types[c] == "string":
            return is_blank(F.col(c))
        return F.col(c).isNull()

    counts = facts.agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(empty(c)).alias(f"e_{i}") for i, c in enumerate(FACT_TABLE_FIELDS)],
    )
    stacked = counts.select(
        "n_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"e_{i}").alias("n_empty"))
            for i, c in enumerate(FACT_TABLE_FIELDS)
        ])).alias("c"),
    )
    return stacked.select(
        "c.column_name", "n_rows", F.col("c.n_empty").cast("bigint").alias("n_empty"),
        F.when(F.col("n_rows") > 0, F.col("c.n_empty") / F.col("n_rows")).alias("share_empty"),
    )


def revision_history(facts: DataFrame) -> DataFrame:
    """Series and years stored more than once, with how the value moved."""
    return facts.where(F.col("tahun").isNotNull()).groupBy(*SERIES, "tahun").agg(
        F.count("*").alias("n_revisions"),
        F.countDistinct("nilai").alias("n_values"),
        F.min_by("nilai", revision_order("ingested_at")).alias("first_nilai"),
        F.max_by("nilai", revision_order()).alias("latest_nilai"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("updated_at").alias("last_updated"),
    ).where(F.col("n_revisions") >= 2)


def series_gap_report(facts: DataFrame) -> DataFrame:
    """Per series: first and last year and the years missing in between."""
    current = trend_series(facts).where(F.col("tahun").between(1900, 2100))
    spans = current.groupBy(*SERIES).agg(
        F.min("tahun").alias("first_year"),
        F.max("tahun").alias("last_year"),
        F.count("*").cast("int").alias("n_years"),
        F.collect_list("tahun").alias("_years"),
    )
    return spans.select(
        *SERIES, "first_year", "last_year", "n_years",
        F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("_years")))
        .alias("missing_years"),
    )


def source_freshness_report(specs: DataFrame, facts: DataFrame, run_log: DataFrame,
                            as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Per configured source: stored facts, last ingest and update, latest run outcome."""
    refs = specs.select(
        "source_id", "source_type",
        F.when(F.col("source_type") == "api", F.col("resource_id"))
        .otherwise(F.regexp_extract("file_path", r"[^/]*$", 0)).alias("source_ref"),
    )
    stored = facts.groupBy("source_type", "source_ref").agg(
        F.count("*").alias("n_facts"),
        F.max("ingested_at").alias("last_ingested"),
        F.max("updated_at").alias("last_updated"),
    )
    events = run_log.groupBy("source_type", "source_ref").agg(
        F.max_by("status", F.struct("started_at", "log_id")).alias("last_status"),
        F.max(F.when(F.col("status") == "completed", F.col("completed_at")))
        .alias("last_success"),
    )
    joined = refs.join(stored, ["source_type", "source_ref"], "left").join(
        events, ["source_type", "source_ref"], "left")
    stale_days = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("last_updated"), stamp(as_of))
        / F.lit(86_400_000_000)
    ).cast("int")
    return joined.select(
        "source_id",
        F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"),
        "last_ingested", "last_updated", "last_status", "last_success",
        stale_days.alias("days_stale"),
    )


# Expected-result SQL (DuckDB dialect) stating what the reports return, over the
# input tables registered as views under their own names.  Tests compare
# the DataFrame jobs with these.  ``lower(strip_accents(rtrim(x)))`` is the
# comparison key of ``fold_key``.

CATEGORY_STATS_SQL = """
SELECT min(kategori) AS kategori,
       count(*) AS total_records,
       count(DISTINCT lower(strip_accents(rtrim(elemen)))) AS unique_elements,
       min(tahun) AS min_year,
       max(tahun) AS max_year,
       count(DISTINCT lower(strip_accents(rtrim(source_ref)))) AS data_sources
FROM facts_long
GROUP BY lower(strip_accents(rtrim(kategori)))
"""

YEARLY_TRENDS_SQL = """
SELECT tahun, min(kategori) AS kategori, count(*) AS record_count,
       count(DISTINCT lower(strip_accents(rtrim(elemen)))) AS unique_elements
FROM facts_long
WHERE tahun IS NOT NULL
GROUP BY tahun, lower(strip_accents(rtrim(kategori)))
"""

RUN_STATISTICS_SQL = """
SELECT count(*) AS total_records,
       count(DISTINCT lower(strip_accents(rtrim(kategori)))) AS total_kategori,
       count(DISTINCT lower(strip_accents(rtrim(elemen)))) AS total_elemen,
       min(tahun) AS min_year, max(tahun) AS max_year, max(updated_at) AS last_update
FROM facts_long
"""

KPI_SUMMARY_SQL = """
SELECT count(*) AS total_records,
       count(DISTINCT lower(strip_accents(rtrim(kategori)))) AS total_kategori,
       count(DISTINCT lower(strip_accents(rtrim(elemen)))) AS total_elemen,
       max(updated_at) AS last_update
FROM facts_long
"""

YEAR_RANGE_SQL = """
SELECT min(tahun) AS min_year, max(tahun) AS max_year FROM facts_long
"""

CATEGORY_COUNTS_SQL = """
WITH g AS (
  SELECT min(kategori) AS kategori, count(*) AS n
  FROM facts_long GROUP BY lower(strip_accents(rtrim(kategori))))
SELECT kategori, n, CAST(row_number() OVER (ORDER BY n DESC, kategori) AS INTEGER) AS rank
FROM g
"""

TREND_SERIES_SQL = """
SELECT kategori, elemen, satuan, source_ref, tahun,
       arg_max_null(nilai, (updated_at, fact_id)) AS nilai,
       count(*) AS n_revisions
FROM facts_long
WHERE tahun IS NOT NULL
GROUP BY kategori, elemen, satuan, source_ref, tahun
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH t AS ({TREND_SERIES_SQL})
SELECT kategori, satuan, tahun, count(*) AS n_series, count(nilai) AS n_values,
       CAST(sum(nilai) AS DECIMAL(38,4)) AS total, min(nilai) AS low, max(nilai) AS high
FROM t
GROUP BY kategori, satuan, tahun
"""

YOY_CHANGE_SQL = f"""
WITH t AS ({TREND_SERIES_SQL}),
l AS (
  SELECT kategori, elemen, satuan, source_ref, tahun, nilai,
         lag(tahun) OVER w AS prev_year, lag(nilai) OVER w AS prev_nilai
  FROM t
  WINDOW w AS (PARTITION BY kategori, elemen, satuan, source_ref ORDER BY tahun))
SELECT *,
       CASE WHEN nilai IS NULL OR prev_nilai IS NULL THEN NULL
            WHEN prev_nilai = 0 AND nilai = 0 THEN 0.0
            WHEN prev_nilai = 0 THEN 100.0
            ELSE (CAST(nilai AS DOUBLE) - CAST(prev_nilai AS DOUBLE))
                 / CAST(prev_nilai AS DOUBLE) * 100 END AS pct_change
FROM l
"""

MULTI_YEAR_COMPARISON_SQL = f"""
WITH t AS ({TREND_SERIES_SQL})
SELECT kategori, elemen, satuan, source_ref,
       max(nilai) FILTER (WHERE tahun = 2020) AS y2020,
       max(nilai) FILTER (WHERE tahun = 2021) AS y2021,
       max(nilai) FILTER (WHERE tahun = 2022) AS y2022,
       max(nilai) FILTER (WHERE tahun = 2023) AS y2023,
       max(nilai) FILTER (WHERE tahun = 2024) AS y2024
FROM t
WHERE tahun IN (2020, 2021, 2022, 2023, 2024)
GROUP BY kategori, elemen, satuan, source_ref
"""

REVISION_HISTORY_SQL = """
SELECT kategori, elemen, satuan, source_ref, tahun,
       count(*) AS n_revisions,
       count(DISTINCT nilai) AS n_values,
       arg_min_null(nilai, (ingested_at, fact_id)) AS first_nilai,
       arg_max_null(nilai, (updated_at, fact_id)) AS latest_nilai,
       min(ingested_at) AS first_ingested,
       max(updated_at) AS last_updated
FROM facts_long
WHERE tahun IS NOT NULL
GROUP BY kategori, elemen, satuan, source_ref, tahun
HAVING count(*) >= 2
"""

EXPLORER_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY kategori, elemen, tahun NULLS FIRST, hash_key) AS BIGINT)
         AS position,
       fact_id, kategori, elemen, tahun, nilai, satuan, hash_key
FROM facts_long
ORDER BY kategori, elemen, tahun NULLS FIRST, hash_key
LIMIT 50
"""

SOURCE_FRESHNESS_REPORT_SQL = """
WITH refs AS (
  SELECT source_id, source_type,
         CASE WHEN source_type = 'api' THEN resource_id
              ELSE regexp_extract(file_path, '[^/]*$') END AS source_ref
  FROM source_specs),
stored AS (
  SELECT source_type, source_ref, count(*) AS n_facts,
         max(ingested_at) AS last_ingested, max(updated_at) AS last_updated
  FROM facts_long GROUP BY ALL),
events AS (
  SELECT source_type, source_ref,
         arg_max(status, (started_at, log_id)) AS last_status,
         max(completed_at) FILTER (WHERE status = 'completed') AS last_success
  FROM run_log GROUP BY ALL)
SELECT r.source_id, coalesce(s.n_facts, 0) AS n_facts, s.last_ingested, s.last_updated,
       e.last_status, e.last_success,
       CAST(floor(date_diff('microsecond', s.last_updated, TIMESTAMP '2027-01-01 00:00:00')
                  / 86400000000) AS INTEGER) AS days_stale
FROM refs r
LEFT JOIN stored s USING (source_type, source_ref)
LEFT JOIN events e USING (source_type, source_ref)
"""

SERIES_GAP_REPORT_SQL = f"""
WITH t AS ({TREND_SERIES_SQL})
SELECT kategori, elemen, satuan, source_ref,
       min(tahun) AS first_year, max(tahun) AS last_year, CAST(count(*) AS INTEGER) AS n_years,
       list_sort(list_filter(range(min(tahun), max(tahun) + 1),
                             lambda y: NOT list_contains(list(tahun), y))) AS missing_years
FROM t
WHERE tahun BETWEEN 1900 AND 2100
GROUP BY kategori, elemen, satuan, source_ref
"""

SOURCE_VOLUME_REPORT_SQL = """
WITH s AS (
  SELECT source_type, source_ref, count(*) AS n_facts,
         CAST(coalesce(sum(strlen(raw_json)), 0) AS BIGINT) AS payload_bytes
  FROM facts_long GROUP BY ALL),
u AS (
  SELECT *, CASE WHEN payload_bytes >= 1099511627776 THEN 4
                 WHEN payload_bytes >= 1073741824 THEN 3
                 WHEN payload_bytes >= 1048576 THEN 2
                 WHEN payload_bytes >= 1024 THEN 1 ELSE 0 END AS i
  FROM s)
SELECT source_type, source_ref, n_facts, payload_bytes,
       CASE WHEN payload_bytes = 0 THEN '0 Bytes'
            ELSE rtrim(regexp_replace(CAST(round(CAST(payload_bytes AS DECIMAL(38, 6))
                                                 / CAST(pow(1024, i) AS DECIMAL(38, 0)), 2)
                                           AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '.')
                 || ' ' || ['Bytes', 'KB', 'MB', 'GB', 'TB'][i + 1] END AS size_text
FROM u
"""

_BLANK = "regexp_matches({c}, '^[\\\\s\\\\pZ\\\\x{{0085}}\\\\x{{FEFF}}]*$')"
COMPLETENESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {_BLANK.format(c=c)}" if c in ("kategori", "elemen", "satuan", "raw_json",
                                            "source_type", "source_ref", "hash_key") else "")
    + f") AS n_empty, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {_BLANK.format(c=c)}" if c in ("kategori", "elemen", "satuan", "raw_json",
                                            "source_type", "source_ref", "hash_key") else "")
    + ") / count(*) END AS share_empty FROM facts_long"
    for c in FACT_TABLE_FIELDS
)
