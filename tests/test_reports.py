"""Reports and audits against their expected-result SQL, run by DuckDB over the same tables."""

import decimal
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factloom import jobs
from factloom.operators import quality as Q
from factloom.operators import reports as R
from factloom.operators import runlog as L
from factloom.sources import pages as P

TABLES = ("source_specs", "api_pages", "landed_files", "facts_long", "run_log",
          "load_offsets", "record_patches")

CASES = {
    "category_stats": R.CATEGORY_STATS_SQL,
    "yearly_trends": R.YEARLY_TRENDS_SQL,
    "run_statistics": R.RUN_STATISTICS_SQL,
    "kpi_summary": R.KPI_SUMMARY_SQL,
    "year_range": R.YEAR_RANGE_SQL,
    "category_counts": R.CATEGORY_COUNTS_SQL,
    "trend_series": R.TREND_SERIES_SQL,
    "category_breakdown": R.CATEGORY_BREAKDOWN_SQL,
    "yoy_change": R.YOY_CHANGE_SQL,
    "multi_year_comparison": R.MULTI_YEAR_COMPARISON_SQL,
    "revision_history": R.REVISION_HISTORY_SQL,
    "explorer_page": R.EXPLORER_PAGE_SQL,
    "series_gap_report": R.SERIES_GAP_REPORT_SQL,
    "source_volume_report": R.SOURCE_VOLUME_REPORT_SQL,
    "completeness_profile": R.COMPLETENESS_PROFILE_SQL,
    "source_freshness_report": R.SOURCE_FRESHNESS_REPORT_SQL,
    "year_validity_audit": Q.YEAR_VALIDITY_AUDIT_SQL,
    "email_validity_audit": Q.EMAIL_VALIDITY_AUDIT_SQL,
    "case_variant_audit": Q.CASE_VARIANT_AUDIT_SQL,
    "unit_conflict_audit": Q.UNIT_CONFLICT_AUDIT_SQL,
    "fact_fingerprint": Q.STORED_FINGERPRINT_SQL,
    "api_page_unnest": P.API_PAGE_UNNEST_SQL,
    "checkpoint_audit": P.CHECKPOINT_AUDIT_SQL,
    "fetch_health_report": P.FETCH_HEALTH_REPORT_SQL,
    "run_log_patch": L.RUN_LOG_PATCH_SQL,
    "run_history_summary": L.RUN_HISTORY_SUMMARY_SQL,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, name, scale):
    import os

    folder = os.path.join(data_dir, scale) if scale != "odd" else os.path.join(
        os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = getattr(jobs, name)(spark, folder).toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(CASES[name]).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns)
    assert _rows(got, cols) == _rows(want, cols)


def test_category_stats_ignores_partitioning_and_case_variants(spark):
    rows = [("kesehatan", "Puskesmas", 2020, "a"), ("Kesehatan ", "puskesmas", 2021, "a"),
            ("kesehatan", "Puskésmas", None, "b"), ("pendidikan", "Sekolah", 2019, None)]
    df = spark.createDataFrame(rows, "kategori string, elemen string, tahun int, source_ref string")
    one = sorted(R.category_stats(df).collect())
    many = sorted(R.category_stats(df.repartition(3)).collect())
    assert one == many
    health = [r for r in one if r.kategori == "Kesehatan "][0]
    assert (health.total_records, health.unique_elements, health.min_year, health.max_year,
            health.data_sources) == (3, 1, 2020, 2021, 2)


def test_yoy_change_zero_base(spark):
    cases = [(100.0, 150.0, 50.0), (0.0, 0.0, 0.0), (0.0, -5.0, 100.0), (-10.0, -5.0, -50.0),
             (None, 1.0, None)]
    df = spark.createDataFrame(cases, "o double, n double, want double")
    got = df.select(R.percent_change(df.o, df.n).alias("p"), "want").collect()
    assert all(r.p == r.want for r in got)


def test_approx_category_stats_within_bounds(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "sf0.1")
    exact = {r.kategori: r for r in jobs.category_stats(spark, folder).collect()}
    approx = {r.kategori: r for r in jobs.approx_category_stats(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_records, a.min_year, a.max_year) == (e.total_records, e.min_year, e.max_year)
        for col in ("unique_elements", "data_sources"):
            want, got = getattr(e, col), getattr(a, col)
            if want <= 10:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def test_approx_category_stats_counts_empty_names(spark):
    rows = [("k", name, 2020, "") for name in ("", " ", "A", "a")]
    row, = R.approx_category_stats(spark.createDataFrame(
        rows, "kategori string, elemen string, tahun int, source_ref string")).collect()
    assert (row.unique_elements, row.data_sources) == (2, 1)


def test_explorer_filter_and_page(spark):
    rows = [(1, "kesehatan ", "Jumlah Puskesmas", 2020, "h1"), (2, "KESEHATAN", "Klinik", 2021, "h2"),
            (3, "pendidikan", "Puskesmas Sekolah", 2020, "h3"), (4, "Kesehatan", "Puskésmas", None, "h4")]
    df = spark.createDataFrame(rows, "fact_id long, kategori string, elemen string, tahun int, "
                               "hash_key string").withColumns({
        "nilai": F.lit(None).cast("decimal(18,4)"), "satuan": F.lit(None).cast("string"),
        "source_ref": F.lit("r")})
    hit = {r.fact_id for r in R.explorer_filter(df, ["Kesehatan"], search=" puskésmas ").collect()}
    assert hit == {1, 4}
    bounded = {r.fact_id for r in R.explorer_filter(df, year_from=2020, year_to=2020).collect()}
    assert bounded == {1, 3}
    assert {r.fact_id for r in R.explorer_filter(df, search="  ").collect()} == {1, 2, 3, 4}
    page = [(r.position, r.fact_id) for r in R.explorer_page(df, page=2, size=2).collect()]
    assert page == [(3, 1), (4, 3)]
    assert R.explorer_page(df, page=3, size=2).count() == 0
