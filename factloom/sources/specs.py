"""Source specs: validation and selection.

A spec describes one configured source: an API resource (``source_type``
``api``) or a landed file (``csv``; workbooks count as files).  Specs that
cannot produce facts are refused up front instead of silently yielding
nothing, and every problem is listed, not just the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.text import base_name, is_blank, lower_extension

SUPPORTED_EXTENSIONS = (".csv", ".xlsx")


def pattern_compiles(pattern: Column) -> Column:
    """Whether Java's regex engine, which later applies the pattern, accepts it."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return F.when(pattern.isNotNull(), compiled.isNotNull())


def capturing_groups(pattern: Column) -> Column:
    """Number of capturing groups: unescaped ``(`` outside character classes,
    not opening a non-capturing construct (named groups count)."""
    bare = F.regexp_replace(F.regexp_replace(pattern, r"\\.", ""), r"\[[^\]]*\]", "")
    return F.size(F.regexp_extract_all(bare, F.lit(r"\((?!\?)|\(\?<[A-Za-z]"), 0))


def _is_set(col: Column) -> Column:
    return ~is_blank(col)


def with_spec_checks(specs: DataFrame) -> DataFrame:
    """Add ``source_ref``, ``layout``, ``pattern_ok``, ``pattern_groups``,
    ``problems`` and ``valid`` to every spec row.

    ``layout`` is ``long`` for API specs mapping both year and value fields,
    ``wide`` for API specs relying on a year-column pattern, ``file`` for
    file specs.
    """
    is_api = F.col("source_type") == "api"
    is_file = F.col("source_type") == "csv"
    long_mapped = _is_set(F.col("tahun_field")) & _is_set(F.col("nilai_field"))
    has_regex = _is_set(F.col("year_column_regex"))
    uses_regex = has_regex & ~long_mapped

    pattern = F.when(uses_regex, F.col("year_column_regex"))
    checked = specs.withColumns({
        "_compiles": pattern_compiles(pattern),
        "_groups": F.when(uses_regex, capturing_groups(pattern)),
    })
    pattern_ok = F.coalesce(F.col("_compiles"), F.lit(False))
    groups = F.col("_groups")

    no_locator = (is_api & ~_is_set(F.col("resource_id"))) | (
        is_file & ~_is_set(F.col("file_path"))
    )
    no_mapping = (is_api & ~long_mapped & ~has_regex) | (
        is_file
        & ~(_is_set(F.col("elemen_field")) & _is_set(F.col("tahun_field"))
            & _is_set(F.col("nilai_field")))
    )
    bad_regex = uses_regex & ~pattern_ok
    no_group = uses_regex & pattern_ok & (groups == 0)
    bad_extension = is_file & _is_set(F.col("file_path")) & ~lower_extension(
        F.col("file_path")
    ).isin(*SUPPORTED_EXTENSIONS)

    codes = [
        ("no_locator", no_locator),
        ("no_mapping", no_mapping),
        ("bad_regex", bad_regex),
        ("no_group", no_group),
        ("bad_extension", bad_extension),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]),
        lambda x: x.isNotNull(),
    )
    layout = (
        F.when(is_api & long_mapped, F.lit("long"))
        .when(is_api, F.lit("wide"))
        .when(is_file, F.lit("file"))
    )
    return (
        checked.withColumn("problems", problems)
        .withColumn("valid", F.size("problems") == 0)
        .withColumn("layout", layout)
        .withColumn("pattern_ok", uses_regex & pattern_ok)
        .withColumn("pattern_groups", groups)
        .withColumn(
            "source_ref",
            F.when(is_api, F.col("resource_id")).otherwise(base_name(F.col("file_path"))),
        )
        .drop("_compiles", "_groups")
    )


def spec_validation(specs: DataFrame) -> DataFrame:
    """One row per spec: the list of problems and whether it is usable."""
    return with_spec_checks(specs).select("source_id", "problems", "valid")


def source_selection(specs: DataFrame, mode: str = "all", only: str | None = None,
                     source: str | None = None) -> DataFrame:
    """The specs a run processes.

    ``api``, ``csv`` and ``all`` select by type, then ``only`` keeps one
    category (exact match).  ``single`` ignores ``only`` and picks one spec:
    the API spec whose resource id equals ``source``, else the file spec
    with the lowest source_id whose file base name equals it.
    """
    if mode in ("api", "csv", "all"):
        chosen = specs if mode == "all" else specs.where(F.col("source_type") == mode)
        if only is not None:
            chosen = chosen.where(F.col("kategori") == F.lit(only))
        return chosen.select("source_id", "source_type", "kategori")
    if mode != "single":
        raise ValueError(f"unknown mode {mode!r}")
    if source is None:
        raise ValueError("single mode needs a source")
    candidates = specs.where(
        ((F.col("source_type") == "api") & (F.col("resource_id") == F.lit(source)))
        | ((F.col("source_type") == "csv")
           & (base_name(F.col("file_path")) == F.lit(source)))
    ).withColumn("_rank", F.when(F.col("source_type") == "api", 0).otherwise(1))
    best = candidates.agg(
        F.min(F.struct("_rank", "source_id")).alias("best")
    ).select(F.col("best.source_id").alias("source_id"))
    return candidates.join(best, "source_id", "left_semi").select(
        "source_id", "source_type", "kategori"
    )


def file_owner(specs: DataFrame) -> DataFrame:
    """Per file base name, the file spec owning it: the lowest source_id."""
    file_specs = specs.where(F.col("source_type") == "csv").withColumn(
        "source_ref", base_name(F.col("file_path"))
    )
    return file_specs.groupBy("source_ref").agg(F.min("source_id").alias("source_id"))
