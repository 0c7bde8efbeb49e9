"""Data-quality audits and record corrections.

Audits report and never drop rows.  Corrections (``record_patches``) are
JSON objects merged recursively into the latest delivered copy of an API
record: nested objects merge, anything else (including null and arrays)
replaces.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.functions.fingerprint import fingerprint_of_stored
from factloom.functions.text import WHITE_SPACE_CLASS, fold_key

# The simple address rule: one '@', no white space, a dot after the '@'
# with characters on both sides; matched over the whole text.
_NOT_ADDRESS = f"[^{WHITE_SPACE_CLASS}@]"
EMAIL_PATTERN = rf"^{_NOT_ADDRESS}+@{_NOT_ADDRESS}+\.{_NOT_ADDRESS}+\z"


def email_validity_audit(specs: DataFrame) -> DataFrame:
    valid = F.coalesce(F.col("maintainer_email").rlike(EMAIL_PATTERN), F.lit(False))
    return specs.select("source_id", "maintainer_email", valid.alias("valid"))


def year_validity_audit(facts: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Per stored source: facts whose year lies outside 1900 to as_of_year + 10."""
    t = F.col("tahun")
    invalid = t.isNotNull() & ((t < 1900) | (t > F.lit(int(as_of_year) + 10)))
    return facts.groupBy("source_type", "source_ref").agg(
        F.count("*").alias("n_facts"), F.count_if(invalid).alias("n_invalid"),
    ).withColumn("share_invalid", F.col("n_invalid") / F.col("n_facts"))


class _Number(str):
    """A JSON number as it was written, so that no digit is lost or refused."""


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def read_json(text: str):
    """The one valid JSON value that ``text`` is, with numbers as text."""
    return json.loads(text, parse_constant=_not_json, parse_float=_Number, parse_int=_Number)


def write_json(value) -> str:
    """``read_json`` undone; half characters, which no column can hold, stay escaped."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{write_json(key)}:{write_json(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_json, value)) + "]"
    if isinstance(value, _Number):
        return str(value)
    halves = isinstance(value, str) and any("\ud800" <= c <= "\udfff" for c in value)
    return json.dumps(value, ensure_ascii=halves)


@F.pandas_udf(T.StringType())
def strict_json_value(texts: pd.Series) -> pd.Series:
    """Each text that is exactly one valid JSON value, written anew; else null.

    White space around the value is allowed, anything else is not.
    """
    def parsed(text):
        try:
            return write_json(read_json(text))
        except (ValueError, RecursionError):
            return None

    return texts.map(parsed, na_action="ignore")


def payload_parse(patches: DataFrame) -> DataFrame:
    """Every correction payload parsed, ``{}`` where it is not valid JSON."""
    value = strict_json_value(F.col("patch_json"))
    valid = value.isNotNull()
    parsed = F.when(valid, value).otherwise(F.lit("{}"))
    return patches.select(
        "patch_id",
        valid.alias("valid"),
        parsed.startswith("{").alias("is_object"),
        parsed.alias("parsed"),
    )


def merge_json(target, patch):
    """Recursive object merge of ``patch`` into ``target`` (patch wins)."""
    base = dict(target) if isinstance(target, dict) else {}
    for key, value in patch.items():
        if isinstance(value, dict):
            base[key] = merge_json(base.get(key), value)
        else:
            base[key] = value
    return base


@F.pandas_udf(T.StringType())
def _apply_patches(records: pd.Series, patches: pd.Series) -> pd.Series:
    out = []
    for record, patch_list in zip(records, patches):
        merged = read_json(record)
        for patch in patch_list:
            merged = merge_json(merged, read_json(patch))
        out.append(write_json(merged))
    return pd.Series(out)


def latest_records(records: DataFrame) -> DataFrame:
    """Latest delivered copy of each API record, identified by (resource, ``_id``)."""
    keyed = records.withColumn(
        "record_id", F.get_json_object("record", "$._id").try_cast("bigint"))
    copy = F.struct("fetch_id", "fetched_at", "src_row", "record")
    return keyed.where(F.col("record_id").isNotNull()).groupBy("resource_id", "record_id").agg(
        F.max_by(copy, F.struct("fetched_at", "fetch_id", "src_row")).alias("copy")
    ).select("resource_id", "record_id", "copy.*")


def payload_merge(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply every valid object patch, in submission order, to its record."""
    valid = patches.select(
        "resource_id", "record_id", "patch_id", "submitted_at",
        strict_json_value(F.col("patch_json")).alias("patch"),
    ).where(F.col("patch").startswith("{"))
    wanted = valid.select("resource_id", "record_id").distinct()
    keyed = records.withColumn(
        "record_id", F.get_json_object("record", "$._id").try_cast("bigint"))
    targets = latest_records(keyed.join(wanted, ["resource_id", "record_id"], "left_semi")
                             .drop("record_id"))
    ordered = valid.groupBy("resource_id", "record_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("submitted_at", "patch_id", "patch"))),
            lambda p: p["patch"],
        ).alias("patches"))
    joined = targets.join(ordered, ["resource_id", "record_id"])
    return joined.select(
        "resource_id", "record_id",
        F.size("patches").alias("n_patches"),
        _apply_patches(F.col("record"), F.col("patches")).alias("merged"),
    )


def case_variant_audit(facts: DataFrame) -> DataFrame:
    """Indicator spellings that reports merge but fingerprints keep apart."""
    exact = facts.groupBy("kategori", "elemen").agg(F.count("*").alias("n"))
    keyed = exact.select(
        "kategori", "elemen", "n",
        fold_key(F.col("kategori")).alias("k_key"), fold_key(F.col("elemen")).alias("e_key"),
    )
    groups = keyed.groupBy("k_key", "e_key").agg(
        F.min("kategori").alias("kategori"),
        F.min("elemen").alias("name"),
        F.array_sort(F.collect_set("elemen")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return groups.where(F.size("variants") >= 2).select("kategori", "name", "variants", "n_rows")


def unit_conflict_audit(facts: DataFrame) -> DataFrame:
    """Indicators stored with more than one unit within one source."""
    exact = facts.groupBy("kategori", "elemen", "source_ref", "satuan").agg(
        F.count("*").alias("n"))
    groups = exact.groupBy("kategori", "elemen", "source_ref").agg(
        F.array_sort(F.collect_set("satuan")).alias("units"),
        F.max(F.col("satuan").isNull()).alias("has_null"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return groups.where(F.size("units") >= 2)


def fingerprint_audit(facts: DataFrame) -> DataFrame:
    """Per source: facts whose stored hash no longer matches their columns, and
    facts whose recomputed fingerprint another fact shares."""
    hashed = facts.select("source_type", "source_ref", "hash_key",
                          fingerprint_of_stored().alias("fp"))
    shared = hashed.groupBy("fp").agg(F.count("*").alias("n_fp"))
    joined = hashed.join(shared, "fp")
    return joined.groupBy("source_type", "source_ref").agg(
        F.count("*").alias("n_facts"),
        F.count_if(F.col("hash_key") != F.col("fp")).alias("n_mismatch"),
        F.count_if(F.col("n_fp") > 1).alias("n_shared"),
    )


def schema_drift_report(recs: DataFrame) -> DataFrame:
    """Per API resource and year column: first and last delivery and record count.

    ``recs`` are records joined to checked specs (see ``api_records_with_specs``).
    """
    wide = recs.where((F.col("layout") == "wide") & F.col("pattern_ok")
                      & (F.col("pattern_groups") >= 1))
    keys = wide.select(
        "resource_id", "fetched_at", "src_row", "year_column_regex",
        F.explode(F.map_keys("m")).alias("year_key"),
    ).where(F.rlike(F.col("year_key"), F.col("year_column_regex")))
    group = F.expr("regexp_extract(year_key, year_column_regex, 1)")
    keys = keys.withColumn("year", F.when(group.rlike(r"^\d+$"), group.try_cast("int")))
    return keys.groupBy("resource_id", "year_key").agg(
        F.max("year").alias("year"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("src_row").alias("n_records"),
    )


# Expected-result SQL (DuckDB dialect) for the audits, over the input tables
# registered as views under their own names.

YEAR_VALIDITY_AUDIT_SQL = """
SELECT source_type, source_ref, count(*) AS n_facts,
       count(*) FILTER (WHERE tahun IS NOT NULL AND (tahun < 1900 OR tahun > 2036)) AS n_invalid,
       count(*) FILTER (WHERE tahun IS NOT NULL AND (tahun < 1900 OR tahun > 2036))
         / count(*) AS share_invalid
FROM facts_long
GROUP BY source_type, source_ref
"""

EMAIL_VALIDITY_AUDIT_SQL = """
SELECT source_id, maintainer_email,
       coalesce(regexp_full_match(maintainer_email, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+'), false)
         AS valid
FROM source_specs
"""

CASE_VARIANT_AUDIT_SQL = """
SELECT min(kategori) AS kategori, min(elemen) AS name,
       list_sort(list(DISTINCT elemen)) AS variants, count(*) AS n_rows
FROM facts_long
GROUP BY lower(strip_accents(rtrim(kategori))), lower(strip_accents(rtrim(elemen)))
HAVING count(DISTINCT elemen) >= 2
"""

UNIT_CONFLICT_AUDIT_SQL = """
SELECT kategori, elemen, source_ref,
       list_sort(list(DISTINCT satuan) FILTER (WHERE satuan IS NOT NULL)) AS units,
       bool_or(satuan IS NULL) AS has_null, count(*) AS n_rows
FROM facts_long
GROUP BY kategori, elemen, source_ref
HAVING count(DISTINCT satuan) >= 2
"""

STORED_FINGERPRINT_SQL = """
SELECT fact_id,
       sha256(concat_ws('|',
         coalesce(kategori, 'null'), coalesce(elemen, 'null'),
         coalesce(CAST(tahun AS VARCHAR), 'null'),
         coalesce(CASE WHEN nilai IS NULL THEN NULL
                       ELSE rtrim(rtrim(CAST(nilai AS VARCHAR), '0'), '.') END, 'null'),
         coalesce(satuan, 'null'), coalesce(source_ref, 'null'))) AS fingerprint
FROM facts_long
"""
