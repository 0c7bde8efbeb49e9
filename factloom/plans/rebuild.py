"""Rebuilding stored facts from their kept raw records.

After a mapping or number rule has changed, the stored facts can follow
without reading the sources again: every fact keeps the record it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.json import bind, record_map, value_text
from factloom.functions.numbers import storage_decimal
from factloom.operators.normalize import file_facts, long_api_facts, wide_api_facts, with_reasons
from factloom.operators.upsert import FACT_TABLE_COLUMNS
from factloom.sources.specs import with_spec_checks

#: The key that names the cell which a fact of a wide record came from.
ORIGIN_KEY = "__value_from__"
_DERIVED = ("kategori", "elemen", "tahun", "nilai", "satuan", "hash_key")


def rederived_facts(facts: DataFrame, specs: DataFrame) -> DataFrame:
    """``fact_id`` and the derived columns of every stored fact that the present specs still give.

    The valid spec with the lowest ``source_id`` applies.
    """
    valid = with_spec_checks(specs).where("valid")
    owners = valid.groupBy("source_type", "source_ref").agg(F.min("source_id").alias("source_id"))
    parsed = bind(facts.select("fact_id", "source_type", "source_ref", "raw_json", "updated_at").join(
        owners, ["source_type", "source_ref"]), {"_all": record_map(F.col("raw_json"))}).where("_all is not null")
    origin = value_text(F.try_element_at("_all", F.lit(ORIGIN_KEY)))
    rows = bind(parsed, {"m": F.map_filter("_all", lambda k, v: k != ORIGIN_KEY), "_origin": origin})

    # The place of the originating cell travels as src_row, so that only its fact is kept.
    place = F.coalesce(F.array_position(F.map_keys("m"), F.col("_origin")), F.lit(0)) - 1
    recs = rows.where("source_type = 'api'").select(
        "source_id", F.col("fact_id").alias("fetch_id"), F.col("updated_at").alias("fetched_at"),
        place.cast("bigint").alias("src_row"), F.to_json("m").alias("record"), "m").join(
        valid.drop("source_type", "source_ref"), "source_id")
    cells = rows.where("source_type = 'csv'").select(
        "source_id", F.col("fact_id").alias("file_id"), F.col("updated_at").alias("modified_at"),
        F.lit(0).cast("bigint").alias("src_row"), "source_ref",
        F.transform_values("m", lambda k, v: value_text(v)).alias("cells"))
    found = (long_api_facts(recs).unionByName(wide_api_facts(recs).where("src_row = src_col"))
             .unionByName(file_facts(cells, specs)))
    return with_reasons(found).where(F.size("reasons") == 0).withColumn("nilai", storage_decimal(F.col("nilai"))).select(
        F.col("origin_id").alias("fact_id"), *_DERIVED)


def rebuilt_facts(facts: DataFrame, specs: DataFrame) -> DataFrame:
    """The fact table under the present mappings and number rules, one row per fingerprint.

    Facts without a spec or a readable record, and those that would no longer
    be facts, stay as they are.  Of facts that become equal, the one updated
    last stays, with the earliest ``ingested_at`` of all.
    """
    new = rederived_facts(facts, specs).select("fact_id", F.struct(*_DERIVED).alias("new"))
    current = facts.join(new, "fact_id", "left").withColumns(
        {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in _DERIVED})
    kept = [c for c in FACT_TABLE_COLUMNS if c not in ("hash_key", "ingested_at", "updated_at")]
    return current.groupBy("hash_key").agg(
        F.max_by(F.struct(*kept), F.struct("updated_at", "fact_id")).alias("p"),
        F.min("ingested_at").alias("ingested_at"), F.max("updated_at").alias("updated_at"),
    ).select("hash_key", "p.*", "ingested_at", "updated_at").select(*FACT_TABLE_COLUMNS)
