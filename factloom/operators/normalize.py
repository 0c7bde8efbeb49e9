"""From raw records to facts.

A fact is one (category, indicator, year, value, unit, source) observation
with its fingerprint and its position in the source.  Three normalisers
produce facts with the same columns:

* ``long_api_facts``: one fact per API record that maps year and value fields;
* ``wide_api_facts``: one fact per year key of a wide API record (unpivot);
* ``file_facts``: one fact per landed file row.

Besides the public columns every fact carries ``source_id`` (the spec) and
``load_ts`` (when the record was delivered), which define load order.

Commas in values separate thousands.  A spec whose optional column
``decimal_comma`` is true also has values like ``12,5``; ``misread_key`` is the
fingerprint that such a fact gets when the comma is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.fingerprint import fingerprint_of_double
from factloom.functions.json import (
    array_items,
    bind,
    cell_string,
    json_null,
    path_below,
    path_value,
    path_values,
    record_map,
    value_json,
    value_text,
)
from factloom.functions.numbers import (
    has_decimal_comma,
    rounded_out_of_range,
    value_prefix,
    value_stripped,
    with_decimal_point,
    year_prefix,
    year_stripped,
)
from factloom.functions.text import clean_text, is_blank

FACT_COLUMNS = (
    "source_type", "origin_id", "src_row", "src_col", "kategori", "elemen", "tahun",
    "nilai", "satuan", "raw_json", "source_ref", "hash_key",
)
FACT_KEY = ("source_type", "origin_id", "src_row", "src_col")
INTERNAL_COLUMNS = ("source_id", "load_ts")
DECIMAL_COMMA = "decimal_comma"


def _options(specs: DataFrame) -> list[str]:
    """The optional spec columns that ``specs`` has."""
    return [c for c in specs.columns if c == DECIMAL_COMMA]


def _value(rows: DataFrame, text: Column, rule: Callable[[Column], Column]) -> list[Column]:
    """``nilai`` as ``rule`` reads it, after decimal commas where the spec has them."""
    if DECIMAL_COMMA not in rows.columns:
        return [rule(text).alias("nilai")]
    comma = F.coalesce(DECIMAL_COMMA, F.lit(False)) & has_decimal_comma(text)
    return [rule(F.when(comma, with_decimal_point(text)).otherwise(text)).alias("nilai"),
            comma.alias("_comma"), rule(text).alias("_misread")]


def api_records_with_specs(records: DataFrame, checked_specs: DataFrame) -> DataFrame:
    """Records joined to their API spec by resource id, with the parsed map ``m``."""
    api_specs = checked_specs.where(F.col("source_type") == "api").select(
        "source_id", "resource_id", "kategori", "layout", "pattern_ok", "pattern_groups",
        "elemen_field", "tahun_field", "nilai_field", "satuan_field", "unit_field",
        "year_column_regex", "valid", *_options(checked_specs),
    )
    return bind(records.join(api_specs, "resource_id"), {"m": record_map(F.col("record"))})


def field_mapping(records: DataFrame, checked_specs: DataFrame) -> DataFrame:
    """JSON text of the mapped fields of every API record."""
    recs = api_records_with_specs(records, checked_specs)
    unit_path = F.when(is_blank(F.col("satuan_field")), F.col("unit_field")).otherwise(
        F.col("satuan_field")
    )
    recs = path_values(recs, "m", {
        "_e": F.col("elemen_field"), "_t": F.col("tahun_field"),
        "_n": F.col("nilai_field"), "_s": unit_path,
    })
    return recs.select(
        "fetch_id", "src_row",
        value_json(F.col("_e")).alias("elemen_json"),
        value_json(F.col("_t")).alias("tahun_json"),
        value_json(F.col("_n")).alias("nilai_json"),
        value_json(F.col("_s")).alias("satuan_json"),
    )


def with_indicator(recs: DataFrame) -> DataFrame:
    """Add ``elemen`` (trimmed text at elemen_field) and keep non-blank ones."""
    recs = path_values(recs, "m", {"_e": F.col("elemen_field")})
    return bind(recs, {"elemen": clean_text(value_text(F.col("_e")))}).where(
        F.col("elemen").isNotNull()
    ).drop("_e")


def drop_blank_indicator(records: DataFrame, checked_specs: DataFrame) -> DataFrame:
    """API records whose indicator name is present and not blank."""
    recs = with_indicator(api_records_with_specs(records, checked_specs))
    return recs.select("fetch_id", "src_row", "resource_id", "elemen")


def _finish(facts: DataFrame) -> DataFrame:
    misread = F.when(F.col("_comma"), fingerprint_of_double(nilai="_misread")) if (
        "_comma" in facts.columns) else F.lit(None).cast("string")
    return facts.withColumns({"hash_key": fingerprint_of_double(), "misread_key": misread}).select(
        *INTERNAL_COLUMNS, *FACT_COLUMNS, "misread_key"
    )


def long_api_facts(recs: DataFrame) -> DataFrame:
    """One fact per long-layout record (year and value fields both mapped)."""
    recs = with_indicator(recs.where(F.col("layout") == "long"))
    recs = path_values(recs, "m", {
        "_t": F.col("tahun_field"), "_n": F.col("nilai_field"), "_s": F.col("satuan_field"),
    })
    facts = recs.select(
        "source_id",
        F.col("fetched_at").alias("load_ts"),
        F.lit("api").alias("source_type"),
        F.col("fetch_id").alias("origin_id"),
        "src_row",
        F.lit(0).alias("src_col"),
        "kategori",
        "elemen",
        year_prefix(value_text(F.col("_t"))).alias("tahun"),
        *_value(recs, cell_string(F.col("_n")), value_prefix),
        clean_text(value_text(F.col("_s"))).alias("satuan"),
        F.col("record").alias("raw_json"),
        F.col("resource_id").alias("source_ref"),
    )
    return _finish(facts)


def nested_api_facts(records: DataFrame, nested_specs: DataFrame) -> DataFrame:
    """One fact per item of the list of observations in every record.

    The year and value paths of a spec with a ``list_field`` start at the
    item, all other paths at the record.  A record without that list gives
    no facts; without a ``list_field`` the record is itself one observation.
    """
    single = is_blank(F.col("list_field"))
    recs = bind(records.join(nested_specs.drop("description"), "resource_id"), {"m": record_map(F.col("record"))})
    recs = path_values(with_indicator(recs), "m", {"_list": F.col("list_field"), "_s": F.col("satuan_field")})
    items = recs.withColumn("_items", F.when(single, F.array(F.lit(None).cast("variant"))).otherwise(
        array_items(F.col("_list")))).select("*", F.posexplode("_items").alias("src_col", "_item"))
    found = bind(items, {name: F.when(single, path_value(F.col("m"), F.col(field))).otherwise(
        path_below(F.col("_item"), F.col(field))) for name, field in (("_t", "tahun_field"), ("_n", "nilai_field"))})
    return _finish(found.select(
        "source_id",
        F.col("fetched_at").alias("load_ts"),
        F.lit("api").alias("source_type"),
        F.col("fetch_id").alias("origin_id"),
        "src_row",
        F.col("src_col").cast("int").alias("src_col"),
        "kategori",
        "elemen",
        year_prefix(value_text(F.col("_t"))).alias("tahun"),
        value_prefix(cell_string(F.col("_n"))).alias("nilai"),
        clean_text(value_text(F.col("_s"))).alias("satuan"),
        F.col("record").alias("raw_json"),
        F.col("resource_id").alias("source_ref"),
    ))


def with_unit(recs: DataFrame) -> DataFrame:
    """Add ``satuan``: the mapped unit field, else the conventional ``Satuan`` key.

    A blank mapped unit gives null and does not fall back; only an absent
    or JSON-null mapped value does.
    """
    recs = path_values(recs, "m", {"_u": F.col("unit_field")})
    mapped_ok = ~is_blank(F.col("unit_field")) & F.col("_u").isNotNull() & ~json_null(
        F.col("_u")
    )
    raw = F.when(mapped_ok, F.col("_u")).otherwise(F.try_element_at("m", F.lit("Satuan")))
    return bind(recs, {"satuan": clean_text(value_text(raw))}).drop("_u")


def unit_fallback(records: DataFrame, checked_specs: DataFrame) -> DataFrame:
    recs = api_records_with_specs(records, checked_specs).where(F.col("layout") == "wide")
    return with_unit(recs).select("fetch_id", "src_row", "satuan")


def _year_cells(recs: DataFrame) -> DataFrame:
    """Explode wide records to one row per key matching the year pattern."""
    cells = recs.select(
        "*", F.posexplode("m").alias("src_col", "year_key", "cell")
    ).where(F.rlike(F.col("year_key"), F.col("year_column_regex")))
    year_group = F.expr("regexp_extract(year_key, year_column_regex, 1)")
    return cells.withColumn(
        "tahun",
        F.when(F.col("pattern_groups") >= 1, year_prefix(year_group)),
    )


def _with_unmarked(recs: DataFrame) -> DataFrame:
    """Add ``_unmarked``: the record as JSON up to where ``provenance_json`` adds its mark.

    The text is made once per record, not once for each of its facts.
    """
    rest = F.map_filter("m", lambda k, v: k != F.lit("__value_from__"))
    recs = bind(recs, {"_json": F.to_json(rest)})
    open_end = F.substring("_json", F.lit(1), F.length("_json") - 1)
    return bind(recs, {"_unmarked": F.when(F.col("_json") == "{}", open_end).otherwise(
        F.concat(open_end, F.lit(",")))}).drop("_json")


def provenance_json() -> F.Column:
    """The record as JSON with ``__value_from__`` set to the originating key."""
    mark = F.to_json(F.struct(F.col("year_key").alias("__value_from__")))
    return F.concat("_unmarked", F.substring(mark, 2, 2**31 - 1))


def wide_api_facts(recs: DataFrame) -> DataFrame:
    """One fact per year key of every wide record; null cells still give facts."""
    recs = recs.where((F.col("layout") == "wide") & F.col("pattern_ok"))
    cells = _year_cells(_with_unmarked(with_unit(with_indicator(recs))))
    facts = cells.select(
        "source_id",
        F.col("fetched_at").alias("load_ts"),
        F.lit("api").alias("source_type"),
        F.col("fetch_id").alias("origin_id"),
        "src_row",
        F.col("src_col").cast("int").alias("src_col"),
        "kategori",
        "elemen",
        "tahun",
        *_value(cells, cell_string(F.col("cell")), value_prefix),
        "satuan",
        provenance_json().alias("raw_json"),
        F.col("resource_id").alias("source_ref"),
    )
    return _finish(facts)


def fact_provenance(recs: DataFrame) -> DataFrame:
    recs = recs.where((F.col("layout") == "wide") & F.col("pattern_ok"))
    cells = _year_cells(_with_unmarked(with_indicator(recs)))
    return cells.select(
        F.col("fetch_id").alias("origin_id"),
        "src_row",
        F.col("src_col").cast("int").alias("src_col"),
        F.col("year_key").alias("value_from"),
        provenance_json().alias("raw_json"),
    )


def year_cells(recs: DataFrame) -> DataFrame:
    """Every year-key cell of wide records with its text and parsed value.

    Keys are matched by the pattern ``Data (\\d{4})``, the convention of the
    wide layout, whatever the spec says.
    """
    cells = recs.select("fetch_id", "src_row", F.posexplode("m").alias("pos", "year_key", "cell"))
    cells = cells.where(F.col("year_key").rlike(r"Data (\d{4})"))
    text = value_text(F.col("cell"))
    return cells.select(
        "fetch_id", "src_row", "year_key", text.alias("cell_text"),
        value_prefix(text).alias("value"),
    )


def api_facts(records: DataFrame, checked_specs: DataFrame) -> DataFrame:
    """Facts of every API spec that can produce them."""
    recs = api_records_with_specs(records, checked_specs)
    return long_api_facts(recs).unionByName(wide_api_facts(recs))


def file_facts(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """One fact per landed file row whose indicator cell is not blank.

    Mapped fields name columns literally, so a header like ``No.`` works.
    """
    file_specs = specs.where(F.col("source_type") == "csv").select(
        "source_id", "kategori", "elemen_field", "tahun_field", "nilai_field", "satuan_field",
        *_options(specs),
    )
    joined = rows.join(file_specs, "source_id")

    def cell(field: str) -> F.Column:
        return F.try_element_at(F.col("cells"), F.col(field))

    facts = joined.select(
        "source_id",
        F.col("modified_at").alias("load_ts"),
        F.lit("csv").alias("source_type"),
        F.col("file_id").alias("origin_id"),
        "src_row",
        F.lit(0).alias("src_col"),
        "kategori",
        clean_text(cell("elemen_field")).alias("elemen"),
        year_stripped(clean_text(cell("tahun_field"))).alias("tahun"),
        *_value(joined, clean_text(cell("nilai_field")), value_stripped),
        clean_text(cell("satuan_field")).alias("satuan"),
        F.to_json("cells").alias("raw_json"),
        "source_ref",
    ).where(F.col("elemen").isNotNull())
    return _finish(facts)


def since_filter(facts: DataFrame, since: int | None) -> DataFrame:
    """Facts from ``since`` on, keeping null and zero years."""
    if since is None:
        return facts
    t = F.col("tahun")
    return facts.where(t.isNull() | (t == 0) | (t >= F.lit(int(since))))


LOAD_ORDER = ("load_ts", "origin_id", "src_row", "src_col")


def limit_per_source(facts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` facts of each source in load order (0 keeps all).

    Facts are counted per source and response or file, and the counts are
    added up in load order.  That tells where each response begins in its
    source, so rows are only numbered within their own response, and a
    source with very many facts is never gathered in one task.
    """
    if n < 0:
        raise ValueError("limit must not be negative")
    if n == 0:
        return facts
    part = ["source_type", "source_ref", "load_ts", "origin_id"]
    earlier = Window.partitionBy("source_type", "source_ref").orderBy("load_ts", "origin_id").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = (facts.groupBy(*part).agg(F.count("*").alias("_n"))
             .withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .where(F.col("_earlier") < n)
             .select(*[F.col(c).alias(f"_{c}") for c in part], "_earlier"))
    same = F.lit(True)
    for c in part:
        same = same & facts[c].eqNullSafe(parts[f"_{c}"])
    within = Window.partitionBy(*part).orderBy("src_row", "src_col")
    return (facts.join(parts, same).withColumn("_rank", F.row_number().over(within) + F.col("_earlier"))
            .where(F.col("_rank") <= n).select(*facts.columns))


REJECT_CODES = (
    "kategori_too_long", "elemen_too_long", "satuan_too_long", "source_ref_too_long",
    "value_out_of_range",
)


def with_reasons(facts: DataFrame) -> DataFrame:
    """Add ``reasons``: why the fact table cannot store a fact (empty if it can)."""
    checks = [
        F.when(F.length("kategori") > 64, F.lit("kategori_too_long")),
        F.when(F.length("elemen") > 255, F.lit("elemen_too_long")),
        F.when(F.length("satuan") > 64, F.lit("satuan_too_long")),
        F.when(F.length("source_ref") > 255, F.lit("source_ref_too_long")),
        F.when(rounded_out_of_range(F.col("nilai")), F.lit("value_out_of_range")),
    ]
    return facts.withColumn(
        "reasons", F.filter(F.array(*checks), lambda x: x.isNotNull())
    )
