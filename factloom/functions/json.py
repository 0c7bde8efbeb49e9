"""JSON record access without a fixed schema.

API records are JSON objects whose keys vary by record (one key per year),
so they are parsed to ``map<string,variant>``: the map keeps the record's
key order (the position of a key is part of a fact's identity) and the
variant values keep JSON types, so a number and a string holding digits
stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.numbers import number_text

RECORD_MAP = "map<string,variant>"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def bind(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns that later filters cannot inline.

    The values come out of a one-row ``inline`` generator, and Catalyst
    does not push predicates below a generator's output, so an expensive
    expression (a JSON parse, a path lookup) is evaluated once per row
    instead of once per reference in every pushed-down filter.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def record_map(record: Column) -> Column:
    """Top-level keys of a JSON object, in order; null for non-objects."""
    return F.from_json(record, RECORD_MAP)


def variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_null(value: Column) -> Column:
    """True for a present JSON null."""
    return value.isNotNull() & F.is_variant_null(value)


def value_text(value: Column) -> Column:
    """A JSON value as text: strings as is, numbers in shortest form,
    true/false as words; JSON null and absent values give null."""
    kind = variant_type(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None))
        .when(kind == "STRING", value.cast("string"))
        .when(kind == "BOOLEAN", value.cast("string"))
        .when(kind.rlike(_NUMERIC_TYPES),
              number_text(F.try_variant_get(value, "$", "double")))
        .otherwise(F.to_json(value))
    )


def cell_string(value: Column) -> Column:
    """A JSON value as plain text for number parsing: strings as is, numbers in
    their decimal digits, null for JSON null, objects and arrays.  Cheaper
    than ``value_text`` and parses to the same number."""
    return F.try_variant_get(value, "$", "string")


def value_json(value: Column) -> Column:
    """JSON text of a value; a JSON null gives ``null``, absent gives null."""
    return F.when(value.isNull(), F.lit(None)).otherwise(F.to_json(value))


def _step(current: Column, key: Column) -> Column:
    kind = variant_type(current)
    as_object = F.try_element_at(F.from_json(F.to_json(current), RECORD_MAP), key)
    as_array = F.try_element_at(
        F.from_json(F.to_json(current), "array<variant>"), key.try_cast("int") + 1
    )
    return (
        F.when(current.isNull(), F.lit(None))
        .when(kind.startswith("OBJECT"), as_object)
        .when(kind.startswith("ARRAY") & key.rlike(r"^\d+$"), as_array)
        .otherwise(F.lit(None))
    )


def path_value(map_col: Column, path: Column) -> Column:
    """The variant reached by following a dotted path from the top level.

    A step into an array uses the key as a 0-based index.  A path that is
    null, names an absent key or steps into a scalar gives null.  The steps
    after the first are folded with ``aggregate``, so a path is one bounded
    expression whatever its depth.
    """
    steps = F.split(path, r"\.")
    first = F.try_element_at(map_col, F.try_element_at(steps, F.lit(1)))
    rest = F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0)))
    return F.when(path.isNull() | (path == F.lit("")), F.lit(None)).otherwise(
        F.aggregate(rest, first, _step)
    )


def path_below(value: Column, path: Column) -> Column:
    """Like ``path_value``, but the path starts within ``value``, an object or an array."""
    return F.when(path.isNotNull() & (path != F.lit("")), F.aggregate(F.split(path, r"\."), value, _step))


def array_items(value: Column) -> Column:
    """The items of a JSON array; null for any other value."""
    return F.when(variant_type(value).startswith("ARRAY"), F.from_json(F.to_json(value), "array<variant>"))


def path_values(df: DataFrame, map_col: str, paths: dict[str, Column]) -> DataFrame:
    """Add one variant column per dotted path (see ``path_value``)."""
    return df.withColumns({name: path_value(F.col(map_col), path)
                           for name, path in paths.items()})
