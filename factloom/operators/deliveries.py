"""Reports over everything that the sources ever delivered."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.numbers import storage_decimal
from factloom.functions.text import trim_ws
from factloom.operators.normalize import with_reasons

_FIGURE = ("source_type", "source_ref", "kategori", "elemen", "satuan", "tahun")
#: Numbers with more places than this stay as they are written.
_PLAIN_PLACES = 400


def published_history(facts: DataFrame) -> DataFrame:
    """The periods in which each source stated a value for a figure.

    ``facts`` holds the facts of all deliveries.  A period ends when a later
    delivery states another value; a figure that a delivery leaves out keeps
    its value.  Of several statements with one time stamp the last counts.
    """
    readings = with_reasons(facts.where("tahun is not null")).where(F.size("reasons") == 0).groupBy(
        *_FIGURE, "load_ts").agg(F.max_by(storage_decimal(F.col("nilai")), F.struct("origin_id", "src_row", "src_col"))
                                 .alias("nilai"))
    figure = Window.partitionBy(*_FIGURE)
    in_time = figure.orderBy("load_ts")
    numbered = readings.withColumns({
        "_number": F.row_number().over(in_time), "_all": F.count("*").over(figure),
        "_before": F.lag("nilai").over(in_time)})
    starts = numbered.where((F.col("_number") == 1) | ~F.col("nilai").eqNullSafe(F.col("_before")))
    return starts.select(
        *_FIGURE, F.col("load_ts").alias("valid_from"), F.lead("load_ts").over(in_time).alias("valid_to"), "nilai",
        (F.coalesce(F.lead("_number").over(in_time), F.col("_all") + 1) - F.col("_number")).cast("bigint")
        .alias("n_readings"))


def _plain(number: str) -> str:
    """A JSON number in plain decimal form without needless zeros."""
    value = Decimal(number)
    if abs(value.adjusted()) > _PLAIN_PLACES:
        return number
    text = format(value, "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


class _Number(str):
    """The text of a JSON number."""


def record_fields(record: str | None) -> dict[str, str | None]:
    """Text of every value of a JSON object that is neither object nor list, by dotted path.

    Null, other JSON values and text that is no JSON have no fields.  Of
    values with equal paths the first counts.
    """
    try:
        top = json.loads(record or "null", parse_int=_Number, parse_float=_Number, parse_constant=_Number,
                         object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    except (ValueError, RecursionError):
        return {}
    fields, waiting = {}, [("", top)] if isinstance(top, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict | list):
            # Objects were read backwards and so come off the stack in their own order.
            steps = value.items() if isinstance(value, dict) else reversed(list(enumerate(value)))
            waiting += [(f"{path}.{key}" if path else str(key), below) for key, below in steps]
            continue
        if isinstance(value, bool):
            value = str(value).lower()
        elif isinstance(value, _Number):
            value = _plain(value) if value[-1].isdigit() else str(value)
        # Half characters, which no column can hold, stay escaped.
        clean = lambda text: text.encode("utf-8", "backslashreplace").decode()
        fields.setdefault(clean(path), None if value is None else clean(value))
    return fields


def source_profile(records: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Per source and field: how often it occurs and is filled, and whether it holds numbers.

    Equal texts are counted first, so no field is gathered in one task.
    """

    @F.pandas_udf("map<string,string>")
    def fields(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([record_fields(record) for record in batch], dtype=object)

    rows = records.select(F.lit("api").alias("source_type"), F.col("resource_id").alias("source_ref"),
                          fields("record").alias("cells")).unionByName(
        file_rows.select(F.lit("csv").alias("source_type"), "source_ref", "cells"))
    values = rows.select("source_type", "source_ref", F.explode("cells").alias("field", "text")).withColumn(
        "text", F.nullif(trim_ws(F.col("text")), F.lit("")))
    texts = values.groupBy("source_type", "source_ref", "field", "text").agg(F.count("*").alias("n"))
    number = F.col("text").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    total = lambda of: F.sum(F.when(of, F.col("n")).otherwise(0))
    return texts.groupBy("source_type", "source_ref", "field").agg(
        F.sum("n").alias("n_rows"), total(F.col("text").isNotNull()).alias("n_filled"),
        F.count("text").alias("n_distinct"), total(number).alias("n_numbers"),
    ).withColumn("data_type", F.when(F.col("n_filled") == 0, "empty")
                 .when(2 * F.col("n_numbers") > F.col("n_filled"), "number").otherwise("text"))
