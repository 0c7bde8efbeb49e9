"""Delivered files read straight from a folder tree.

A file spec reads the file whose path below the folder equals its own.
Delimited text is read line by line, so one large file is split over many
tasks; a line's place in its file follows from the line counts of the blocks
before it.  Files with a record that goes on over a line break cannot be
split there and are decoded whole, as are workbooks.  The result has the
shape of ``factloom.sources.files.decode_pairs``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.functions.text import base_name, lower_extension
from factloom.sources.decoders import FileDecodeError, split_records
from factloom.sources.files import decode_pairs

#: What the paths of file specs start with; the rest is a path below the folder.
SPEC_PREFIX = "./data/"
_END = b"<end>"


def _below(path: Column, root: str) -> Column:
    """The part of a file URL after the folder ``root``, with ``%20`` and the like resolved."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, f"{root.rstrip('/').removeprefix('file:')}/", -1)


def _parse_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of each line, and an error where a batch does not split into its lines."""
    for batch in batches:
        for _, lines in batch.groupby("source_id", sort=False):
            delimiter, encoding, error = lines["delimiter"].iloc[0], lines["encoding"].iloc[0], None
            try:
                # A quote left open would take in the line put at the end.
                records = split_records(b"\n".join([*lines["line"], _END]), delimiter, encoding)
                if len(records) != len(lines) + 1 or records[-1] != [_END.decode()]:
                    error = "a record goes on over a line break"
            except FileDecodeError as exc:
                error = str(exc)
            yield pd.DataFrame({"source_id": lines["source_id"], "block": lines["block"], "at": lines["at"],
                                "cells": [None] * len(lines) if error else records[:-1], "error": error})


def _text_records(spark: SparkSession, root: str, specs: DataFrame) -> DataFrame:
    """``source_id, block, at, cells, error``: every line that is not empty; ``at`` counts on within a block."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
             .option("lineSep", "\n").text(root)
             .where("value not in ('', '\\r')")
             .select(_below(F.col("_metadata.file_path"), root).alias("path"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("line")))
    return (lines.join(specs.select("source_id", "path", "delimiter", "encoding"), "path")
            .select("source_id", "block", "at", "line", "delimiter", "encoding")
            .mapInPandas(_parse_lines, "source_id bigint, block bigint, at bigint, cells array<string>, error string"))


def _decoded_text(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Header, record count and data rows of each source's text, given its records."""
    blocks = records.groupBy("source_id", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    placed = records.join(blocks, ["source_id", "block"]).select(
        "source_id", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "cells")

    named = F.coalesce("has_header", F.lit(True))
    headers = placed.where("place = 0").join(specs.select("source_id", "has_header"), "source_id").select(
        "source_id", named.cast("bigint").alias("skipped"),
        F.when(named, F.col("cells")).otherwise(
            F.transform(F.sequence(F.lit(1), F.size("cells")), lambda i: (i - 1).cast("string"))).alias("columns"))
    uneven = F.when((F.col("place") >= F.col("skipped")) & (F.size("cells") != F.size("columns")), F.col("place"))
    # The last of several columns of one name counts.
    last = F.filter(F.transform("columns", lambda name, i: F.struct(name.alias("name"), i.alias("i"))), lambda c: ~F.exists(
        F.slice("columns", c["i"] + 2, F.size("columns")), lambda other: other == c["name"]))
    rows = placed.join(headers, "source_id")
    status = rows.groupBy("source_id").agg(
        (F.count("*") - F.max("skipped")).alias("n_rows"), F.min(uneven).alias("uneven"), F.max("skipped").alias("s"),
        F.min_by("columns", "place").alias("columns")).withColumn("error", F.when(F.col("uneven").isNotNull(), F.format_string(
            "record %d differs from the header in its number of cells", F.col("uneven") + 1 - F.col("s"))))
    good = rows.join(status.where("error is null").select("source_id"), "source_id", "left_semi").where("place >= skipped")
    cells = F.map_from_entries(F.transform(last, lambda c: F.struct(c["name"], F.get("cells", c["i"]))))
    file_row = status.select(
        "source_id", F.lit("file").alias("kind"), F.when(F.col("error").isNull(), F.col("columns")).alias("columns"),
        F.when(F.col("error").isNull(), F.col("n_rows")).alias("n_rows"), "error")
    return file_row.unionByName(good.select(
        "source_id", F.lit("row").alias("kind"), (F.col("place") - F.col("skipped") + 1).alias("src_row"),
        cells.alias("cells")), allowMissingColumns=True)


def decode_folder(spark: SparkSession, root: str, specs: DataFrame,
                  keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One ``file`` row per file spec whose file is there, and one ``row`` row per data record.

    A file without a single byte counts as missing.

    ``keep(df, name)`` writes working data and reads it back; line places are
    only the same in every step if the lines are read once.
    """
    wanted = specs.where("source_type = 'csv'").select(
        "source_id", F.expr(f"if(startswith(file_path, '{SPEC_PREFIX}'), substr(file_path, {len(SPEC_PREFIX) + 1}), file_path)")
        .alias("path"), lower_extension(F.col("file_path")).alias("extension"), "delimiter", "has_header", "encoding")
    text = wanted.where("extension = '.csv'")
    records = keep(_text_records(spark, root, text), "lines")
    split = records.groupBy("source_id").agg(F.max("error").alias("error"))
    of_lines = _decoded_text(records.join(split.where("error is null").select("source_id"), "source_id", "left_semi"), specs)

    whole = wanted.join(split.where("error is null").select("source_id"), "source_id", "left_anti")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    path = _below(F.col("_metadata.file_path"), root)
    # One name per configured source, so that only these files' bytes are read.
    found = files.load(root).select(path.alias("path"), F.col("path").alias("url")).join(whole, "path")
    urls = sorted({re.sub(r"([\[\]{}*?\\])", r"\\\1", r.url) for r in found.select("url").collect()})
    of_lines = of_lines.withColumn("file_id", F.col("source_id"))
    if not urls:
        return of_lines
    contents = files.load(urls).select(path.alias("path"), "content")
    of_files = decode_pairs(contents.join(whole, "path").withColumn("file_id", F.col("source_id")))
    return of_files.unionByName(of_lines, allowMissingColumns=True)


def folder_rows(decoded: DataFrame, specs: DataFrame) -> DataFrame:
    """Data rows in the shape of ``owned_rows``; of equal facts, that of the greatest ``source_id`` comes last."""
    names = specs.select("source_id", "file_path", base_name(F.col("file_path")).alias("source_ref"))
    return decoded.where("kind = 'row'").join(names, "source_id").select(
        "file_id", "source_id", "source_ref", "file_path", F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        "src_row", "cells")
