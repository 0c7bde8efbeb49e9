"""Landed files: delimited text and workbooks stored as bytes, one version per row.

A landed file belongs to the file spec whose ``file_path`` has the same
base name, compared exactly; with several such specs the lowest
``source_id`` owns it.  Files are decoded inside tasks (``mapInPandas``);
matching versions to specs, picking latest versions, validation and
version diffs are ordinary joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.text import base_name, lower_extension
from factloom.sources.decoders import decode_file, parse_uneven
from factloom.sources.specs import file_owner

DECODED_SCHEMA = (
    "file_id bigint, source_id bigint, kind string, src_row bigint, "
    "cells map<string,string>, columns array<string>, n_rows bigint, error string"
)
# Data rows emitted per output batch while decoding one file.
_ROWS_PER_BATCH = 20_000


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            try:
                header, body = decode_file(
                    bytes(row.content), row.extension, row.delimiter,
                    None if pd.isna(row.has_header) else bool(row.has_header),
                    row.encoding,
                )
            except Exception as exc:  # whatever is wrong with one file, the others are read
                yield pd.DataFrame([{
                    "file_id": row.file_id, "source_id": row.source_id, "kind": "file",
                    "src_row": None, "cells": None, "columns": None, "n_rows": None,
                    "error": str(exc) or type(exc).__name__,
                }])
                continue
            yield pd.DataFrame([{
                "file_id": row.file_id, "source_id": row.source_id, "kind": "file",
                "src_row": None, "cells": None, "columns": list(header),
                "n_rows": len(body), "error": None,
            }])
            for start in range(0, len(body), _ROWS_PER_BATCH):
                chunk = body[start:start + _ROWS_PER_BATCH]
                yield pd.DataFrame({
                    "file_id": row.file_id,
                    "source_id": row.source_id,
                    "kind": "row",
                    "src_row": range(start + 1, start + 1 + len(chunk)),
                    "cells": [dict(zip(header, record)) for record in chunk],
                    "columns": None,
                    "n_rows": None,
                    "error": None,
                })


def _uneven_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            try:
                header, body = parse_uneven(
                    bytes(row.content), row.delimiter,
                    None if pd.isna(row.has_header) else bool(row.has_header), row.encoding)
            except Exception:  # unreadable for another reason, which file_failures reports
                continue
            for start in range(0, len(body), _ROWS_PER_BATCH):
                chunk = body[start:start + _ROWS_PER_BATCH]
                whole = [len(record) == len(header) for record in chunk]
                yield pd.DataFrame({
                    "file_id": row.file_id,
                    "source_id": row.source_id,
                    "src_row": range(start + 1, start + 1 + len(chunk)),
                    "cells": [dict(zip(header, r)) if ok else None for r, ok in zip(chunk, whole)],
                    "record": [None if ok else r for r, ok in zip(chunk, whole)],
                })


def file_spec_pairs(files: DataFrame, specs: DataFrame, owners_only: bool = True) -> DataFrame:
    """Landed file versions paired with the file specs of the same base name."""
    file_specs = specs.where(F.col("source_type") == "csv").select(
        "source_id",
        base_name(F.col("file_path")).alias("source_ref"),
        "delimiter",
        "has_header",
        "encoding",
    )
    if owners_only:
        file_specs = file_specs.join(file_owner(specs), ["source_ref", "source_id"],
                                     "left_semi")
    versions = files.withColumn("source_ref", base_name(F.col("file_path"))).withColumn(
        "extension", lower_extension(F.col("file_path"))
    )
    return versions.join(file_specs, "source_ref")


def decode_pairs(pairs: DataFrame) -> DataFrame:
    """Decode each (file version, spec) pair: one ``file`` status row per pair
    plus one ``row`` row per data record."""
    return pairs.select(
        "file_id", "source_id", "content", "extension", "delimiter", "has_header",
        "encoding",
    ).mapInPandas(_decode_batches, DECODED_SCHEMA)


def _with_file_meta(decoded: DataFrame, files: DataFrame) -> DataFrame:
    meta = files.select(
        "file_id", "file_path", "modified_at",
        base_name(F.col("file_path")).alias("source_ref"),
    )
    return decoded.join(meta, "file_id")


def file_rows(files: DataFrame, specs: DataFrame, extensions: tuple[str, ...] | None = None,
              owners_only: bool = True) -> DataFrame:
    """Decoded data rows with file metadata: file_id, source_id, source_ref,
    file_path, modified_at, src_row, cells."""
    pairs = file_spec_pairs(files, specs, owners_only)
    if extensions is not None:
        pairs = pairs.where(F.col("extension").isin(*extensions))
    decoded = decode_pairs(pairs).where(F.col("kind") == "row")
    return _with_file_meta(decoded, files).select(
        "file_id", "source_id", "source_ref", "file_path", "modified_at", "src_row", "cells"
    )


def file_status(files: DataFrame, specs: DataFrame, owners_only: bool = True) -> DataFrame:
    """Per decoded pair: columns, data row count and the error, if any."""
    decoded = decode_pairs(file_spec_pairs(files, specs, owners_only)).where(
        F.col("kind") == "file"
    )
    return _with_file_meta(decoded, files).select(
        "file_id", "source_id", "source_ref", "file_path", "modified_at", "columns",
        "n_rows", "error",
    )


def csv_scan(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Every landed ``.csv`` file as one row per data record."""
    return file_rows(files, specs, (".csv",)).select("file_id", "src_row", "cells")


def workbook_scan(files: DataFrame, specs: DataFrame) -> DataFrame:
    """The first sheet of every landed ``.xlsx`` workbook, one row per data row."""
    return file_rows(files, specs, (".xlsx",)).select("file_id", "src_row", "cells")


def file_ingest(files: DataFrame, specs: DataFrame) -> DataFrame:
    """All landed file versions of configured file sources, reader chosen by
    extension; unsupported and unreadable files give no rows."""
    return file_rows(files, specs).select(
        "file_id", "source_id", "source_ref", "src_row", "cells"
    )


def file_failures(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Unsupported and unreadable file versions per source, with the reason."""
    return file_status(files, specs).where(F.col("error").isNotNull()).select(
        "source_id", "source_ref", "file_id", "file_path", "error"
    )


def latest_versions(files: DataFrame) -> DataFrame:
    """Per base name, the latest landed version: greatest modified_at, then file_id."""
    narrow = files.select(
        "file_id", "modified_at", base_name(F.col("file_path")).alias("source_ref")
    )
    latest = narrow.groupBy("source_ref").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )
    return files.join(latest.select("file_id"), "file_id", "left_semi")


def decode_latest(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Latest landed version of every file base name, decoded once for each
    file spec of that base name with the spec's own options."""
    return decode_pairs(file_spec_pairs(latest_versions(files), specs, owners_only=False))


def owned_rows(decoded: DataFrame, files: DataFrame, specs: DataFrame) -> DataFrame:
    """Data rows of decoded pairs whose spec owns the file, with file metadata."""
    owners = file_owner(specs).select("source_id")
    rows = decoded.where(F.col("kind") == "row").join(owners, "source_id", "left_semi")
    return _with_file_meta(rows, files).select(
        "file_id", "source_id", "source_ref", "file_path", "modified_at", "src_row", "cells"
    )


def uneven_rows(files: DataFrame, specs: DataFrame, usable: DataFrame) -> DataFrame:
    """Data records of the latest ``.csv`` files that are refused because their
    records differ in cell count, for the specs in ``usable``.

    Complete records have ``cells``; the others have ``record``, the cells as
    they stand.
    """
    pairs = file_spec_pairs(latest_versions(files), specs).where(F.col("extension") == ".csv").join(
        usable.select("source_id"), "source_id", "left_semi")
    records = pairs.select(
        "file_id", "source_id", "content", "delimiter", "has_header", "encoding",
    ).mapInPandas(_uneven_batches, "file_id bigint, source_id bigint, src_row bigint, "
                                   "cells map<string,string>, record array<string>")
    return _with_file_meta(records, files)


def missing_fields(columns: Column) -> Column:
    """The mapped fields of a file spec that are not among ``columns``."""
    fields = F.array("elemen_field", "tahun_field", "nilai_field", "satuan_field")
    return F.filter(fields, lambda f: f.isNotNull() & (f != "") & ~F.array_contains(columns, f))


def source_validation(files: DataFrame, specs: DataFrame,
                      decoded: DataFrame | None = None) -> DataFrame:
    """Per file spec: is its latest file there, readable, non-empty and does it
    hold every mapped column?  ``decoded`` may pass ``decode_latest`` output
    that is reused for loading."""
    file_specs = specs.where(F.col("source_type") == "csv").withColumn(
        "source_ref", base_name(F.col("file_path"))
    )
    if decoded is None:
        decoded = decode_latest(files, specs)
    status = decoded.where(F.col("kind") == "file").select(
        "source_id", "file_id", "columns", "n_rows", "error"
    )
    joined = file_specs.join(status, "source_id", "left")
    found = F.col("file_id").isNotNull()
    readable = found & F.col("error").isNull()
    missing = missing_fields(F.col("columns"))
    return joined.select(
        "source_id",
        found.alias("file_found"),
        F.when(readable, F.col("n_rows")).alias("data_rows"),
        F.when(readable, missing).alias("missing_fields"),
        (readable & (F.col("n_rows") >= 1) & (F.size(missing) == 0)).alias("is_valid"),
    )


def file_version_diff(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows added and removed by each re-landed file version, as multisets."""
    owned = file_spec_pairs(files, specs).select("file_id", "file_path", "modified_at")
    ordered = Window.partitionBy("file_path").orderBy("modified_at", "file_id")
    pairs = owned.withColumn("prev_file_id", F.lag("file_id").over(ordered)).where(
        F.col("prev_file_id").isNotNull()
    ).select("file_id", "prev_file_id", "file_path")

    canonical = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("cells"))))
    decoded = decode_pairs(file_spec_pairs(files, specs)).select(
        "file_id", "kind",
        F.when(F.col("kind") == "row", F.sha2(canonical, 256)).alias("row_key"),
        F.when(F.col("kind") == "file", F.col("error").isNull()).alias("parsed"),
    )
    # One aggregation over the decoded rows gives both the per-row counts and
    # the parse status, so each file version is decoded once.
    grouped = decoded.groupBy("file_id", "row_key").agg(
        F.count("*").alias("n"), F.max("parsed").alias("parsed"))
    status = grouped.where(F.col("row_key").isNull()).select("file_id", "parsed")
    counts = grouped.where(F.col("row_key").isNotNull()).select("file_id", "row_key", "n")
    current = pairs.join(counts, "file_id").select(
        "file_id", "prev_file_id", "row_key", F.col("n").alias("n_cur")
    )
    previous = pairs.join(
        counts.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id"
    ).select("file_id", "prev_file_id", "row_key", F.col("n").alias("n_prev"))
    matched = current.join(previous, ["file_id", "prev_file_id", "row_key"], "full_outer")
    cur = F.coalesce("n_cur", F.lit(0))
    prev = F.coalesce("n_prev", F.lit(0))
    both = F.least(cur, prev)
    per_pair = matched.groupBy("file_id", "prev_file_id").agg(
        F.sum(cur).alias("n_rows"),
        F.sum(cur - both).alias("n_added"),
        F.sum(prev - both).alias("n_removed"),
    )
    ok = (
        pairs.join(status, "file_id", "left")
        .join(status.select(F.col("file_id").alias("prev_file_id"),
                            F.col("parsed").alias("prev_parsed")), "prev_file_id", "left")
        .join(per_pair, ["file_id", "prev_file_id"], "left")
    )
    both_parsed = F.coalesce("parsed", F.lit(False)) & F.coalesce("prev_parsed", F.lit(False))
    return ok.select(
        "file_id",
        "prev_file_id",
        "file_path",
        *[
            F.when(both_parsed, F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
            for c in ("n_rows", "n_added", "n_removed")
        ],
    )
