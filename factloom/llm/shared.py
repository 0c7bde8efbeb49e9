"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.plans.store import scratch_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII that is neither a digit nor a lower-case letter ends a word.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Narrow tables of at most so many rows are sent to every executor.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: later steps read committed files, so a lost
    executor costs the tasks it was running and nothing before them.  Each
    call writes a new folder below ``<checkpoint folder>/factloom``.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/factloom/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(narrow: DataFrame) -> DataFrame:
    """Mark a table of a few ids or words for broadcast if its row count is small.

    Longer tables are joined by shuffle; the result is the same.
    """
    return F.broadcast(narrow) if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else narrow


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """The words of a text in order; null and wordless texts give an empty array.

    The text is padded with one break on either side, so the first and last
    element of the split are always empty and can be cut off.
    """
    parts = F.split(F.concat(F.lit(" "), ascii_lower(F.coalesce(text, F.lit(""))), F.lit(" ")),
                    WORD_BREAK)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
