"""Timestamps.  Stored stamps are wall-clock UTC without a zone
(``timestamp_ntz``), like the input tables, so results do not depend on the
session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding the given wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def null_stamp() -> Column:
    return F.lit(None).cast("timestamp_ntz")
