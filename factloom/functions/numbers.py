"""Number parsing and number text, as native column expressions.

API cells and file cells follow different parsing rules, and both rules
feed the fact fingerprint, so they are kept apart:

* ``year_prefix`` / ``value_prefix`` read the leading number of the text
  (API records); commas are removed before a value is read.
* ``year_stripped`` / ``value_stripped`` first delete every character that
  is not a digit (or ``.``/``-``), then read the leading number (files).

``number_text`` renders a double the way a JavaScript runtime prints it
(``25`` not ``25.0``, ``1e+21`` for large magnitudes), which is the spelling
inside fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factloom.functions.text import trim_ws

_INT_PREFIX = r"^([+-]?\d+)"
_FLOAT_PREFIX = r"^([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)"
_STRIPPED_INT = r"^(-?\d+)"
_STRIPPED_FLOAT = r"^(-?(?:\d+(?:\.\d+)?|\.\d+))"


def _empty_to_null(text: Column, parsed: Column) -> Column:
    return F.when(text.isNull() | (text == F.lit("")), F.lit(None)).otherwise(parsed)


def year_prefix(text: Column) -> Column:
    """Leading integer of the trimmed text; no prefix or overflow gives null."""
    t = trim_ws(text)
    return _empty_to_null(t, F.regexp_extract(t, _INT_PREFIX, 1).try_cast("int"))


def value_prefix(text: Column) -> Column:
    """Leading decimal number after removing commas and trimming."""
    t = trim_ws(F.regexp_replace(text, ",", ""))
    return _empty_to_null(
        text, F.regexp_extract(t, _FLOAT_PREFIX, 1).try_cast("double")
    )


def year_stripped(text: Column) -> Column:
    """Leading integer after deleting all but ASCII digits and '-'."""
    s = F.regexp_replace(text, r"[^0-9-]", "")
    return _empty_to_null(text, F.regexp_extract(s, _STRIPPED_INT, 1).try_cast("int"))


def value_stripped(text: Column) -> Column:
    """Leading decimal number after deleting all but digits, '.' and '-'."""
    s = F.regexp_replace(text, r"[^0-9.-]", "")
    return _empty_to_null(
        text, F.regexp_extract(s, _STRIPPED_FLOAT, 1).try_cast("double")
    )


def has_decimal_comma(text: Column) -> Column:
    """Whether the only comma has one or two digits after it and no digit or dot later."""
    return F.coalesce(text.rlike(r"^[^,]*,[0-9]{1,2}[^0-9.,]*\z"), F.lit(False))


def with_decimal_point(text: Column) -> Column:
    """``1.234,56`` as ``1234.56``: dots are removed and the comma becomes one."""
    return F.translate(text, ",.", ".")


def _strip_fraction_zeros(text: Column) -> Column:
    no_zeros = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def number_text(value: Column) -> Column:
    """JavaScript-style shortest text of a double.

    Plain notation for magnitudes from 1e-6 up to 1e21, exponent notation
    (``1e+21``, ``1.5e-7``) outside; zero and negative zero print ``0``.
    The digits are the shortest round-trip digits of the double.
    """
    magnitude = F.abs(value)
    plain_large = _strip_fraction_zeros(value.cast("decimal(38,17)").cast("string"))
    plain_small = _strip_fraction_zeros(value.cast("decimal(38,24)").cast("string"))
    exponent = F.regexp_replace(value.cast("string"), r"\.0E", "E")
    exponent = F.regexp_replace(exponent, "E-", "e-")
    exponent = F.regexp_replace(exponent, r"E(\d)", "e+$1")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == 0, F.lit("0"))
        .when(F.isnan(value) | (magnitude == float("inf")), value.cast("string"))
        .when((magnitude >= 1) & (magnitude < 1e21), plain_large)
        .when((magnitude >= 1e-6) & (magnitude < 1), plain_small)
        .otherwise(exponent)
    )


def decimal_text(value: Column) -> Column:
    """Shortest plain text of a decimal: ``25.0000`` gives ``25``."""
    return _strip_fraction_zeros(value.cast("string"))


def storage_decimal(value: Column) -> Column:
    """A double as stored: decimal(18,4), halves rounded away from zero."""
    return value.try_cast("decimal(18,4)")


def rounded_out_of_range(value: Column) -> Column:
    """True when the value rounded to 4 places has magnitude of at least 1e14."""
    return F.abs(F.round(value, 4)) >= F.lit(1e14)


def indonesian_number(value: Column) -> Column:
    """Display text: at most 2 decimals, '.' groups thousands, ',' marks decimals."""
    rounded = F.round(value.cast("decimal(38,4)"), 2)
    formatted = F.call_function("format_number", rounded, F.lit("#,##0.##"))
    return F.when(value.isNull(), F.lit("-")).otherwise(
        F.translate(formatted, ",.", ".,")
    )


def byte_size_text(n_bytes: Column) -> Column:
    """Base-1024 size text: ``1023 Bytes``, ``1.5 KB``, ``1 MB`` up to ``TB``."""
    units = ["Bytes", "KB", "MB", "GB", "TB"]
    exponent = F.lit(0)
    for i in range(1, 5):
        exponent = F.when(n_bytes >= F.lit(1024**i), F.lit(i)).otherwise(exponent)
    base = F.pow(F.lit(1024), exponent).cast("decimal(20,0)")
    hundredths = F.call_function("div", n_bytes.cast("decimal(20,0)") * 200 + base, base * 2)
    scaled = hundredths.cast("decimal(20,0)") / 100
    unit = F.element_at(F.array(*[F.lit(u) for u in units]), exponent + 1)
    return F.when(n_bytes == 0, F.lit("0 Bytes")).otherwise(
        F.concat(_strip_fraction_zeros(scaled.cast("decimal(38,2)").cast("string")),
                 F.lit(" "), unit)
    )
