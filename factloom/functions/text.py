"""Text cleaning and comparison keys, as native column expressions.

Two rules matter throughout the library:

* ``clean_text`` trims characters with the Unicode White_Space property and
  the byte-order mark from both ends and turns an empty result into null.
* ``fold_key`` is the key under which reports compare category, indicator
  and source names: trailing spaces dropped, case folded, canonical
  decomposition applied and combining marks removed.  Stored text is never
  changed; reports group on the key and label each group with its smallest
  member in code-point order.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space (ASCII \s, the Z categories, NEL) plus U+FEFF.
WHITE_SPACE_CLASS = r"\s\p{Z}\u0085\uFEFF"

_TRIM_PATTERN = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"

# Hangul syllables are composed of a leading, a middle and sometimes a trailing letter.
_HANGUL = ("\uac00", "\ud7a3")
_LEADING, _MIDDLE, _TRAILING = ("".join(map(chr, range(low, low + n))) for low, n in (
    (0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def fold_text(value: str) -> str:
    """The comparison key of a Python string, used for parameters and to derive the tables below."""
    decomposed = unicodedata.normalize("NFD", value.rstrip(" ").casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@cache
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Derive from Unicode data what every character folds to.

    Returns the two sides of a translate() table, in which characters without
    a partner are deleted, and the characters that fold to several.
    """
    folded = {ch: fold_text(ch) for ch in map(chr, range(0x21, sys.maxunicode + 1))
              if ch.casefold() != ch or unicodedata.combining(ch) or unicodedata.decomposition(ch)}
    single = {ch: to for ch, to in folded.items() if len(to) == 1 and to != ch}
    return ("".join(single) + "".join(ch for ch, to in folded.items() if not to), "".join(single.values()),
            {ch: to for ch, to in folded.items() if len(to) > 1})


def trim_ws(col: Column) -> Column:
    """Strip Unicode white space and U+FEFF from both ends; null stays null."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def clean_text(col: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(trim_ws(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True for null or text that is empty after trimming white space."""
    return col.isNull() | (trim_ws(col) == F.lit(""))


def _expanded(ch: Column, several: dict[str, str]) -> Column:
    """What a character that folds to several folds to; other characters stay."""
    place = F.instr(F.lit("".join(several)), ch)
    syllable = F.ascii(ch) - ord(_HANGUL[0])
    letters = F.concat(*(F.substring(F.lit(text), (number + first).cast("int"), F.lit(1)) for text, number, first in (
        (_LEADING, F.floor(syllable / 588), 1), (_MIDDLE, F.floor(syllable % 588 / 28), 1),
        # One place lies before the first trailing letter: the syllable has none.
        (" " + _TRAILING, syllable % 28, 1))))
    return (F.when(ch.between(*_HANGUL), F.rtrim(letters))
            .when(place > 0, F.get(F.split(F.lit(" ".join(several.values())), " "), place - 1)).otherwise(ch))


def fold_key(col: Column) -> Column:
    """Comparison key ignoring case, accents and trailing spaces."""
    matching, replace, several = _fold_tables()
    text = F.rtrim(col)
    expanded = F.array_join(F.transform(F.split(text, ""), lambda ch: _expanded(ch, several)), "")
    # One pattern with all these characters would overflow the stack of the regex engine.
    some = text.rlike(f"[{_HANGUL[0]}-{_HANGUL[1]}]") | (F.translate(text, "".join(several), "") != text)
    return F.translate(F.when(some, expanded).otherwise(text), matching, replace)


def base_name(path_col: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(path_col, r"[^/]*$", 0)


def lower_extension(path_col: Column) -> Column:
    """Lower-cased extension of the base name, including the dot; '' if none."""
    return F.lower(F.regexp_extract(base_name(path_col), r"(\.[^.]*)$", 1))


def shorten_label(col: Column, max_len: int) -> Column:
    """Keep text of at most max_len code points, else cut it and add '...'."""
    if max_len < 4:
        raise ValueError("max_len must be at least 4")
    return F.when(F.length(col) <= max_len, col).otherwise(
        F.concat(F.substring(col, 1, max_len - 3), F.lit("..."))
    )
