"""Find credentials in texts: known shapes, and strings that look random.

Known shapes are assignments to names such as ``password``, access key ids
and long hexadecimal strings.  Any other long string of letters, digits
and joining signs is read in the smallest encoding that fits it and put through three tests:
chi-squared uniformity over the alphabet, runs about its middle, and serial
correlation.  A string of ordinary text fails them.  How small a p-value
counts as a failure is set over all strings of the corpus at once by
false-discovery control, in which long strings, whose tests are sharper,
weigh more.  Strings that do not fail are reported as random.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.shared import saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
#: Expected share of random strings among those set aside as ordinary.
FALSE_DISCOVERIES = 0.05
_STEPS = 20  # histogram steps for each power of ten of a p-value


def _tail(z: float) -> float:
    """Two-sided tail of the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(value: str) -> float:
    """P-value of ``value`` under the hypothesis that its symbols are drawn evenly.

    Fisher's method combines the three tests.
    """
    alphabet = next(a for a in ALPHABETS if not set(value) - set(a))
    codes = [alphabet.index(c) for c in value]
    n, size = len(codes), len(alphabet)
    bins = max(2, min(size, n // 5))
    share, seen = [0] * bins, [0] * bins
    for code in range(size):
        share[code * bins // size] += 1
    for code in codes:
        seen[code * bins // size] += 1
    chi = sum((o - n * s / size) ** 2 / (n * s / size) for o, s in zip(seen, share, strict=True))
    df = bins - 1
    cube = ((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))
    uniform = math.erfc(cube / math.sqrt(2)) / 2

    high = [2 * code >= size for code in codes]
    above = sum(high)
    below = n - above
    if not above or not below:
        runs = 0.0
    else:
        mean = 2 * above * below / n + 1
        spread = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        runs = _tail((1 + sum(a != b for a, b in zip(high, high[1:])) - mean) / math.sqrt(spread))

    middle = sum(codes) / n
    power = sum((c - middle) ** 2 for c in codes)
    serial = _tail(sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:]))
                   / power * math.sqrt(n)) if power else 0.0
    half = -sum(math.log(max(p, 1e-30)) for p in (uniform, runs, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def scan(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Known spans as ``(start, kind number, end)`` and candidates as ``(start, end, level)``.

    ``level`` counts histogram steps below 1 of the candidate's p-value,
    divided by its weight.
    """
    text = text or ""
    known = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known.sort()
    others, at, upto = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            upto = max(upto, known[at][2])
            at += 1
        value = m[0]
        if upto <= m.start():
            weight = min(max(len(value) / 32, 0.5), 2.0)
            p = min(max(randomness(value) / weight, 1e-30), 1.0)
            others.append((m.start(), m.end(), int(-math.log10(p) * _STEPS)))
    return known, others


def _scanned(text: Column) -> Column:
    """:func:`scan` of a column of texts."""

    @F.pandas_udf("known array<struct<start:int,kind:int,end:int>>, "
                  "others array<struct<start:int,end:int,level:int>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = [scan(t) for t in texts]
        named = lambda spans, names: [dict(zip(names, span, strict=True)) for span in spans]
        return pd.DataFrame({"known": [named(known, ("start", "kind", "end")) for known, _ in found],
                             "others": [named(others, ("start", "end", "level")) for _, others in found]})

    return scanned(text)


def ordinary_from(found: DataFrame, rate: float) -> int:
    """The level from which candidates count as ordinary text (Benjamini-Hochberg).

    Only a histogram of levels, of bounded size, reaches the driver.
    """
    levels = found.select(F.explode("others.level").alias("level")).groupBy("level").count().collect()
    total, failed, limit = sum(r["count"] for r in levels), 0, 30 * _STEPS + 1
    for row in sorted(levels, key=lambda r: -r["level"]):
        failed += row["count"]
        if total * 10 ** (-row["level"] / _STEPS) <= rate * failed:
            limit = row["level"]
    return limit


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """All spans of credentials in every whole text, one row per row of ``docs``.

    ``known`` and ``spans`` are arrays of ``start, kind, end`` (code points,
    end exclusive; ``kind`` numbers ``KINDS``), by start and then kind.
    ``spans`` adds the random strings outside known spans.  Null and empty
    texts have none.
    """
    found = saved(docs.select(F.col(id_col), _scanned(F.col(text_col)).alias("found")).select(id_col, "found.*"),
                  "secret-spans")
    limit = ordinary_from(found, rate)
    random = F.transform(F.filter("others", lambda o: o["level"] < limit), lambda o: F.struct(
        o["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), o["end"].alias("end")))
    return found.select(id_col, "known", F.array_sort(F.concat("known", random)).alias("spans"))
