"""Language identification by compression.

For every language a raw-content dictionary is cut from sample texts.  A
text is compressed in blocks with each dictionary in turn, and the language
whose dictionary gives the smallest total is chosen.  Only letters count, in
lower case.  Where the best total is hardly smaller than the next one, the
text is rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts sampled per language, and characters taken from each, to fill a dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 600
BLOCK_BYTES = 2_048
LEVEL = 3
#: Smallest relative gap between the two best totals that is accepted.
MIN_MARGIN = 0.002
#: Texts with fewer bytes of letters say too little to be rejected for a narrow gap.
MIN_EVIDENCE = 64
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of ``text`` in lower case, without digits and symbols."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language, from a bounded sample of labelled texts.

    All labelled rows are counted; of each language about ``sample_texts``
    rows are drawn at random, and ``sample_chars`` characters from the middle
    of each go into the dictionary.  Repeated passages enter once.  Rows
    without text or language are not used.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    shares = usable.sparkSession.createDataFrame(
        [(lang, sample_texts / n) for lang, n in counts.items()], "_lang string, _share double")
    middle = F.greatest((F.length(text_col) - sample_chars) / 2, F.lit(0)).cast("int") + 1
    drawn = (usable.withColumn("_drawn", F.rand(11))
             .join(F.broadcast(shares), F.col(lang_col) == F.col("_lang")).where("_drawn < _share")
             .select(F.col(lang_col).alias("lang"),
                     F.substring(F.col(text_col), middle, F.lit(sample_chars)).alias("passage"))
             .limit(2 * sample_texts * len(counts)).collect())
    passages = defaultdict(set)
    for row in drawn:
        passages[row["lang"]].add(row["passage"])
    return {lang: b" ".join(map(letters, sorted(found))) for lang, found in sorted(passages.items())}


def _choose(text: str | None, packers: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """Language, margin and whether it is wide enough."""
    data = letters(text or "")
    if not data or not packers:
        return UNKNOWN, 0.0, False
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    totals = sorted((sum(len(p.compress(b)) for b in blocks), lang) for lang, p in packers.items())
    (best, lang), (after, _) = totals[0], totals[min(1, len(totals) - 1)]
    margin = (after - best) / after if len(totals) > 1 else 1.0
    return lang, margin, margin >= MIN_MARGIN or len(data) < MIN_EVIDENCE


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct ``lang, score, accepted`` for every whole text.

    ``score`` is the relative gap to the next best language.  Null, empty and
    letterless texts are ``und`` with score 0 and not accepted.  Ties go to the
    first language by name and are accepted only in very short texts.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = {}
        for lang, content in dictionaries.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            packers[lang] = zstandard.ZstdCompressor(dict_data=shared, write_content_size=False,
                                                     write_dict_id=False)
        for batch in batches:
            yield pd.DataFrame([_choose(t, packers) for t in batch], columns=["lang", "score", "accepted"])

    # otherwise a filter on the result would compress every text a second time
    return chosen.asNondeterministic()(text)
