"""Find passages of benchmark items in training documents.

An item is cut into windows of 13 consecutive words; a shorter item is one
window.  Each window is looked up by its rarest word over all documents in
a stored positional index, and the remaining words are checked at their
distances from it.  Beside exact windows, the lookup reports items whose
words stand close together in another order or with small changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.positions import anchored, phrase_places, postings, term_counts
from factloom.llm.shared import saved, word_array

WINDOW_WORDS = 13
#: Share of a window's different words that make a near match.
NEAR_SHARE = 0.8


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                 id_col: str = "item_id") -> DataFrame:
    """``item_id, phrase_id, phrase`` for every different window of every item."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"),
                         word_array(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = words.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, window))).alias("phrase")).distinct()
    return phrases.select("item_id", F.sha2(F.concat_ws(" ", "phrase"), 256).alias("phrase_id"), "phrase")


def _covered(spans: str):
    """Words covered by an array of ``(start, length)`` spans sorted by start."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["upto"], s["start"] + s["length"]).alias("upto"),
            (acc["total"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["upto"], s["start"]),
                                       F.lit(0))).alias("total")),
        lambda acc: acc["total"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  near_share: float = NEAR_SHARE, text_col: str = "text", id_col: str = "doc_id",
                  item_id_col: str = "item_id") -> DataFrame:
    """Per document: words inside benchmark windows and the items they come from.

    Columns: ``id_col``, ``n_words``, ``n_hit`` (words inside any window that
    occurs), ``n_items``, ``items`` (their ids as sorted strings),
    ``near_items`` (items with most words of a window close together, exact
    ones included) and ``contaminated``: at least one word in twenty is hit.
    Null or wordless texts have no words and are clean.  Rows that repeat an
    id give one row.  An empty item table leaves every document clean.
    """
    windows = saved(item_windows(items, window, text_col, item_id_col), "item-windows")
    phrases = windows.select("phrase_id", "phrase").distinct()
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    lookup = saved(anchored(phrases, term_counts(docs, terms, text_col)), "window-anchors")
    index = postings(docs, lookup, window - 1, text_col, id_col)

    alike = F.size(F.array_intersect("phrase", "around")) >= F.lit(near_share) * F.size(
        F.array_distinct("phrase"))
    places = (phrase_places(index, lookup).withColumn("near", F.col("exact") | alike).where("near")
              .join(windows.select("phrase_id", "item_id"), "phrase_id"))
    found = places.groupBy("id").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", F.size("phrase").alias("length"))))
        .alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set("item_id")).alias("near_items"))
    none = F.array().cast("array<string>")
    hit = F.coalesce(_covered("spans"), F.lit(0))
    return (index.groupBy("id").agg(F.max("n_words").cast("bigint").alias("n_words"))
            .join(found, "id", "left").select(
                F.col("id").alias(id_col), "n_words", hit.alias("n_hit"),
                F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                F.coalesce("items", none).alias("items"),
                F.coalesce("near_items", none).alias("near_items"),
                ((hit > 0) & (hit * 20 >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = contamination(docs, items, text_col=text_col, id_col=id_col, **options)
    bad = found.where("contaminated").select(F.col(id_col).alias("_bad"))
    return docs.join(bad, F.col(id_col) == F.col("_bad"), "left_anti")
