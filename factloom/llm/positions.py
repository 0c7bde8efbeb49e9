"""A positional index of rare words, and phrase lookup in it.

A phrase is looked up by its rarest word only.  The index therefore holds
the places of those words alone, each with the words around it, and the
other words of a phrase are checked at their distance from the rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.shared import saved, small_side, word_array

def term_counts(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each of ``terms`` (column ``term``) occurs in all texts of ``docs``."""
    words = docs.select(F.explode(word_array(F.col(text_col))).alias("term"))
    found = words.join(small_side(terms), "term", "left_semi").groupBy("term").count()
    return terms.join(found, "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("count"))


def anchored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``term`` and ``offset`` of each phrase's rarest word to ``phrases``.

    ``phrases`` has the columns ``phrase_id`` and ``phrase`` (array of words).
    Ties go to the first word in the phrase.
    """
    rarest = Window.partitionBy("phrase_id").orderBy("count", "offset")
    return (phrases.select("*", F.posexplode("phrase").alias("offset", "term"))
            .join(counts, "term").withColumn("_rank", F.row_number().over(rarest))
            .where("_rank = 1").drop("_rank", "count"))


def postings(docs: DataFrame, terms: DataFrame, reach: int, text_col: str = "text",
             id_col: str = "doc_id") -> DataFrame:
    """Store every place of ``terms`` in ``docs`` and one row for each document.

    Columns: ``id``, ``n_words``, ``at`` (word number from 0), ``term`` (null
    if the word is not one of ``terms``, which only happens at place 0),
    ``around`` (the words up to ``reach`` places away) and ``lead`` (how many
    of them stand before the place).  A document without words has one row
    with ``n_words`` 0.
    """
    words = docs.select(F.col(id_col).alias("id"), word_array(F.col(text_col)).alias("words"))
    places = words.select("id", "words", F.posexplode_outer("words").alias("at", "word"))
    known = small_side(terms.select("term").distinct())
    lead = F.least(F.col("at"), F.lit(reach))
    return saved(places.join(known, places["word"] == known["term"], "left")
                 .where("at = 0 or at is null or term is not null")
                 .select("id", F.size("words").alias("n_words"), F.coalesce("at", F.lit(0)).alias("at"),
                         "term", F.when(F.col("term").isNotNull(),
                                        F.slice("words", F.col("at") - lead + 1, lead + reach + 1))
                         .alias("around"), lead.alias("lead")), "postings")


def phrase_places(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Places where a phrase may stand: its rarest word is there, with room before it.

    ``exact`` tells whether all words of the phrase stand at their distance
    from it; ``start`` is the phrase's first word number.
    """
    stands = F.slice("around", F.col("lead") - F.col("offset") + 1, F.size("phrase")) == F.col("phrase")
    return (index.where("term is not null").join(phrases, "term").where("lead >= offset")
            .withColumn("exact", stands).withColumn("start", F.col("at") - F.col("offset")))
