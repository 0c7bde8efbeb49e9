"""Clean a document corpus and pack it into training windows.

The stages run one after another over everything the previous stage kept.
Each result is written as Parquet and read back, so a stage can be repeated
by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.decontaminate import drop_contaminated
from factloom.llm.exact_dedup import drop_exact_copies
from factloom.llm.language import fit_languages, language_of
from factloom.llm.near_dedup import drop_near_copies
from factloom.llm.packing import pack_documents
from factloom.llm.shared import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; the rest goes, with all texts without letters."""
    dictionaries = fit_languages(docs)
    return (docs.withColumn("_found", language_of(F.col("text"), dictionaries))
            .where("_found.accepted").drop("_found"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_copies(docs, ngram=5, similar=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in a training window."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
