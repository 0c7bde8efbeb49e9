"""Corpus jobs: each takes ``(spark, folder)`` and reads the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    language,
    license_scan,
    near_dedup,
    packing,
    quality,
    secret_scan,
    token_alignment,
    token_counts,
    vector_graph,
)
from factloom.llm.shared import saved


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.license_notices(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items."""
    found = decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return read(spark, folder, "pages").select("page_id", "url", html_text.page_text(F.col("html")).alias("text"))


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, fitted on two thirds of the labelled ones."""
    vectors = saved(read(spark, folder, "documents").select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        quality.text_statistics(F.col("text")).alias("vector")), "quality-statistics")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(vectors.where("not held_out").join(labels, "doc_id"))
    return (vectors.withColumn("score", quality.quality_score(F.col("vector"), model))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))
    dictionaries = language.fit_languages(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language.language_of(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows, none of which holds two near copies."""
    docs = read(spark, folder, "documents")
    # Packing counts the documents before it places them, so their clusters are written once.
    clusters = saved(near_dedup.near_groups(docs).where("doc_id is not null").groupBy("doc_id")
                     .agg(F.min("component_id").alias("cluster")), "clusters")
    return packing.pack_documents(docs.drop("cluster").join(clusters, "doc_id", "left"), cluster_col="cluster")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_dedup.near_groups(read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.alignment_profile(read(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = read(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
