"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed size.  Equal blocks get the same
integer name and different blocks different ones: the distinct blocks are
gathered by content, sorted, and numbered.  Then adjacent names are paired
and each distinct pair is named in the same way, which halves a text with
every level until one name is left.  Two texts have the same number of
blocks and the same last name exactly when they are equal.

Block contents travel through one shuffle, in which map tasks already merge
repeated blocks.  The digest that ties a place to its block's name is
checked against the contents, and a clash of digests ends the job instead
of merging two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.shared import saved

BLOCK_CHARS = 16_384


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _numbered(contents: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows of ``keys`` in sorted order with increasing integer names."""
    return saved(contents.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("name")),
                 "block-names")


def text_identities(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: id, ``text_sha256``, ``n_blocks`` and ``name``.

    Rows have equal ``(n_blocks, name)`` exactly when their normalised texts
    are equal.  Null texts count as empty, and an empty text is one empty
    block.  Rows that repeat both id and text come out as often as they
    came in.
    """
    clean = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    n_blocks = F.greatest(F.ceil(F.length("text") / F.lit(block_chars)), F.lit(1)).cast("int")
    block = F.when(n_blocks == 1, F.array("text")).otherwise(F.transform(
        F.sequence(F.lit(0), n_blocks - 1),
        lambda i: F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars))))
    digests = (clean.select(F.explode(block).alias("block")).distinct()
               .groupBy(F.sha2("block", 256).alias("digest")).agg(F.count("*").alias("contents")))
    names = _numbered(digests.select(
        F.when(F.col("contents") > 1, F.raise_error(F.lit("two different blocks share a digest")))
        .otherwise(F.col("digest")).alias("digest")), ["digest"])

    rows = saved(clean.select(
        "id", n_blocks.alias("n_blocks"), F.sha2("text", 256).alias("text_sha256"),
        F.when(n_blocks > 1, F.transform(block, lambda b: F.sha2(b, 256))).alias("parts")),
        "block-places")
    keys = ["id", "text_sha256", "n_blocks"]
    short = (rows.where("n_blocks = 1").join(names, F.col("text_sha256") == names["digest"])
             .select(*keys, "name"))
    long_rows = rows.where("n_blocks > 1")
    level = (long_rows.select(*keys, F.posexplode("parts").alias("at", "digest"))
             .join(names, "digest").select(*keys, "at", "name"))
    widest = long_rows.agg(F.max("n_blocks")).first()[0] or 1
    while widest > 1:
        even = F.col("at") % 2 == 0
        pairs = saved(level.groupBy(*keys, F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")), "block-pairs")
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        level = pairs.join(names, ["left", "right"]).select(*keys, "at", "name")
        widest = (widest + 1) // 2
    # rows that repeat an id and its text share one name, and each gets it here
    named = level.select(F.col("id").alias("named_id"), F.col("text_sha256").alias("named_text"), "name")
    return short.unionByName(long_rows.select(*keys).join(
        named, (F.col("text_sha256") == F.col("named_text"))
        & F.col("id").eqNullSafe(F.col("named_id"))).select(*keys, "name"))


def exact_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which rows hold equal texts, and which of them stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256`` for every row.
    Of equal texts the row with the smallest id stays.  Where a row is
    repeated with the same id and text, one of the copies stays; a row
    without an id stays only if no row of its group has one.
    """
    rows = saved(text_identities(docs, text_col, id_col, block_chars), "text-identities")
    groups = rows.groupBy("n_blocks", "name").agg(F.min("id").alias("keep_id"),
                                                  F.count("*").alias("group_size"))
    copies = Window.partitionBy("id", "text_sha256").orderBy("name")
    return (rows.withColumn("copy", F.row_number().over(copies))
            .join(groups, ["n_blocks", "name"]).select(
                F.col("id").alias(id_col), "keep_id", "group_size",
                (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                "text_sha256"))


def drop_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Follows :func:`exact_groups`; of rows repeated with the same id and text
    one stays.  Rows without an id are never dropped.
    """
    stays = (exact_groups(docs, text_col, id_col, block_chars)
             .where("kept").select(F.col(id_col).alias("_stays")))
    named = docs.where(F.col(id_col).isNotNull()).join(stays, F.col(id_col) == F.col("_stays"),
                                                       "left_semi")
    first = Window.partitionBy(id_col, text_col).orderBy(id_col)
    return (named.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")
            .unionByName(docs.where(F.col(id_col).isNull())))
