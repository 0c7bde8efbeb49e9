"""Deduplication and merge of a load into the fact table, keyed by fingerprint.

The fingerprint covers the value and unit, so a corrected figure is a new
fact beside the old one; a repeated fact refreshes its payload and
``updated_at``.  Everything here is a DataFrame transformation; writing
the result is the job of ``factloom.plans.store``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.numbers import storage_decimal
from factloom.functions.stamps import null_stamp, stamp
from factloom.operators.normalize import LOAD_ORDER

# Columns of the published fact table.  The last four record where the
# current payload came from, so later merges can order payloads.
STORE_COLUMNS = (
    "kategori", "elemen", "tahun", "nilai", "satuan", "raw_json", "source_type",
    "source_ref", "hash_key", "ingested_at", "updated_at", "load_ts", "origin_id",
    "src_row", "src_col",
)
STORE_SCHEMA = (
    "kategori string, elemen string, tahun int, nilai decimal(18,4), satuan string, "
    "raw_json string, source_type string, hash_key string, ingested_at timestamp_ntz, "
    "updated_at timestamp_ntz, load_ts timestamp_ntz, origin_id bigint, src_row bigint, "
    "src_col int, source_ref string"
)
FACT_TABLE_COLUMNS = STORE_COLUMNS[:11]

_PAYLOAD = ("kategori", "elemen", "tahun", "nilai", "satuan", "raw_json", "source_type",
            "source_ref", "source_id", *LOAD_ORDER)


def dedup_by_hash(load: DataFrame, order: Column | None = None, within: tuple[str, ...] = (),
                  **also: Column) -> DataFrame:
    """One row per fingerprint; the last fact in load order, or in ``order``,
    supplies the payload.

    Facts are shuffled before they are aggregated: few pages of records give
    very many facts, which no task should have to sort before the shuffle.
    Rows without an order supply nothing; the aggregates ``also`` can use them.
    With ``within``, the load is already gathered by these columns, and only
    facts that agree in them are compared.
    """
    if not within:
        load = load.repartition("hash_key")
    payload = F.struct(*[F.col(c) for c in _PAYLOAD])
    if order is None:
        order = F.struct(*[F.col(c) for c in LOAD_ORDER])
    return load.groupBy(*within, "hash_key").agg(
        F.max_by(payload, order).alias("p"), F.count(order).alias("n_copies"),
        *[found.alias(name) for name, found in also.items()],
    ).select("hash_key", "p.*", "n_copies", *also)


#: Ends a packed fingerprint that is not 64 hex digits, so that no other has its length.
_AS_TEXT = "00" * 33


def _packed_hash() -> Column:
    """``hash_key`` in half the room: its 64 hex digits as 32 bytes."""
    key = F.col("hash_key")
    return F.when(key.rlike(r"^[0-9a-f]{64}\z"), F.unhex(key)).otherwise(
        F.concat(key.cast("binary"), F.unhex(F.lit(_AS_TEXT)))).alias("hash_key")


def _unpacked_hash() -> Column:
    """The text that ``_packed_hash`` packed."""
    key = F.col("hash_key")
    text = F.substring(key, F.lit(1), F.octet_length(key) - len(_AS_TEXT) // 2).cast("string")
    return F.when(F.octet_length(key) == 32, F.lower(F.hex(key))).otherwise(text).alias("hash_key")


def known_hashes(facts: DataFrame) -> DataFrame:
    return facts.select("hash_key").distinct().withColumn("_known", F.lit(True))


def classify_changes(deduped: DataFrame, facts: DataFrame) -> DataFrame:
    """``known`` when the fact table already holds the fingerprint, else ``new``."""
    return deduped.select("hash_key").join(known_hashes(facts), "hash_key", "left").select(
        "hash_key",
        F.when(F.col("_known"), F.lit("known")).otherwise(F.lit("new")).alias("status"),
    )


def stored_from_facts_long(facts: DataFrame) -> DataFrame:
    """A ``facts_long`` table in the store layout, with ``fact_id``.

    A fingerprint may come repeatedly; ``merge_facts`` keeps its latest revision.
    """
    return stored_layout(facts, "fact_id")


def stored_layout(facts: DataFrame, *more: str) -> DataFrame:
    """A fact table in the store layout, its payloads older than any load's."""
    return facts.select(
        *FACT_TABLE_COLUMNS,
        null_stamp().alias("load_ts"),
        F.lit(None).cast("bigint").alias("origin_id"),
        F.lit(None).cast("bigint").alias("src_row"),
        F.lit(None).cast("int").alias("src_col"),
        *more,
    )


#: Where the rows of a merge are gathered.  Facts of one record share it, and so
#: lie side by side, where their equal records take little room.
_PLACE = ("_source", "_subject")


def merge_rows(stored: DataFrame, batch: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Stored facts, new facts and withdrawn fingerprints as rows of one table.

    ``_old`` holds a stored fact and ``_revision`` its age; new facts have an ``_order``.
    """
    revision = F.struct("updated_at", F.col("fact_id") if "fact_id" in stored.columns else F.lit(None).cast("bigint"))
    place = [F.col("source_ref").alias("_source"), F.col("elemen").alias("_subject"), "hash_key"]
    old = stored.select(*place, F.struct(*[c for c in STORE_COLUMNS if c != "hash_key"]).alias("_old"),
                        revision.alias("_revision"))
    if "source_id" not in batch.columns:
        batch = batch.withColumn("source_id", F.lit(None).cast("bigint"))
    new = batch.select(*place, *_PAYLOAD, F.struct(*LOAD_ORDER).alias("_order"))
    rows = old.unionByName(new, allowMissingColumns=True)
    if withdrawn is None:
        return rows.withColumn("_withdrawn", F.lit(False))
    gone = withdrawn.select(*place, F.lit(True).alias("_withdrawn"))
    return rows.unionByName(gone, allowMissingColumns=True)


def scattered_hashes(rows: DataFrame) -> DataFrame:
    """Fingerprints (``_hash``, hashed) whose rows name different sources or indicators.

    That is rare: fingerprints cover both, but a fact may have been stored
    without its source.
    """
    place = F.xxhash64("_source", F.lit(0), "_subject")
    return rows.select(F.xxhash64("hash_key").alias("_hash"), place.alias("_at")).groupBy("_hash").agg(
        F.min("_at").alias("_low"), F.max("_at").alias("_high")).where("_low <> _high").select("_hash")


def merged_rows(rows: DataFrame, run_ts: dt.datetime | None, ordered_payload: bool = False,
                scattered: DataFrame | None = None) -> DataFrame:
    """The facts that ``merge_rows`` come to, gathered by source and indicator.

    Payloads are shuffled once, with packed fingerprints.  Rows of ``scattered`` fingerprints are gathered apart.
    """
    if scattered is not None:
        apart = scattered.withColumn("_apart", F.lit(True))
        rows = rows.withColumn("_hash", F.xxhash64("hash_key")).join(apart, "_hash", "left").withColumns(
            {c: F.when(F.col("_apart").isNull(), F.col(c)) for c in _PLACE}).drop("_hash", "_apart")
    found = dedup_by_hash(
        rows.withColumn("hash_key", _packed_hash()).repartitionByRange(*_PLACE, "hash_key"), F.col("_order"), _PLACE,
        old=F.max_by("_old", "_revision"), withdrawn=F.coalesce(F.max("_withdrawn"), F.lit(False)))
    now = stamp(run_ts) if run_ts is not None else F.localtimestamp()
    has_new = F.col("n_copies") > 0
    has_old = F.col("old").isNotNull()
    if ordered_payload:
        new_order = F.struct(*LOAD_ORDER)
        old_order = F.struct(*[F.col(f"old.{c}") for c in LOAD_ORDER])
        take_new = has_new & (~has_old | F.col("old.load_ts").isNull() | (new_order > old_order))
    else:
        take_new = has_new

    def pick(c: str, new: Column | None = None) -> Column:
        return F.when(take_new, F.col(c) if new is None else new).otherwise(F.col(f"old.{c}")).alias(c)

    def keep(c: str) -> Column:
        return F.when(has_old, F.col(f"old.{c}")).otherwise(F.col(c)).alias(c)

    return found.where(has_new | (has_old & ~F.col("withdrawn"))).select(
        keep("kategori"), keep("elemen"), keep("tahun"),
        pick("nilai", storage_decimal(F.col("nilai"))),
        *[pick(c) for c in ("satuan", "raw_json", "source_type", "source_ref")],
        _unpacked_hash(),
        F.when(has_old, F.col("old.ingested_at")).otherwise(now).alias("ingested_at"),
        F.when(has_new, now).otherwise(F.col("old.updated_at")).alias("updated_at"),
        *[pick(c) for c in LOAD_ORDER],
    )


def merge_facts(stored: DataFrame, batch: DataFrame, run_ts: dt.datetime | None,
                ordered_payload: bool = False, withdrawn: DataFrame | None = None) -> DataFrame:
    """Merge a batch into stored facts, one row per fingerprint.

    New fingerprints become rows with ``ingested_at = updated_at = run_ts``.
    Known ones keep category, indicator, year and ``ingested_at`` and take
    the batch's value, unit, payload and source, with ``updated_at = run_ts``.
    With ``ordered_payload`` a batch payload only replaces a stored one that
    is older in load order (streams, where batches arrive out of order).
    ``run_ts`` None stamps the current time.  Stored facts whose fingerprint is
    ``withdrawn`` are left out, unless the batch states them.
    """
    rows = merge_rows(stored, batch, withdrawn)
    return merged_rows(rows, run_ts, ordered_payload, scattered_hashes(rows))


def load_metrics(facts: DataFrame, failures: DataFrame, stored: DataFrame) -> DataFrame:
    """Per spec: total, inserted, updated, skipped and rejected facts, and failure.

    ``facts`` carries ``source_id`` and ``reasons``; ``failures`` has one row
    per spec with a ``failed`` flag.  Failed sources count zero everywhere.
    """
    storable = facts.where(F.size("reasons") == 0).select("source_id", _packed_hash())
    # Gathered by fingerprint alone, the counts meet the stored ones without another shuffle.
    per_hash = storable.repartition("hash_key").groupBy("source_id", "hash_key").agg(F.count("*").alias("n"))
    classified = per_hash.join(known_hashes(stored.select(_packed_hash())), "hash_key", "left")
    hash_counts = classified.groupBy("source_id").agg(
        F.count_if(F.col("_known").isNull()).alias("inserted"),
        F.count_if(F.col("_known").isNotNull()).alias("updated"),
        F.sum(F.col("n") - 1).alias("skipped"),
    )
    fact_counts = facts.groupBy("source_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
    )
    joined = failures.join(fact_counts, "source_id", "left").join(hash_counts, "source_id", "left")

    def count(c: str) -> F.Column:
        return F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(c, F.lit(0))).cast(
            "bigint").alias(c)

    return joined.select(
        "source_id", "failed", count("total"), count("inserted"), count("updated"),
        count("skipped"), count("rejected"),
    )


def checkpoint_advance(offsets: DataFrame, advanced: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Saved offsets after a good load.

    ``advanced`` has ``source_ref`` and ``next_offset`` for every API source
    whose load was written; those get ``next_offset`` and ``run_ts``, every
    other saved row is kept as it was.
    """
    saved = offsets.select(
        "source_type", "source_ref",
        F.col("last_offset").cast("bigint").alias("last_offset"),
        "last_processed_at",
    )
    fresh = advanced.select(
        F.lit("api").alias("source_type"), "source_ref",
        F.col("next_offset").cast("bigint").alias("new_offset"),
    )
    joined = saved.join(fresh, ["source_type", "source_ref"], "full_outer")
    moved = F.col("new_offset").isNotNull()
    return joined.select(
        "source_type", "source_ref",
        F.when(moved, F.col("new_offset")).otherwise(F.col("last_offset")).alias("last_offset"),
        F.when(moved, stamp(run_ts)).otherwise(
            F.col("last_processed_at")).alias("last_processed_at"),
    )
