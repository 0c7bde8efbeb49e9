"""Continuous ingest with Structured Streaming.

Facts carry no event time, so no watermark can bound deduplication state.
The fact table itself is the state: every micro-batch is normalised,
deduplicated and merged into the touched partitions with an ordered
payload rule (the fact latest in load order wins, even if it arrived
earlier).  A replayed micro-batch merges to the same table, so progress
kept in the checkpoint plus an idempotent merge gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factloom.functions.stamps import stamp
from factloom.operators.normalize import api_facts, file_facts, with_reasons
from factloom.plans.store import FactStore, finished_folders
from factloom.sources.datastore import stream_pages
from factloom.sources.files import decode_pairs, file_spec_pairs, owned_rows
from factloom.sources.pages import api_page_unnest
from factloom.sources.specs import with_spec_checks


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table below ``folder``.

    New files matching ``<name>*.parquet`` (or inside a ``<name>.parquet``
    folder) are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _merge_batch(store: FactStore, facts: DataFrame, batch_id: int, label: str) -> None:
    checked = store.checkpoint(with_reasons(facts), f"{label}-{batch_id}", "load")
    rejected = checked.where(F.size("reasons") > 0)
    rejected.withColumn("run_id", F.lit(f"{label}-{batch_id}")).write.mode("overwrite").parquet(
        f"{store.root}/quarantine/run_id={label}-{batch_id}")
    store.upsert(checked.where(F.size("reasons") == 0), None, f"{label}-{batch_id}", ordered_payload=True)


def start_api_ingest(pages_stream: DataFrame, specs: DataFrame, store: FactStore,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of API responses into the store."""
    usable = with_spec_checks(specs).where("valid")

    def merge(batch: DataFrame, batch_id: int) -> None:
        facts = api_facts(api_page_unnest(batch), usable)
        _merge_batch(store, facts, batch_id, "api-stream")

    writer = pages_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_live_ingest(specs: DataFrame, store: FactStore, url_template: str, checkpoint: str,
                      every: str | None = None, **options) -> StreamingQuery:
    """Follow the live API and merge the new rows of every resource into the store.

    The stream runs until it has caught up, or asks again ``every`` so often
    (``"10 minutes"``).  The responses of each batch are kept below the
    checkpoint, so a batch repeated after a restart merges what it fetched the
    first time.  ``options`` are those of ``factloom.sources.datastore``.
    """
    spark = specs.sparkSession
    usable = with_spec_checks(specs).where("valid")
    resources = usable.where("source_type = 'api'").select("resource_id").distinct().collect()

    def merge(batch: DataFrame, batch_id: int) -> None:
        path = f"{checkpoint}/pages/batch={batch_id}"
        if not finished_folders(spark, path):
            batch.write.mode("overwrite").parquet(path)
        pages = spark.read.schema(batch.schema).parquet(path)
        fetched = pages.agg(F.max("fetched_at")).first()[0]
        if fetched is None:
            return
        # Ranges of a resource are fetched in parallel; its rows give the order.
        in_order = pages.withColumns({
            "fetch_id": F.col("req_offset") * 1_000 + F.col("attempt"), "fetched_at": stamp(fetched)})
        _merge_batch(store, api_facts(api_page_unnest(in_order), usable), batch_id, "live-stream")

    writer = (stream_pages(spark, [r.asDict() for r in resources], url_template, **options)
              .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_file_ingest(files_stream: DataFrame, specs: DataFrame, store: FactStore,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of landed file versions into the store;
    versions that do not parse are written to ``file_failures``.

    As in batch runs, a file whose owner has an unusable spec is not loaded
    for another source."""
    usable = with_spec_checks(specs).where("valid").select("source_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        owned = decode_pairs(file_spec_pairs(batch, specs).join(usable, "source_id", "left_semi"))
        decoded = store.checkpoint(owned, f"file-stream-{batch_id}", "decoded")
        decoded.where("kind = 'file' and error is not null").select("file_id", "source_id", "error").write.mode(
            "overwrite").parquet(f"{store.root}/file_failures/batch_id={batch_id}")
        _merge_batch(store, file_facts(owned_rows(decoded, batch, specs), specs), batch_id, "file-stream")

    writer = files_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
