"""Category statistics maintained continuously over a stream of facts.

Distinct counts cannot be maintained directly by a streaming aggregation,
so the stream keeps one state row per (category key, indicator key,
source key) with its row count, label and year span.  Each micro-batch
emits the changed rows (update mode) into an append-only rollup folder,
one sub-folder per batch id, rewritten whole if the batch is replayed.
The statistics are a small aggregation over the newest row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factloom.functions.text import fold_key

ROLLUP_SCHEMA = (
    "k_key string, e_key string, s_key string, kategori string, n bigint, "
    "min_year int, max_year int, batch_id bigint"
)


def start_category_rollup(facts_stream: DataFrame, rollup_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    keyed = facts_stream.select(
        fold_key(F.col("kategori")).alias("k_key"),
        fold_key(F.col("elemen")).alias("e_key"),
        fold_key(F.col("source_ref")).alias("s_key"),
        "kategori", "tahun",
    )
    state = keyed.groupBy("k_key", "e_key", "s_key").agg(
        F.min("kategori").alias("kategori"),
        F.count("*").alias("n"),
        F.min("tahun").alias("min_year"),
        F.max("tahun").alias("max_year"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rollup_path}/batch_id={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def category_stats_from_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    rollup = spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path)
    latest = rollup.groupBy("k_key", "e_key", "s_key").agg(
        F.max_by(F.struct("kategori", "n", "min_year", "max_year"), "batch_id").alias("r")
    ).select("k_key", "e_key", "s_key", "r.*")
    return latest.groupBy("k_key").agg(
        F.min("kategori").alias("kategori"),
        F.sum("n").cast("bigint").alias("total_records"),
        F.countDistinct("e_key").alias("unique_elements"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.countDistinct("s_key").alias("data_sources"),
    ).drop("k_key")
