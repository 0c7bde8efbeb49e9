"""The published fact table and the side tables of ingest runs.

Layout below a store root (any Hadoop-compatible path):

* ``facts/``      the fact table, Parquet partitioned by ``source_ref``;
* ``quarantine/`` rejected facts with their reasons, partitioned by run;
* ``incomplete_records/`` file records that lack cells, partitioned by run;
* ``run_log/``    start and end events of every processed source;
* ``offsets/``    numbered snapshots of saved API offsets, one per run;
* ``runs/<id>/``  per-run working data (the checked load, staged merge).

A load only touches the partitions of its own sources (the fingerprint
includes ``source_ref``), and that of facts stored without their source if it
repeats one of them.  Those partitions are merged into a staging
folder first and then published with dynamic partition overwrite, so the
previous table stays readable until the new partitions are committed and
partitions of other sources are never rewritten.  The first merge becomes the
table by moving its folder, where the file system does that in one step.  A
complete staging folder left by an interrupted publish is published by the next writer.  The store
assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.upsert import (
    FACT_TABLE_COLUMNS,
    STORE_COLUMNS,
    STORE_SCHEMA,
    merge_rows,
    merged_rows,
    scattered_hashes,
)

RUN_LOG_SCHEMA = (
    "run_id string, seq int, source_type string, source_ref string, kategori string, "
    "status string, total_records bigint, new_records bigint, updated_records bigint, "
    "error_message string, started_at timestamp_ntz, completed_at timestamp_ntz"
)
#: File systems that move a folder in one step; others copy its files one by one.
_MOVE_AT_ONCE = ("file", "hdfs")
#: ``src_col`` of marker rows; facts have none or one from 0 on.
_MARK = -1
OFFSETS_SCHEMA = (
    "source_type string, source_ref string, last_offset bigint, last_processed_at timestamp_ntz"
)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for working data: the session's checkpoint directory.

    Only in a local session that names none is a temporary folder created and
    registered as the checkpoint directory; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    local = tempfile.mkdtemp(prefix="factloom-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named store root below the scratch folder."""
    return f"{scratch_root(spark)}/factloom/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write was committed."""
    hpath, fs = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(str(s.getPath().getParent()) for s in fs.globStatus(hpath) or ())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder this process created in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@dataclass
class FactStore:
    """``initial`` is the table (store layout) that a new store starts from.  It is
    written with the first merge, not before."""

    spark: SparkSession
    root: str
    initial: DataFrame | None = None
    #: The merge that this writer has staged itself.
    staged: str | None = None

    @property
    def facts_path(self) -> str:
        return f"{self.root}/facts"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def exists(self) -> bool:
        return path_exists(self.spark, self.facts_path)

    def start_from(self, stored: DataFrame) -> None:
        """Let a store without a table start from ``stored`` (store layout)."""
        if not self.exists():
            self.initial = stored

    def bootstrap(self, stored: DataFrame, unique: bool = False) -> None:
        """Publish an initial table (store layout) once.

        Facts that are already ``unique`` by fingerprint are only put in order.
        """
        if unique:
            place = ("source_ref", "elemen", "hash_key")
            table = stored.select(*STORE_COLUMNS).repartitionByRange(*place).sortWithinPartitions(*place)
        else:
            rows = merge_rows(stored, self._none())
            table = merged_rows(rows, None, scattered=self._scattered(rows, "bootstrap"))
        table.write.mode("errorifexists").option("compression", "zstd").partitionBy("source_ref").parquet(self.facts_path)

    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], STORE_SCHEMA)

    def _scattered(self, rows: DataFrame, run_id: str) -> DataFrame | None:
        found = self.checkpoint(scattered_hashes(rows), run_id, "scattered")
        return None if found.isEmpty() else found

    def read(self) -> DataFrame:
        if self.initial is not None and not self.exists():
            rows = merge_rows(self.initial, self._none())
            return merged_rows(rows, None, scattered=scattered_hashes(rows)).select(*STORE_COLUMNS)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.facts_path).select(
            *STORE_COLUMNS).where(f"src_col is null or src_col <> {_MARK}")

    def fact_table(self) -> DataFrame:
        """The published facts with the public columns only."""
        return self.read().select(*FACT_TABLE_COLUMNS)

    def read_sources(self, batch: DataFrame) -> DataFrame:
        """Stored facts that ``batch`` may repeat; other partitions are not read.

        Plain equality lets Spark prune partitions by the batch's sources.  Any
        source may state a fact that was stored without its source, so those
        are always included.
        """
        if self.initial is not None and not self.exists():
            return self.initial
        table = self.read()
        return self._of_sources(table, batch).unionByName(self._unnamed(table))

    def _of_sources(self, table: DataFrame, batch: DataFrame) -> DataFrame:
        return table.join(batch.select("source_ref").distinct(), "source_ref", "left_semi").select(*STORE_COLUMNS)

    def _unnamed(self, table: DataFrame) -> DataFrame:
        return table.where("source_ref is null")

    def _states_unnamed(self, table: DataFrame, batch: DataFrame) -> bool:
        """Whether ``batch`` has to do with facts stored without their source.

        Only fingerprints are compared, so that a load which repeats none of
        those facts leaves their files alone.
        """
        unnamed = self._unnamed(table).select("hash_key", F.lit(True).alias("unnamed"))
        return not batch.join(unnamed, "hash_key", "left").where("unnamed or source_ref is null").isEmpty()

    def upsert(self, batch: DataFrame, run_ts: dt.datetime | None, run_id: str,
               ordered_payload: bool = False, withdrawn: DataFrame | None = None) -> None:
        """Merge a batch and publish the touched partitions.

        Of equal facts in the batch the last in load order counts.  Stored
        facts listed in ``withdrawn`` (``source_ref, elemen, hash_key``) are
        removed, unless the batch states them.  Partitions without rows would
        not be replaced, so every touched one gets a marker row, which ``read``
        leaves out.
        """
        self.recover()
        marks = None
        if self.initial is not None and not self.exists():
            stored = self.initial
        else:
            touched = batch.select("source_ref", "hash_key")
            if withdrawn is not None:
                touched = touched.union(withdrawn.select("source_ref", "hash_key"))
            sources = touched.select("source_ref").distinct()
            table = self.read()  # once, as each call lists the folders of all sources
            stored = self._of_sources(table, touched)
            if self._states_unnamed(table, touched):
                stored = stored.unionByName(self._unnamed(table))
                sources = sources.union(self.spark.range(1).select(F.lit(None).cast("string"))).distinct()
            marks = sources.withColumns({"src_col": F.lit(_MARK), "hash_key": F.lit("")})
        scattered = self._scattered(merge_rows(stored, batch, withdrawn), run_id)
        if marks is not None:
            stored = stored.unionByName(marks, allowMissingColumns=True)
        merged = merged_rows(merge_rows(stored, batch, withdrawn), run_ts, ordered_payload, scattered)
        staging = f"{self.run_dir(run_id)}/staged"
        (merged.write.mode("overwrite").option("compression", "zstd")
         .option("partitionOverwriteMode", "static")  # replaces the folder and marks it complete
         .partitionBy("source_ref").parquet(staging))
        self.staged = staging
        self._publish(staging)
        remove_own_folder(self.spark, staging)

    def _publish(self, staging: str) -> None:
        if staging == self.staged and not self.exists():
            source, fs = _hadoop_path(self.spark, staging)
            table, _ = _hadoop_path(self.spark, self.facts_path)
            if fs.getUri().getScheme() in _MOVE_AT_ONCE and fs.rename(source, table):
                return
        staged = self.spark.read.schema(STORE_SCHEMA).parquet(staging).select(*STORE_COLUMNS)
        (staged.write.mode("overwrite").option("compression", "zstd")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_ref")
         .parquet(self.facts_path))

    def recover(self) -> None:
        """Publish merges that were staged completely but whose run stopped then.

        Their folders stay and are marked as published.
        """
        self.staged = None
        for staging in finished_folders(self.spark, f"{self.run_dir('*')}/staged"):
            marker, fs = _hadoop_path(self.spark, f"{staging}/_PUBLISHED")
            if not fs.exists(marker):
                self._publish(staging)
                fs.create(marker).close()

    def write_quarantine(self, rejected: DataFrame, run_id: str, name: str = "quarantine") -> None:
        (rejected.withColumn("run_id", F.lit(run_id))
         .write.mode("append").partitionBy("run_id").parquet(f"{self.root}/{name}"))

    def append_run_log(self, events: DataFrame) -> None:
        events.write.mode("append").parquet(f"{self.root}/run_log")

    def read_run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{self.root}/run_log")

    def save_offsets(self, offsets: DataFrame, run_id: str) -> None:
        """Save all offsets as the newest snapshot."""
        number = max(self._snapshots(), default=0) + 1
        offsets.write.mode("overwrite").parquet(f"{self.root}/offsets/snapshot={number}/run_id={run_id}")

    def _snapshots(self, run_id: str = "*") -> dict[int, str]:
        found = finished_folders(self.spark, f"{self.root}/offsets/snapshot=*/run_id={run_id}")
        return {int(path.rsplit("/", 2)[1].removeprefix("snapshot=")): path for path in found}

    def read_offsets(self, run_id: str = "*") -> DataFrame | None:
        """The newest saved offsets, of one run or of any; None if there are none."""
        snapshots = self._snapshots(run_id)
        if not snapshots:
            return None
        return self.spark.read.schema(OFFSETS_SCHEMA).parquet(snapshots[max(snapshots)])

    def checkpoint(self, df: DataFrame, run_id: str, name: str) -> DataFrame:
        """Write working data to the run folder and read it back, cutting lineage."""
        path = f"{self.run_dir(run_id)}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)
