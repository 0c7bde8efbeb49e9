"""Access to the input tables of an ingest workspace.

A workspace folder holds one Parquet dataset per table.  The operators
take DataFrames; ``Tables`` only knows where to read them from, so the same
operators run over any folder, object-store prefix or catalog snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "source_specs",
    "api_pages",
    "landed_files",
    "facts_long",
    "run_log",
    "load_offsets",
    "record_patches",
    "nested_specs",
    "nested_pages",
)


@dataclass
class Tables:
    """Lazy readers for the tables below ``folder``."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """These tables with some of them, given by name, replaced."""
        return Tables(self.spark, self.folder, self._cache | tables)

    @property
    def specs(self) -> DataFrame:
        return self.read("source_specs")

    @property
    def pages(self) -> DataFrame:
        return self.read("api_pages")

    @property
    def files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def facts(self) -> DataFrame:
        return self.read("facts_long")

    @property
    def run_log(self) -> DataFrame:
        return self.read("run_log")

    @property
    def offsets(self) -> DataFrame:
        return self.read("load_offsets")

    @property
    def patches(self) -> DataFrame:
        return self.read("record_patches")

    @property
    def nested_specs(self) -> DataFrame:
        return self.read("nested_specs")

    @property
    def nested_pages(self) -> DataFrame:
        return self.read("nested_pages")
