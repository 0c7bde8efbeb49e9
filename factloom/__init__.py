"""factloom: yearly indicator facts on Spark.

Ingest saved API pages and landed files, reshape wide and long records
into one fact table, clean, validate and fingerprint the facts, merge them
into a partitioned Parquet table, and report on it.
"""

__version__ = "0.1.0"
