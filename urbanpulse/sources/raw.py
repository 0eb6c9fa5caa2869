"""Landed tables, read with their declared schemas.

A landing folder holds one Parquet table per feed (``<name>.parquet``, a file
or a folder of files).  Reading with the declared schema keeps column types
fixed and lets Spark push filters and projections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.schemas import LANDED_TABLES


def landed_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One landed table under ``source_dir`` with its declared schema, as it is at the time of reading."""
    return spark.read.schema(LANDED_TABLES[table]).parquet(landed_path(source_dir, table))
