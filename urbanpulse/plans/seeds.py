"""Seed dimensions: districts, city areas and wind directions.

The seeds arrive as small landed tables.  The area dimension is loaded
insert-only: existing areas are never overwritten and a rerun only adds
areas not seen before, so the job can run on every deploy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.lake import Lake
from urbanpulse.operators.keyed import unseen_rows
from urbanpulse.schemas import CITY_AREAS
from urbanpulse.sources.raw import read_landed

AREA_DIM = "dim_realtime_area"


def seed_areas(lake: Lake, batch: DataFrame) -> DataFrame:
    """Insert unseen areas (the lowest area key wins per name); existing rows stay."""
    existing = lake.read("marts", AREA_DIM, CITY_AREAS)
    fresh = unseen_rows(existing, batch, ["area_name"], [F.col("area_key").asc()])
    fresh.select(*CITY_AREAS.fieldNames()).write.mode("append").parquet(lake.path("marts", AREA_DIM))
    return lake.read("marts", AREA_DIM, CITY_AREAS)


def seed_city_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return seed_areas(Lake.for_source(spark, source_dir), read_landed(spark, source_dir, "city_areas"))
