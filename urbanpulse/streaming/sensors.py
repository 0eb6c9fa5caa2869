"""Continuous upserts of the sensor feeds (rain every ten minutes, air daily).

Landed rows arrive as Parquet files in a landing folder.  A file stream reads
them with the declared schema, without a watermark: late and corrected
readings are always applied.  Each micro-batch is upserted into the keyed
table and the feed's marts are rebuilt.

Exactly-once comes from the merge itself: the keyed table keeps, per key, the
row that is last in feed order (load time, load id, line), so applying a
batch twice, or in another order, leaves the same table.  A restart resumes
from the checkpoint's record of files already read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.lake import Lake
from urbanpulse.operators.keyed import materialize
from urbanpulse.plans import air, rain
from urbanpulse.schemas import AIR_READINGS, RAIN_READINGS


def _file_stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def publish_rain_marts(lake: Lake, touched_days: list | None = None) -> None:
    """Refresh int_rainfall, fact_rainfall and dim_rainfall after a batch.

    With the days a batch touched, only the partitions that can hold a new
    district pick are read (see ``rain.refreshed_district_pick``).
    """
    spark = lake.spark
    int_path = lake.path("intermediate", "int_rainfall")
    previous = lake.read("intermediate", "int_rainfall") if touched_days is not None else None
    picked = rain.refreshed_district_pick(lake, previous, touched_days or [])
    materialize(picked).write.mode("overwrite").parquet(int_path)
    int_df = spark.read.parquet(int_path)
    rain.fact_rainfall(int_df).write.mode("overwrite").parquet(lake.path("marts", "fact_rainfall"))
    rain.dim_rainfall(int_df).write.mode("overwrite").parquet(lake.path("marts", "dim_rainfall"))


def publish_air_marts(lake: Lake) -> None:
    """Rebuild int_air_quality and fact_air_quality from the keyed table."""
    spark = lake.spark
    int_path = lake.path("intermediate", "int_air_quality")
    air.int_air_quality(*air.newest_air(lake)).write.mode("overwrite").parquet(int_path)
    air.fact_air_quality(spark.read.parquet(int_path)).write.mode("overwrite").parquet(
        lake.path("marts", "fact_air_quality")
    )


def rain_upsert_stream(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert landed rain rows and rebuild the rain marts after every micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = rain.merge_rain_batch(lake, batch)
        publish_rain_marts(lake, days)

    return _start(_file_stream(spark, landing, RAIN_READINGS, max_files_per_trigger), apply, checkpoint,
                  available_now, processing_time, keep_batch=False)


def air_upsert_stream(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert landed daily air rows and rebuild the air fact after every micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        air.upsert_air(lake, batch)
        publish_air_marts(lake)

    return _start(_file_stream(spark, landing, AIR_READINGS, max_files_per_trigger), apply, checkpoint,
                  available_now, processing_time, keep_batch=False)


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool, processing_time: str | None,
           keep_batch: bool = True) -> StreamingQuery:
    """Run ``apply(batch, batch_id)`` on every micro-batch.

    A handler that reads whole documents several times has its batch kept for
    its duration.  One that reads a few columns first and then each row once is
    faster on the landed files themselves: ``keep_batch=False``.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not keep_batch:
            apply(batch, batch_id)
            return
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
