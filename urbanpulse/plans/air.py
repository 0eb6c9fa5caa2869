"""Daily air quality: the keyed station table and the pollution marts.

Flow: landed daily rows -> validated, typed rows -> keyed table on
(day, station), upserted in feed order -> staging with readable names ->
the newest day per station with its change against the second-newest day
overall -> PM10 and PM2.5 grades.

The published fact grades a missing reading as the worst grade;
``corrected=True`` leaves it ungraded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.bands import PM10_BOUNDS, PM25_BOUNDS, air_grade
from urbanpulse.functions.parsing import is_blank, parse_decimal
from urbanpulse.lake import Lake
from urbanpulse.operators.keyed import overwrite_partitions, touched_values, upsert_state
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.schemas import AIR_TABLE, AIR_TABLE_STORED
from urbanpulse.sources.raw import read_landed

AIR_KEY = ["msrmt_dt", "msrstn_nm"]
# Pollutant columns with their declared (precision, scale).
POLLUTANTS = {
    "ntdx": (10, 4),
    "ozon": (10, 4),
    "cbmx": (10, 2),
    "pm": (10, 2),
    "fpm": (10, 2),
    "spdx": (10, 4),
}
STATE_ORDER = ["updated_at", "_load_id", "_line_no"]


# ---------------------------------------------------------------- ingestion

def reading_day() -> F.Column:
    """The day that the text ``msrmt_dt`` names, or NULL when it names none."""
    return F.expr("try_to_date(msrmt_dt, 'yyyyMMdd')")


def air_rejection(raw: DataFrame) -> F.Column:
    """Why ingestion drops a landed row, or NULL when it keeps it."""
    return F.when(is_blank("msrmt_dt"), "empty_day").when(is_blank("msrstn_nm"), "empty_station")


def air_state_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that pass validation, typed, in the stored layout."""
    kept = raw.where(air_rejection(raw).isNull())
    return kept.select(
        *AIR_KEY,
        *[parse_decimal(c, p, s).alias(c) for c, (p, s) in POLLUTANTS.items()],
        F.col("loaded_at").alias("created_at"),
        F.col("loaded_at").alias("updated_at"),
        F.col("load_id").alias("_load_id"),
        F.col("line_no").alias("_line_no"),
    )


def merge_air_state(rows: DataFrame) -> DataFrame:
    merged = upsert_state(rows, AIR_KEY, STATE_ORDER, list(POLLUTANTS), first_seen="created_at")
    return merged.withColumn("day", reading_day()).select(*AIR_TABLE_STORED.fieldNames())


def keyed_air(raw: DataFrame) -> DataFrame:
    """The keyed air table that loading all of ``raw`` into an empty table gives."""
    return merge_air_state(air_state_rows(raw)).select(*AIR_TABLE.fieldNames())


def upsert_air(lake: Lake, raw_batch: DataFrame) -> DataFrame:
    """Upsert landed rows into the persisted air table, one partition per day.

    Only the days the batch touches are read and rewritten.  Readings whose day
    text is no date share one partition, whatever the feed sends.
    """
    batch = air_state_rows(raw_batch)
    days = touched_values(batch.select(reading_day().alias("day")), "day")
    if days:
        existing = lake.read("raw", "daily_average_air_quality", AIR_TABLE_STORED)
        rows = batch
        if existing is not None:
            undated = F.col("day").isNull() if None in days else F.lit(False)
            touched = F.col("day").isin([day for day in days if day is not None]) | undated
            rows = rows.unionByName(existing.where(touched).drop("day"))
        overwrite_partitions(merge_air_state(rows), lake.path("raw", "daily_average_air_quality"), "day")
    return air_table(lake)


def air_table(lake: Lake) -> DataFrame:
    stored = lake.read("raw", "daily_average_air_quality", AIR_TABLE_STORED)
    if stored is None:
        return lake.spark.createDataFrame([], AIR_TABLE)
    return stored.select(*AIR_TABLE.fieldNames())


# ------------------------------------------------------------------- models

def stg_daily_air_quality(table: DataFrame) -> DataFrame:
    return table.where(F.col("msrmt_dt").isNotNull() & F.col("msrstn_nm").isNotNull()).select(
        "msrmt_dt",
        reading_day().alias("msrmt_date"),
        "msrstn_nm",
        F.col("ntdx").alias("no2_ppm"),
        F.col("ozon").alias("ozone_ppm"),
        F.col("cbmx").alias("co_ppm"),
        F.col("spdx").alias("so2_ppm"),
        F.col("pm").alias("pm10"),
        F.col("fpm").alias("pm25"),
    )


def newest_two_days(dated: DataFrame, day: str) -> list[dt.date]:
    """The newest and second-newest distinct values of the date column ``day``; nothing else is read."""
    days = dated.select(day).where(F.col(day).isNotNull()).distinct().orderBy(F.col(day).desc()).limit(2)
    return [row[0] for row in days.collect()]


def newest_air(lake: Lake) -> tuple[DataFrame, list[dt.date]]:
    """Staged rows of the persisted table's two newest days, and those days; other partitions aren't read."""
    stored = lake.read("raw", "daily_average_air_quality", AIR_TABLE_STORED)
    if stored is None:
        return stg_daily_air_quality(air_table(lake)), []
    days = newest_two_days(stored, "day")
    return stg_daily_air_quality(stored.where(F.col("day").isin(days))), days


def int_air_quality(stg: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Stations on the newest day with their reading on the second-newest day.

    ``days`` are those two days where the caller knows them; otherwise they are
    looked up in ``stg``, which is then computed twice.
    """
    newest, second, *_ = [*(newest_two_days(stg, "msrmt_date") if days is None else days), None, None]
    measures = ["no2_ppm", "ozone_ppm", "co_ppm", "so2_ppm", "pm10", "pm25"]
    today = stg.where(F.col("msrmt_date") == F.lit(newest)).select("msrmt_date", "msrstn_nm", *measures)
    before = stg.where(F.col("msrmt_date") == F.lit(second)).select(
        "msrstn_nm",
        F.col("msrmt_date").alias("prev_measure_date"),
        F.col("pm10").alias("prev_pm10"),
        F.col("pm25").alias("prev_pm25"),
    )
    joined = today.join(before, "msrstn_nm", "left")
    return joined.select(
        "msrmt_date",
        "msrstn_nm",
        *measures,
        "prev_measure_date",
        "prev_pm10",
        "prev_pm25",
        (F.col("pm10") - F.col("prev_pm10")).alias("pm10_diff"),
        (F.col("pm25") - F.col("prev_pm25")).alias("pm25_diff"),
    )


def grades(corrected: bool) -> list[F.Column]:
    worst = None if corrected else "VERY_BAD"
    return [
        air_grade(F.col("pm10"), PM10_BOUNDS, worst).alias("pm10_grade"),
        air_grade(F.col("pm25"), PM25_BOUNDS, worst).alias("pm25_grade"),
    ]


def fact_air_quality(int_df: DataFrame, corrected: bool = False) -> DataFrame:
    return int_df.select(
        "msrmt_date", "msrstn_nm", "no2_ppm", "ozone_ppm", "co_ppm", "so2_ppm", "pm10", "pm25",
        "prev_measure_date", "pm10_diff", "pm25_diff", *grades(corrected),
    )


def daily_change(stg: DataFrame) -> DataFrame:
    """Every station-day against the station's previous reported day, with grades.

    Rows whose day text is no date have no place in time and are left out.
    """
    stg = stg.where(F.col("msrmt_date").isNotNull())
    w = Window.partitionBy("msrstn_nm").orderBy("msrmt_date")
    prev_date = F.lag("msrmt_date").over(w)
    return stg.select(
        "msrstn_nm",
        "msrmt_date",
        "pm10",
        "pm25",
        prev_date.alias("prev_measure_date"),
        (F.col("pm10") - F.lag("pm10").over(w)).alias("pm10_diff"),
        (F.col("pm25") - F.lag("pm25").over(w)).alias("pm25_diff"),
        *grades(corrected=True),
    )


def station_latest(change: DataFrame) -> DataFrame:
    return top_per_group(change, ["msrstn_nm"], [F.col("msrmt_date").desc()])


# --------------------------------------------------------------------- jobs

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "air_readings")


def load_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every landed air row into the persisted keyed air table."""
    return upsert_air(Lake.for_source(spark, source_dir), _raw(spark, source_dir))


def air_quality_marts(spark: SparkSession, source_dir: str, corrected: bool = False) -> DataFrame:
    """Load, then publish int_air_quality and fact_air_quality as tables."""
    lake = Lake.for_source(spark, source_dir)
    upsert_air(lake, _raw(spark, source_dir))
    suffix = "_corrected" if corrected else ""
    int_path = lake.path("intermediate", "int_air_quality")
    int_air_quality(*newest_air(lake)).write.mode("overwrite").parquet(int_path)
    fact_path = lake.path("marts", "fact_air_quality" + suffix)
    fact_air_quality(spark.read.parquet(int_path), corrected).write.mode("overwrite").parquet(fact_path)
    return spark.read.parquet(fact_path)


def air_quality_marts_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return air_quality_marts(spark, source_dir, corrected=True)


def staged_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_daily_air_quality(keyed_air(_raw(spark, source_dir)))


def air_quality_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest day's readings against the day before; only rows of those two days are merged by key."""
    raw = _raw(spark, source_dir)
    kept = raw.where(air_rejection(raw).isNull()).withColumn("day", reading_day())
    days = newest_two_days(kept, "day")
    return int_air_quality(stg_daily_air_quality(keyed_air(kept.where(F.col("day").isin(days)))), days)


def air_quality_daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_change(staged_air_quality(spark, source_dir))


def air_station_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_latest(daily_change(staged_air_quality(spark, source_dir)))


def monthly_pollution(stg: DataFrame) -> DataFrame:
    """Per station and calendar month: days reported, mean and maximum PM, and high-PM days.

    Means are rounded half up to two decimals.  A high day has PM10 above 80
    or PM2.5 above 35 (graded BAD or worse).
    """
    dated = stg.where(F.col("msrmt_date").isNotNull())
    return dated.groupBy("msrstn_nm", F.trunc("msrmt_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.avg("pm10"), 2).cast("decimal(10,2)").alias("pm10_mean"),
        F.max("pm10").alias("pm10_max"),
        F.round(F.avg("pm25"), 2).cast("decimal(10,2)").alias("pm25_mean"),
        F.max("pm25").alias("pm25_max"),
        F.count_if(F.col("pm10") > PM10_BOUNDS[1]).alias("pm10_high_days"),
        F.count_if(F.col("pm25") > PM25_BOUNDS[1]).alias("pm25_high_days"),
    )


def station_pollution_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_pollution(staged_air_quality(spark, source_dir))
