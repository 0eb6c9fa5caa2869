"""Rebuilding the keyed sensor tables from the archived responses alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanpulse.lake import Lake
from urbanpulse.plans import air, rain
from urbanpulse.plans.archives import AIR_SERVICE, LOAD_COLUMNS, RAIN_SERVICE, archive_sensor_responses
from urbanpulse.plans.city import landing_root
from urbanpulse.schemas import AIR_READINGS, RAIN_READINGS
from urbanpulse.sources import landing
from urbanpulse.sources.raw import read_landed

LOAD_TIMES = ["created_at", "updated_at"]


def archived_rows(files: DataFrame, service: str, landed: StructType) -> DataFrame:
    """The rows of a feed's archived responses in the layout they were landed in.

    The load time is the minute in the file's key and the line a row's place in
    the response.  One response stays for each key, so its rows need no load id.
    """
    fields = [name for name in landed.fieldNames() if name not in LOAD_COLUMNS]
    record = ", ".join(f"{name.upper()}: string" for name in fields)
    minute = F.regexp_extract("object_key", "/([0-9]{12})-[^/]*$", 1)
    rows = files.where(F.col("object_key").endswith(f"-{service}.json")).select(
        F.to_timestamp_ntz(minute, F.lit("yyyyMMddHHmm")).alias("loaded_at"),
        F.posexplode(F.from_json("document", f"{service} struct<row: array<struct<{record}>>>")[service]["row"]).alias("place", "r"),
    ).select(
        F.lit(0).alias("load_id"), (F.col("place") + 1).alias("line_no"), "loaded_at",
        *[F.col("r")[name.upper()].alias(name) for name in fields],
    )
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in landed])


def restored_share(feed: str, live: DataFrame, rebuilt: DataFrame, keys: list[str], day: Column) -> DataFrame:
    """Per day of the live table: its keys, and how many the rebuilt table has, lacks or holds with other values."""
    values = F.struct(*[name for name in live.columns if name not in (*keys, *LOAD_TIMES)])
    compared = live.select(*keys, day.alias("day"), values.alias("live")).join(
        rebuilt.select(*keys, values.alias("rebuilt")), keys, "left"
    )
    found = F.col("rebuilt").isNotNull()
    return compared.groupBy("day").agg(
        F.count(F.lit(1)).alias("live_keys"),
        F.count_if(found).alias("restored_keys"),
        F.count_if(~found).alias("missing_keys"),
        F.count_if(found & ~F.col("rebuilt").eqNullSafe(F.col("live"))).alias("changed_keys"),
    ).select(F.lit(feed).alias("feed"), "*")


def restore_sensor_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the sensor responses, rebuild both keyed tables from the files and report what they can't restore.

    The rebuilt tables are written apart from the live ones, in the same layout.
    """
    archive_sensor_responses(spark, source_dir)
    lake = Lake.for_source(spark, source_dir)
    files = landing.read_landing(spark, landing_root(spark, source_dir, "sensors"))

    def rebuild(name: str, table: DataFrame) -> DataFrame:
        path = lake.path("restored", name)
        table.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    rain_rows = archived_rows(files, RAIN_SERVICE, RAIN_READINGS)
    air_rows = archived_rows(files, AIR_SERVICE, AIR_READINGS)
    rebuilt_rain = rebuild("list_rainfall_service", rain.merge_rain_state(rain.rain_state_rows(rain.typed_rain_rows(rain_rows))))
    rebuilt_air = rebuild("daily_average_air_quality", air.merge_air_state(air.air_state_rows(air_rows)))
    live_rain = rain.keyed_rain(read_landed(spark, source_dir, "rain_readings"))
    live_air = air.keyed_air(read_landed(spark, source_dir, "air_readings"))
    rain_day = F.regexp_replace(F.to_date("data_clct_tm").cast("string"), "-", "")
    return restored_share("rain", live_rain, rebuilt_rain, rain.RAIN_KEY, rain_day).unionByName(
        restored_share("air", live_air, rebuilt_air, air.AIR_KEY, F.col("msrmt_dt"))
    )
