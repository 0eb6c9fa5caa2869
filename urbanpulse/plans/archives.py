"""Raw JSON archives of the sensor feeds and of the quarterly sales extracts.

The responses are rebuilt from their landed rows and pages.  For every object
key the one response that stays is chosen on narrow columns first; only its
rows are then brought together, as they make one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.plans.city import landing_root
from urbanpulse.sources import landing, quarter_pages
from urbanpulse.sources.raw import read_landed
from urbanpulse.sources.records import records_at

SENSOR_FOLDER = "weather"
RAIN_SERVICE = "ListRainfallService"
AIR_SERVICE = "DailyAverageAirQuality"
LOAD_COLUMNS = ["load_id", "line_no", "loaded_at"]


def day_before(at: Column) -> Column:
    """Midnight of the day before as ``yyyyMMddHHmm``."""
    return F.concat(F.regexp_replace(F.date_sub(F.to_date(at), 1).cast("string"), "-", ""), F.lit("0000"))


def sensor_entries(rows: DataFrame, service: str, target: Column | None = None) -> DataFrame:
    """One (object_key, row_count, content) per key; the response loaded last, then of the highest id, stays.

    ``target`` is the period that a response covers, as a stamp made from ``loaded_at``; by default its load time.
    """
    load = ["loaded_at", "load_id"]
    key = landing.feed_object_key(F.col("loaded_at"), SENSOR_FOLDER, service, target)
    kept = rows.groupBy(key).agg(F.max(F.struct(*load)).alias("_load")).select("_load.*")
    record = F.struct(*[F.col(c).alias(c.upper()) for c in rows.columns if c not in LOAD_COLUMNS])
    # Dealt by response once: the join and both aggregates then need no other shuffle.
    lines = (
        rows.repartition(*load).join(kept, load, "left_semi")
        .groupBy(*load, "line_no").agg(F.min(record).alias("record"))
        .groupBy(*load).agg(F.sort_array(F.collect_list(F.struct("line_no", "record"))).alias("lines"))
    )
    document = F.struct(F.struct(F.col("lines.record").alias("row")).alias(service))
    return lines.select(
        key.alias("object_key"), F.size("lines").cast("long").alias("row_count"),
        F.to_json(document, {"ignoreNullFields": "false"}).alias("content"),
    )


def quarter_object_key(quarter: Column) -> Column:
    return F.concat(
        F.lit("one-off/market/"), F.substring(quarter, 1, 4), F.lit("_"), F.substring(quarter, 5, 1),
        F.lit(f"Q_{quarter_pages.SERVICE}.json"),
    )


def extract_entries(pages: DataFrame) -> DataFrame:
    """One (object_key, extract_id, record_count, content) per quarter: its extract fetched last, then of the highest id.

    An extract's quarter is that of its first record; extracts without one are left out.
    """
    records = records_at(F.col("doc"), f"{quarter_pages.SERVICE}.row")
    read = quarter_pages.contributing_pages(pages).select("extract_id", "start_index", "fetched_at", records.alias("records"))
    with_records = F.when(F.size("records") > 0, F.col("start_index"))
    first = F.try_variant_get(F.get("records", F.lit(0)), "$.STDR_YYQU_CD", "string")
    extracts = read.groupBy("extract_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.min_by(first, with_records).alias("quarter")
    )
    kept = (
        extracts.where(F.col("quarter").rlike("^[0-9]{5}$"))
        .groupBy(quarter_object_key(F.col("quarter")).alias("object_key"))
        .agg(F.max(F.struct("fetched_at", "extract_id")).alias("_kept"))
        .select("object_key", F.col("_kept.extract_id").alias("extract_id"))
    )
    texts = read.where(F.size("records") > 0).select(
        "extract_id", "start_index", F.size("records").alias("n"), F.to_json("records").alias("text")
    )
    inner = F.expr("substring(text, 2, char_length(text) - 2)")  # the page's records without the array's brackets
    return texts.join(kept, "extract_id").groupBy("object_key", "extract_id").agg(
        F.sum("n").alias("record_count"), F.sort_array(F.collect_list(F.struct("start_index", inner.alias("text")))).alias("pages")
    ).select(
        "object_key", "extract_id", "record_count",
        F.concat(F.lit("["), F.array_join("pages.text", ","), F.lit("]")).alias("content"),
    )


# --------------------------------------------------------------------- jobs

def archive_sensor_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every rain and air response as a raw JSON file under the landing root; returns what was written."""
    rain = sensor_entries(read_landed(spark, source_dir, "rain_readings"), RAIN_SERVICE)
    air = sensor_entries(read_landed(spark, source_dir, "air_readings"), AIR_SERVICE, day_before(F.col("loaded_at")))
    entries = rain.unionByName(air)
    landing.archive(entries.select("object_key", "content"), landing_root(spark, source_dir, "sensors"))
    return entries


def archive_quarter_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every quarter's sales extract as one raw JSON array under the landing root; returns what was written."""
    entries = extract_entries(read_landed(spark, source_dir, "quarter_pages"))
    landing.archive(entries.select("object_key", "content"), landing_root(spark, source_dir, "quarters"))
    return entries
