"""One table of traffic, parking, payments and nearby rain per area and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.parsing import nullif_empty
from urbanpulse.plans.gauges import hourly_means
from urbanpulse.plans.rain import keyed_rain
from urbanpulse.plans.seeds import seed_city_areas
from urbanpulse.schemas import PANEL_SECTION
from urbanpulse.sources import responses
from urbanpulse.sources.raw import read_landed

READINGS_AN_HOUR = 6


def total(values: Column) -> Column:
    """Sum of an array's values that are not NULL; 0 when there are none."""
    known = F.filter(values, lambda v: v.isNotNull())
    return F.coalesce(F.aggregate(known, F.lit(0.0), lambda a, v: a + v.cast("double")), F.lit(0.0))


def known_values(values: Column) -> Column:
    return F.coalesce(F.size(F.filter(values, lambda v: v.isNotNull())), F.lit(0))


def document_sums(docs: DataFrame) -> DataFrame:
    """Per area and load time, sums over the elements of its newest document.

    Bodies are reduced to a few numbers where they are read; only those are shuffled.
    """
    sections = responses.accepted_documents(docs).select(
        "doc_id", "area_name", "fetched_at", F.from_json("body", PANEL_SECTION)["CITYDATA"].alias("j")
    )
    speeds = F.transform("j.ROAD_TRAFFIC_STTS.ROAD_TRAFFIC_STTS", lambda e: nullif_empty(e["SPD"]).cast("decimal(18,6)"))
    lots = F.transform("j.PRK_STTS", lambda e: F.struct(
        nullif_empty(e["CUR_PRK_CNT"]).cast("int").alias("free"), e["CPCTY"].cast("int").alias("capacity")
    ))
    payments = F.transform("j.LIVE_CMRCL_STTS.CMRCL_RSB", lambda e: e["RSB_SH_PAYMENT_CNT"].cast("int"))
    arrays = sections.select("doc_id", "area_name", "fetched_at", speeds.alias("speeds"), payments.alias("payments"),
                             F.filter(lots, lambda lot: lot["free"].isNotNull() & (lot["capacity"] > 0)).alias("lots"))
    sums = F.struct(
        total(F.col("speeds")).alias("speed"), known_values(F.col("speeds")).alias("speeds"),
        total(F.col("lots.free")).alias("free"), total(F.col("lots.capacity")).alias("capacity"),
        total(F.col("payments")).alias("payments"), (known_values(F.col("payments")) > 0).cast("int").alias("paid"),
    )
    newest = arrays.groupBy("area_name", "fetched_at").agg(F.max_by(sums, "doc_id").alias("s"))
    return newest.select("area_name", "fetched_at", "s.*")


def nearest_district(districts: Sequence[Row]) -> Column:
    """Name of the district nearest to (``latitude``, ``longitude``) on a sphere; the lower name of equally near ones."""
    if not districts:
        return F.lit(None).cast("string")
    lat, lng = F.radians("latitude"), F.radians("longitude")

    def apart(district: Row) -> Column:
        to_lat, to_lng = F.radians(F.lit(district.lat)), F.radians(F.lit(district.lng))
        half_chord = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((to_lng - lng) / 2), 2)
        return F.struct(half_chord.alias("apart"), F.lit(district.gu_nm).alias("gu_nm"))

    return F.array_min(F.array(*[apart(d) for d in districts]))["gu_nm"]


def hourly_panel(docs: DataFrame, areas: DataFrame, districts: Sequence[Row], rain_table: DataFrame) -> DataFrame:
    """One row per area and hour with a document.

    ``districts`` are the city's few districts (name and position).  ``free_share``
    is free over all spaces, ``payments`` the mean of a document, ``rain_mm`` the
    hour's rain of the nearest district; measures without values are NULL.
    """
    hourly = document_sums(docs).groupBy("area_name", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("mean_speed_kmh"),
        F.try_divide(F.sum("free"), F.sum("capacity")).alias("free_share"),
        F.try_divide(F.sum("payments"), F.sum("paid")).alias("payments"),
    )
    placed = areas.select("area_name", nearest_district(districts).alias("gu_nm"))
    rain = hourly_means(rain_table, "gu_nm").select("gu_nm", "hour", (READINGS_AN_HOUR * F.col("amount")).alias("rain_mm"))
    return hourly.join(placed, "area_name", "left").join(rain, ["gu_nm", "hour"], "left").select(
        "area_name", "hour", "documents", "mean_speed_kmh", "free_share", "payments", "gu_nm", "rain_mm"
    )


def area_hourly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic, parking, payments and nearby rain per area and hour, to analyse what moves the city."""
    return hourly_panel(
        read_landed(spark, source_dir, "city_docs"),
        seed_city_areas(spark, source_dir),
        read_landed(spark, source_dir, "district_locations").collect(),
        keyed_rain(read_landed(spark, source_dir, "rain_readings")),
    )
