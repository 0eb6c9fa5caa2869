"""Checks of rain gauges against the other gauges of their district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.plans.rain import keyed_rain
from urbanpulse.sources.raw import read_landed


def hourly_means(table: DataFrame, *keys: str) -> DataFrame:
    """Mean ten-minute rain (``amount``) per ``keys`` and hour; missing keys and missing or negative amounts are left out."""
    amount = F.col("rn_10m")
    return table.dropna(subset=list(keys)).where(amount >= 0).groupBy(
        *keys, F.date_trunc("hour", "data_clct_tm").alias("hour")
    ).agg((F.sum(amount).cast("double") / F.count(amount)).alias("amount"))


def fault_signs(table: DataFrame) -> DataFrame:
    """How each gauge's hours agree with those of its neighbours, the other gauges of its district.

    ``dry_alone`` and ``wet_alone`` count the hours in which it says the opposite
    of all its neighbours.  ``catch_ratio`` is its rain over its neighbours' mean
    rain, NULL where they had none.  Hours without neighbours don't count.  The
    readings of an hour become one row before gauges meet, so a gauge with many
    readings costs no more than others.
    """
    district_hour = Window.partitionBy("gu_cd", "hour")
    wet = F.col("amount") > 0
    compared = hourly_means(table, "rf_cd", "gu_cd").select(
        "rf_cd", "gu_cd", "amount", wet.alias("wet"),
        (F.count("amount").over(district_hour) - 1).alias("others"),
        (F.count_if(wet).over(district_hour) - wet.cast("long")).alias("wet_others"),
        (F.sum("amount").over(district_hour) - F.col("amount")).alias("others_amount"),
    ).where(F.col("others") > 0)
    # Dry neighbours had exactly 0, which a difference of sums may miss.
    neighbours = F.when(F.col("wet_others") > 0, F.col("others_amount") / F.col("others")).otherwise(F.lit(0.0))
    return compared.groupBy("rf_cd", "gu_cd").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(~F.col("wet") & (F.col("wet_others") == F.col("others"))).alias("dry_alone"),
        F.count_if(F.col("wet") & (F.col("wet_others") == 0)).alias("wet_alone"),
        F.try_divide(F.sum("amount"), F.sum(neighbours)).alias("catch_ratio"),
    )


def gauge_fault_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gauges that disagree with their neighbours, since one gauge can decide its district's published rain."""
    return fault_signs(keyed_rain(read_landed(spark, source_dir, "rain_readings")))
