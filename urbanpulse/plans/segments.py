"""Trade areas grouped by when and to whom they sell."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.lake import Lake
from urbanpulse.plans.quarter import BREAKDOWNS, staged_market_quarter

SEGMENTS = 5
MAX_STEPS = 300
STARTS = 20


def area_profiles(stg: DataFrame) -> DataFrame:
    """Per trade area: total sales and the shares of its hour bands and age bands, 12 numbers.

    Areas without sales in either breakdown are left out.
    """
    bands = [BREAKDOWNS["hour"], BREAKDOWNS["age"]]
    sums = stg.where(F.col("trdar_cd").isNotNull()).groupBy("trdar_cd").agg(
        F.coalesce(F.sum("thsmon_selng_amt"), F.lit(0)).cast("long").alias("sales_amt"),
        *[F.coalesce(F.sum(f"{b}_selng_amt"), F.lit(0)).alias(b) for group in bands for b in group],
    )
    totals = [sum((F.col(b) for b in group), F.lit(0)) for group in bands]
    shares = [F.try_divide(F.col(b).cast("double"), total) for group, total in zip(bands, totals) for b in group]
    return sums.where((totals[0] > 0) & (totals[1] > 0)).select("trdar_cd", "sales_amt", F.array(*shares).alias("profile"))


def profile_segments(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """A k-means segment for every different profile; ``areas`` says how many trade areas share it.

    With up to ``k`` profiles, each is a segment.  Starts are tried until one
    ends with no empty segment.
    """
    if profiles.limit(k + 1).count() <= k:
        return profiles.withColumn("segment", F.row_number().over(Window.orderBy("profile")) - 1)
    points = profiles.withColumn("_point", array_to_vector("profile"))
    for seed in range(STARTS):
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_STEPS, tol=0.0, initMode="random" if seed else "k-means||",
            featuresCol="_point", predictionCol="segment", weightCol="areas",
        ).fit(points)
        found = model.transform(points).drop("_point")
        if found.select("segment").distinct().count() == k:
            return found
    raise RuntimeError(f"no start of {STARTS} gave {k} segments with areas in each; ask for fewer")


def trade_area_segments(spark: SparkSession, source_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Publish each trade area's segment, and each segment's mean profile and number of areas; returns the areas."""
    lake = Lake.for_source(spark, source_dir)
    area_profiles(staged_market_quarter(spark, source_dir)).write.mode("overwrite").parquet(
        lake.path("intermediate", "trade_area_profiles")
    )
    areas = spark.read.parquet(lake.path("intermediate", "trade_area_profiles"))
    segments = profile_segments(areas.groupBy("profile").agg(F.count(F.lit(1)).alias("areas")), k)
    areas.join(segments, "profile").select("trdar_cd", "segment", "sales_amt", "profile").write.mode("overwrite").parquet(
        lake.path("marts", "trade_area_segments")
    )
    placed = spark.read.parquet(lake.path("marts", "trade_area_segments"))
    means = F.array(*[F.avg(F.col("profile")[i]) for i in range(len(BREAKDOWNS["hour"] + BREAKDOWNS["age"]))])
    placed.groupBy("segment").agg(F.count(F.lit(1)).alias("areas"), means.alias("mean_profile")).write.mode("overwrite").parquet(
        lake.path("marts", "trade_area_segment_profiles")
    )
    return placed.drop("profile")
