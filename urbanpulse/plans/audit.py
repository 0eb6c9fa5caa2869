"""Audits of the landed sensor rows: what ingestion drops, and what breaks declared sizes.

Both are narrow projections of the landed tables followed by a filter, so
they run in the scan's stage; the only shuffle removes rows landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.plans.air import POLLUTANTS, air_rejection
from urbanpulse.plans.rain import rain_rejection
from urbanpulse.sources.raw import read_landed

INT32_MAX = 2**31 - 1
INT32_MIN = -(2**31)

# Declared text lengths (characters) of the keyed tables.
AIR_TEXT_LIMITS = {"msrmt_dt": 8, "msrstn_nm": 50}
RAIN_TEXT_LIMITS = {"rf_nm": 50, "gu_nm": 20}
RAIN_AMOUNT = (6, 2)


def _key_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def rejected_rows(air: DataFrame, rain: DataFrame) -> DataFrame:
    """Landed rows ingestion drops, with the first rule each one broke."""
    air_bad = air.select(
        F.lit("air").alias("feed"), "load_id", "line_no",
        air_rejection(air).alias("reason"), _key_text("msrmt_dt", "msrstn_nm").alias("raw_key"),
    )
    rain_bad = rain.select(
        F.lit("rain").alias("feed"), "load_id", "line_no",
        rain_rejection(rain).alias("reason"), _key_text("rf_cd", "data_clct_tm").alias("raw_key"),
    )
    return (
        air_bad.unionByName(rain_bad)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["feed", "load_id", "line_no"])
    )


def overflows_decimal(c: Column, precision: int, scale: int) -> Column:
    """A parseable number that does not fit ``decimal(precision, scale)`` after rounding."""
    wide = c.try_cast("decimal(38,18)")
    unfit = wide.isNotNull() & wide.try_cast(f"decimal({precision},{scale})").isNull()
    # More digits than the widest decimal holds: still a number, and too large.
    return unfit | (wide.isNull() & F.coalesce(F.abs(c.try_cast("double")) >= 10 ** (precision - scale), F.lit(False)) & ~F.isnan(c.try_cast("double")))


def overflows_int32(c: Column) -> Column:
    """Non-empty text that is not an integer within the 32-bit range."""
    whole = c.try_cast("decimal(38,0)")
    nonempty = c.isNotNull() & (c != "")
    return nonempty & (whole.isNull() | (whole > INT32_MAX) | (whole < INT32_MIN))


def _violations(df: DataFrame, feed: str, checks: dict[str, Column]) -> DataFrame:
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), bad.alias("bad"))
            for name, bad in checks.items()
        ]
    )
    return (
        df.select(F.lit(feed).alias("feed"), "load_id", "line_no", F.explode(cells).alias("cell"))
        .where(F.col("cell.bad"))
        .select("feed", "load_id", "line_no", "cell.column_name", "cell.value")
    )


def declared_limit_violations(air: DataFrame, rain: DataFrame) -> DataFrame:
    """Kept landed values that would not fit the declared column sizes."""
    air_checks = {c: F.length(c) > n for c, n in AIR_TEXT_LIMITS.items()}
    air_checks.update({c: overflows_decimal(F.col(c), p, s) for c, (p, s) in POLLUTANTS.items()})
    rain_checks = {c: F.length(c) > n for c, n in RAIN_TEXT_LIMITS.items()}
    rain_checks["rn_10m"] = overflows_decimal(F.col("rn_10m"), *RAIN_AMOUNT)
    rain_checks["rf_cd"] = overflows_int32(F.col("rf_cd"))
    rain_checks["gu_cd"] = overflows_int32(F.col("gu_cd"))
    kept_air = air.where(air_rejection(air).isNull())
    kept_rain = rain.where(rain_rejection(rain).isNull())
    return (
        _violations(kept_air, "air", air_checks)
        .unionByName(_violations(kept_rain, "rain", rain_checks))
        .dropDuplicates(["feed", "load_id", "line_no", "column_name"])
    )


# --------------------------------------------------------------------- jobs

def rejected_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_rows(read_landed(spark, source_dir, "air_readings"), read_landed(spark, source_dir, "rain_readings"))


def check_declared_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return declared_limit_violations(
        read_landed(spark, source_dir, "air_readings"), read_landed(spark, source_dir, "rain_readings")
    )
