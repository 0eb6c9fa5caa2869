"""Rain gauges: the keyed ten-minute table and the district marts.

Flow: landed gauge rows -> validated, typed rows -> keyed table on
(gauge, minute), upserted in feed order -> staging -> one reading per district
-> rain fact with levels, gauge dimension.

The district pick ranks a missing amount above every number, as the published
fact does; ``corrected=True`` ranks it below every number instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.bands import rain_level
from urbanpulse.functions.parsing import is_blank, ntz_literal, nullif_empty, parse_decimal, parse_minute
from urbanpulse.lake import Lake
from urbanpulse.operators.joins import lookup_join
from urbanpulse.operators.keyed import dealt_by_key, overwrite_partitions, touched_values, upsert_state
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.schemas import RAIN_TABLE, RAIN_TABLE_STORED
from urbanpulse.sources.raw import read_landed

RAIN_KEY = ["rf_cd", "data_clct_tm"]
RAIN_VALUES = ["rf_nm", "gu_cd", "gu_nm", "rn_10m"]
FEED_ORDER = ["loaded_at", "load_id", "line_no"]
STATE_ORDER = ["updated_at", "_load_id", "_line_no"]


# ---------------------------------------------------------------- ingestion

def rain_rejection(raw: DataFrame) -> F.Column:
    """Why ingestion drops a landed row, or NULL when it keeps it."""
    return F.when(is_blank("rf_cd"), "empty_gauge").when(
        parse_minute("data_clct_tm").isNull(), "bad_time"
    )


def typed_rain_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that pass validation, typed; feed-order columns kept."""
    return raw.where(rain_rejection(raw).isNull()).select(
        "load_id",
        "line_no",
        "loaded_at",
        F.col("rf_cd").cast("int").alias("rf_cd"),
        "rf_nm",
        nullif_empty("gu_cd").cast("int").alias("gu_cd"),
        "gu_nm",
        parse_decimal("rn_10m", 6, 2).alias("rn_10m"),
        parse_minute("data_clct_tm").alias("data_clct_tm"),
    )


def rain_state_rows(typed: DataFrame) -> DataFrame:
    """Typed rows in the stored layout of the keyed table, before merging."""
    return typed.select(
        *RAIN_KEY,
        *RAIN_VALUES,
        F.col("loaded_at").alias("created_at"),
        F.col("loaded_at").alias("updated_at"),
        F.col("load_id").alias("_load_id"),
        F.col("line_no").alias("_line_no"),
    )


def merge_rain_state(rows: DataFrame) -> DataFrame:
    """One row per (gauge, minute): last row's values, first row's load time."""
    merged = upsert_state(rows, RAIN_KEY, STATE_ORDER, RAIN_VALUES, first_seen="created_at")
    return merged.withColumn("day", F.to_date("data_clct_tm")).select(
        *[f.name for f in RAIN_TABLE_STORED.fields]
    )


def keyed_rain(raw: DataFrame) -> DataFrame:
    """The keyed rain table that loading all of ``raw`` into an empty table gives."""
    rows = dealt_by_key(typed_rain_rows(raw), RAIN_KEY, raw.count())
    return merge_rain_state(rain_state_rows(rows)).select(*RAIN_TABLE.fieldNames())


def merge_rain_batch(lake: Lake, raw_batch: DataFrame) -> list:
    """Upsert landed rows into the persisted keyed rain table, partitioned by day.

    Only the days the batch touches are read and rewritten; they are
    returned.  An empty batch changes nothing.
    """
    batch = rain_state_rows(typed_rain_rows(raw_batch)).withColumn("day", F.to_date("data_clct_tm"))
    rows_of = touched_values(batch, "day")
    days = list(rows_of)
    path = lake.path("raw", "list_rainfall_service")
    if days:
        existing = lake.read("raw", "list_rainfall_service", RAIN_TABLE_STORED)
        rows, count = batch.drop("day"), sum(rows_of.values())
        if existing is not None:
            touched = existing.where(F.col("day").isin(days)).drop("day")
            rows, count = rows.unionByName(touched), count + touched.count()
        overwrite_partitions(merge_rain_state(dealt_by_key(rows, RAIN_KEY, count)), path, "day")
    return days


def upsert_rain(lake: Lake, raw_batch: DataFrame) -> DataFrame:
    """Upsert landed rows into the persisted keyed rain table; returns the table."""
    merge_rain_batch(lake, raw_batch)
    return rain_table(lake)


def refreshed_district_pick(lake: Lake, previous: DataFrame | None, touched_days: list) -> DataFrame:
    """The district pick after a batch, reading only the partitions that can hold it.

    Every district's pick before the batch is at or after the oldest picked
    minute, and a batch only adds rows on the days it touched, so those
    partitions hold every new pick.  A correction can move a district's rows
    to another one: if a district then has no rows in scope, or only on a
    touched day before the days read in full, the pick is recomputed over the
    whole table.
    """
    stored = lake.read("raw", "list_rainfall_service", RAIN_TABLE_STORED)
    if stored is None:
        return int_rainfall(stg_rainfall(rain_table(lake)))
    whole = stg_rainfall(stored.select(*RAIN_TABLE.fieldNames()))
    if previous is None:
        return int_rainfall(whole)
    oldest = previous.agg(F.min(F.to_date("data_clct_tm"))).first()[0]
    if oldest is None:
        return int_rainfall(whole)
    scope = stored.where((F.col("day") >= F.lit(oldest)) | F.col("day").isin(touched_days))
    picked = int_rainfall(stg_rainfall(scope.select(*RAIN_TABLE.fieldNames()))).persist()
    before = previous.select("gu_cd").distinct()
    after = picked.select(F.col("gu_cd").alias("_gu_cd"))
    lost = before.join(after, before["gu_cd"].eqNullSafe(after["_gu_cd"]), "left_anti")
    outside = picked.where(F.to_date("data_clct_tm") < F.lit(oldest))
    if lost.isEmpty() and outside.isEmpty():
        return picked
    picked.unpersist()
    return int_rainfall(whole)


def rain_table(lake: Lake) -> DataFrame:
    stored = lake.read("raw", "list_rainfall_service", RAIN_TABLE_STORED)
    if stored is None:
        return lake.spark.createDataFrame([], RAIN_TABLE)
    return stored.select(*RAIN_TABLE.fieldNames())


# ------------------------------------------------------------------- models

def stg_rainfall(table: DataFrame) -> DataFrame:
    return table.where(F.col("rf_cd").isNotNull() & F.col("data_clct_tm").isNotNull()).select(
        *RAIN_TABLE.fieldNames()
    )


def staging_view_sql(lake: Lake) -> str:
    """``stg_rainfall`` over the persisted keyed table, as text for a catalog view."""
    columns = ", ".join(RAIN_TABLE.fieldNames())
    table = lake.path("raw", "list_rainfall_service")
    return f"SELECT {columns} FROM parquet.`{table}` WHERE rf_cd IS NOT NULL AND data_clct_tm IS NOT NULL"


def district_pick_order(corrected: bool = False) -> list[F.Column]:
    """Newest minute, then the highest amount, then the lowest gauge code."""
    amount = F.col("rn_10m").desc_nulls_last() if corrected else F.col("rn_10m").desc_nulls_first()
    return [F.col("data_clct_tm").desc(), amount, F.col("rf_cd").asc()]


def int_rainfall(stg: DataFrame, corrected: bool = False) -> DataFrame:
    """One reading per district; rows without a district are ignored."""
    picked = top_per_group(stg.where(F.col("gu_cd").isNotNull()), ["gu_cd"], district_pick_order(corrected))
    return picked.select("rf_cd", "rf_nm", "gu_cd", "gu_nm", "rn_10m", "data_clct_tm", "updated_at")


def with_rain_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("rainfall_level", rain_level(F.col("rn_10m"))).withColumn(
        "rainfall_level_kr", rain_level(F.col("rn_10m"), korean=True)
    )


def fact_rainfall(int_df: DataFrame) -> DataFrame:
    return with_rain_levels(int_df).select(
        "rf_cd", "gu_cd", "rn_10m", "data_clct_tm", "rainfall_level", "rainfall_level_kr"
    )


def dim_rainfall(int_df: DataFrame) -> DataFrame:
    return int_df.select("rf_cd", "rf_nm", "gu_cd", "gu_nm").distinct()


def gauge_latest(table: DataFrame) -> DataFrame:
    """Each gauge's newest reading, districts or not."""
    return top_per_group(table, ["rf_cd"], [F.col("data_clct_tm").desc()]).select(
        "rf_cd", "rf_nm", "gu_cd", "gu_nm", "rn_10m", "data_clct_tm", "updated_at"
    )


def district_daily(stg: DataFrame) -> DataFrame:
    """Readings, wet readings, heaviest amount and gauges per district and day."""
    return (
        stg.where(F.col("gu_cd").isNotNull())
        .groupBy("gu_cd", F.to_date("data_clct_tm").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("rn_10m") > 0).alias("wet_readings"),
            F.max("rn_10m").alias("max_rn_10m"),
            F.count_distinct("rf_cd").alias("gauges"),
        )
    )


def district_map(fact: DataFrame, dim: DataFrame, districts: DataFrame) -> DataFrame:
    """The rain fact with names and the district's coordinates (exact name match).

    The district table is a small seed; it is broadcast after a size check.
    """
    named = fact.join(dim, ["rf_cd", "gu_cd"], "left")
    located = lookup_join(named, districts.select("gu_nm", "lat", "lng"), "gu_nm")
    return located.select(
        "rf_cd", "rf_nm", "gu_cd", "gu_nm", "rn_10m", "data_clct_tm", "rainfall_level", "lat", "lng"
    )


def corrections(raw: DataFrame) -> DataFrame:
    """Keys whose parsed amount changed between deliveries (NULL counts as a value)."""
    typed = typed_rain_rows(raw)
    order = [F.col(c) for c in FEED_ORDER]
    agg = typed.groupBy(*RAIN_KEY).agg(
        F.min("rn_10m").alias("_lowest"),
        F.max("rn_10m").alias("_highest"),
        F.count_if(F.col("rn_10m").isNull()).alias("_missing"),
        F.min(F.struct(*order, F.col("rn_10m"))).alias("_first"),
        F.max(F.struct(*order, F.col("rn_10m"))).alias("_last"),
        F.count_distinct("load_id").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    changed = (F.col("_lowest") < F.col("_highest")) | (F.col("_lowest").isNotNull() & (F.col("_missing") > 0))
    return agg.where(changed).select(
        *RAIN_KEY,
        F.col("_first.rn_10m").alias("first_rn_10m"),
        F.col("_last.rn_10m").alias("final_rn_10m"),
        "loads",
        "first_loaded_at",
        "last_loaded_at",
    )


BUCKET_SECONDS = 600


def possible_picks(typed: DataFrame, horizon: F.Column) -> DataFrame:
    """Versions of readings that can be their district's pick, each from ``valid_from`` until before ``valid_until``.

    A key's history is cut into versions valid from the poll that delivered
    them until the key's next change; most deliveries repeat what is known.  A
    version can only be a pick while nothing better has arrived for good, so its
    life is clipped at the first poll that delivered a later minute, or a better
    reading of the same minute, for the same district.  At any poll few are left
    besides the pick itself, however many gauges a district has.
    """
    # One version per key and poll time: the last row delivered at that time.
    versions = (
        typed.groupBy(*RAIN_KEY, "loaded_at")
        .agg(F.max(F.struct("load_id", "line_no", "gu_cd", "rn_10m")).alias("_v"))
        .select(*RAIN_KEY, F.col("loaded_at").alias("valid_from"), "_v.gu_cd", "_v.rn_10m")
    )
    by_key = Window.partitionBy(*RAIN_KEY).orderBy("valid_from")
    known = F.struct("gu_cd", "rn_10m")
    changes = versions.withColumn("_same", known.eqNullSafe(F.lag(known).over(by_key))).where(~F.col("_same")).drop("_same")
    versions = changes.withColumn("valid_to", F.lead("valid_from").over(by_key))

    # When a version that is never replaced arrived (NULL for the others).
    lasting_from = F.when(F.col("valid_to").isNull(), F.col("valid_from"))
    better = Window.partitionBy("gu_cd", "data_clct_tm").orderBy(*district_pick_order()[1:]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_district = versions.where(F.col("gu_cd").isNotNull()).withColumn("beaten_at", F.min(lasting_from).over(better))

    # One row per district and minute: bounded by the period, not by the number of rows.
    lasting = in_district.groupBy("gu_cd", "data_clct_tm").agg(F.min(lasting_from).alias("lasting_from"))
    newer = Window.partitionBy("gu_cd").orderBy(F.col("data_clct_tm").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overtaken = lasting.select(
        "gu_cd", "data_clct_tm", F.min("lasting_from").over(newer).alias("overtaken_at")
    )
    ends = [F.coalesce(end, horizon) for end in ("valid_to", "overtaken_at", "beaten_at")]
    return (
        in_district.join(overtaken, ["gu_cd", "data_clct_tm"], "left")
        .withColumn("valid_until", F.least(*ends))
        .where(F.col("valid_from") < F.col("valid_until"))
    )


def level_replay(raw: DataFrame) -> DataFrame:
    """The district rain fact as every poll would have published it.

    Set-based, with no loop over polls: the readings that can be picked are
    matched to poll times through ten-minute buckets (an equi-join), and the
    usual pick runs per (poll, district).
    """
    polls = raw.select(F.col("loaded_at").alias("as_of")).distinct()
    last_poll = polls.agg(F.max("as_of").alias("m")).first()["m"]
    if last_poll is None:
        return raw.sparkSession.createDataFrame([], REPLAY_SCHEMA)
    horizon = ntz_literal(last_poll) + F.expr("INTERVAL 1 MICROSECOND")

    # Clustered once on the key: the per-poll collapse and the window over each
    # key's history then share this one shuffle.
    alive = possible_picks(dealt_by_key(typed_rain_rows(raw), RAIN_KEY, raw.count()), horizon)
    spans = alive.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                bucket(F.col("valid_from")),
                bucket(F.col("valid_until") - F.expr("INTERVAL 1 MICROSECOND")),
            )
        ),
    )
    polled = polls.withColumn("bucket", bucket(F.col("as_of")))
    candidates = spans.join(polled, "bucket").where(
        (F.col("valid_from") <= F.col("as_of")) & (F.col("as_of") < F.col("valid_until"))
    )
    picks = (
        candidates.groupBy("as_of", "gu_cd")
        .agg(
            F.max(
                F.struct(
                    F.col("data_clct_tm"),
                    F.col("rn_10m").isNull().alias("no_amount"),
                    F.col("rn_10m"),
                    (-F.col("rf_cd").cast("long")).alias("neg_rf_cd"),
                    F.col("rf_cd"),
                )
            ).alias("_w")
        )
        .select("as_of", "gu_cd", "_w.rf_cd", "_w.rn_10m", "_w.data_clct_tm")
    )
    return with_rain_levels(picks)


EPOCH = "1970-01-01 00:00:00"


def bucket(c: F.Column) -> F.Column:
    """Ten-minute bucket number of a wall-clock timestamp (no time zone involved)."""
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)
    return F.floor(seconds / F.lit(BUCKET_SECONDS)).cast("long")


REPLAY_SCHEMA = "as_of timestamp_ntz, gu_cd int, rf_cd int, rn_10m decimal(6,2), data_clct_tm timestamp_ntz, rainfall_level string, rainfall_level_kr string"


# --------------------------------------------------------------------- jobs

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "rain_readings")


def load_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every landed rain row into the persisted keyed rain table."""
    return upsert_rain(Lake.for_source(spark, source_dir), _raw(spark, source_dir))


def rainfall_marts(spark: SparkSession, source_dir: str, corrected: bool = False) -> DataFrame:
    """Load, then publish int_rainfall, fact_rainfall and dim_rainfall as tables."""
    lake = Lake.for_source(spark, source_dir)
    table = upsert_rain(lake, _raw(spark, source_dir))
    suffix = "_corrected" if corrected else ""
    int_path = lake.path("intermediate", "int_rainfall" + suffix)
    int_rainfall(stg_rainfall(table), corrected).write.mode("overwrite").parquet(int_path)
    int_df = spark.read.parquet(int_path)
    fact_path = lake.path("marts", "fact_rainfall" + suffix)
    fact_rainfall(int_df).write.mode("overwrite").parquet(fact_path)
    dim_rainfall(int_df).write.mode("overwrite").parquet(lake.path("marts", "dim_rainfall" + suffix))
    return spark.read.parquet(fact_path)


def rainfall_marts_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return rainfall_marts(spark, source_dir, corrected=True)


def staged_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_rainfall(keyed_rain(_raw(spark, source_dir)))


def district_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return int_rainfall(staged_rainfall(spark, source_dir))


def winning_gauges(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_rainfall(district_rainfall(spark, source_dir))


def rainfall_district_map(spark: SparkSession, source_dir: str) -> DataFrame:
    int_df = district_rainfall(spark, source_dir)
    districts = read_landed(spark, source_dir, "district_locations")
    return district_map(fact_rainfall(int_df), dim_rainfall(int_df), districts)


def gauge_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    return gauge_latest(keyed_rain(_raw(spark, source_dir)))


def rain_district_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_daily(staged_rainfall(spark, source_dir))


def rain_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrections(_raw(spark, source_dir))


def rainfall_level_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_replay(_raw(spark, source_dir))


def gauge_daily(stg: DataFrame) -> DataFrame:
    """Per gauge and day: readings, wet readings, total and heaviest ten-minute rain.

    The total adds positive amounts only; negative amounts are sensor errors.
    """
    amount = F.col("rn_10m")
    return stg.groupBy("rf_cd", F.to_date("data_clct_tm").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(amount > 0).alias("wet_readings"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0).cast("decimal(16,2)")).alias("total_rn_10m"),
        F.max(amount).alias("max_rn_10m"),
    )


def gauge_rain_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return gauge_daily(staged_rainfall(spark, source_dir))


DRY_GAP = dt.timedelta(hours=6)


def joined_events(events: DataFrame, within: list[str], dry_gap: dt.timedelta) -> DataFrame:
    """Events of one gauge that start at most ``dry_gap`` after the one before, joined inside each ``within`` group."""
    in_order = Window.partitionBy(*within).orderBy("started_at")
    dry_before = F.col("started_at") > F.lag("ended_at").over(in_order) + F.lit(dry_gap)
    numbered = events.withColumn("_dry", dry_before).withColumn("_event", F.count_if("_dry").over(in_order))
    return numbered.groupBy(*within, "_event").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("wet_readings").alias("wet_readings"),
        F.sum("total_mm").cast("decimal(16,2)").alias("total_mm"),
        F.max("max_rn_10m").alias("max_rn_10m"),
        F.min_by("peak_at", F.struct(-F.col("max_rn_10m"), F.col("peak_at"))).alias("peak_at"),
    ).drop("_event")


def rain_events(table: DataFrame, dry_gap: dt.timedelta = DRY_GAP) -> DataFrame:
    """Each gauge's wet spells: a dry time longer than ``dry_gap`` ends one.

    Readings are joined within each day first, so a gauge with a large share of
    all rows is spread over tasks and only its few daily spells meet in one.
    """
    at, amount = F.col("data_clct_tm"), F.col("rn_10m")
    readings = table.where(amount > 0).select(
        "rf_cd", F.to_date(at).alias("day"), at.alias("started_at"), at.alias("ended_at"),
        F.lit(1).cast("long").alias("wet_readings"), amount.alias("total_mm"), amount.alias("max_rn_10m"), at.alias("peak_at"),
    )
    return joined_events(joined_events(readings, ["rf_cd", "day"], dry_gap), ["rf_cd"], dry_gap)


def gauge_rain_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return rain_events(keyed_rain(_raw(spark, source_dir)))
