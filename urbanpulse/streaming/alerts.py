"""Flood alerts: a gauge's rain within one hour reaches a threshold.

The stream reads polls in the order they were loaded, all rows of a load time in
one micro-batch.  A batch may hold many load times: every total is followed
through all of them, so the alerts don't depend on where batches end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.lake import Lake, StepTable
from urbanpulse.operators.joins import broadcast_if_small
from urbanpulse.plans import rain
from urbanpulse.schemas import RAIN_READINGS, RAIN_TABLE_STORED
from urbanpulse.streaming.sensors import _file_stream, _start

THRESHOLD_MM = 15
HOUR = dt.timedelta(hours=1)
ALERTS = "rf_cd int, data_clct_tm timestamp_ntz, alerted_at timestamp_ntz, total_mm decimal(16,2)"


def rain_amount() -> Column:
    """The reading's amount; a missing or negative one counts as no rain."""
    return F.greatest(F.coalesce("rn_10m", F.lit(0)), F.lit(0)).cast("decimal(16,2)")


def heavy_hours(rows: DataFrame, threshold: float) -> DataFrame:
    """Gauges and hours of the clock whose readings can add to an hour total of ``threshold``.

    The hour up to a reading lies within two hours of the clock.  All amounts
    that were delivered for these, corrected and repeated ones included, add up
    to at least its total at any time.
    """
    hour = F.date_trunc("hour", "data_clct_tm")
    reached = (
        rows.select("rf_cd", F.explode(F.array(hour, hour + F.lit(HOUR))).alias("hour"), rain_amount().alias("amount"))
        .groupBy("rf_cd", "hour").agg(F.sum("amount").alias("amount"))
        .where(F.col("amount") >= threshold)
    )
    return reached.select("rf_cd", F.explode(F.array("hour", F.col("hour") - F.lit(HOUR))).alias("hour")).distinct()


def amount_changes(typed: DataFrame, state: DataFrame) -> DataFrame:
    """How each load time changed the positive amount of each reading.

    ``state`` holds the keyed rows from before; they count as one change each,
    not ``fresh``.  ``first_at`` is when the reading was first loaded.
    """
    loads = typed.groupBy(*rain.RAIN_KEY, F.col("loaded_at").alias("at")).agg(
        F.max(F.struct("load_id", "line_no", "rn_10m"))["rn_10m"].alias("rn_10m")
    ).select("*", F.col("at").alias("first_at"), F.lit(True).alias("fresh"))
    before = state.select(
        *rain.RAIN_KEY, F.col("updated_at").alias("at"), "rn_10m", F.col("created_at").alias("first_at"), F.lit(False).alias("fresh")
    )
    reading = Window.partitionBy(*rain.RAIN_KEY)
    return loads.unionByName(before).withColumn("amount", rain_amount()).select(
        *rain.RAIN_KEY, "at", "fresh", F.min("first_at").over(reading).alias("first_at"),
        (F.col("amount") - F.coalesce(F.lag("amount").over(reading.orderBy("at")), F.lit(0))).alias("change"),
    )


def raised_alerts(raw: DataFrame, state: DataFrame, threshold: float = THRESHOLD_MM) -> DataFrame:
    """Readings whose hour total is at least ``threshold`` after some load time of ``raw``, with the first such time.

    Readings meet the changes of the hour before them through hours of the clock
    (an equi-join), so a gauge's long history never comes together.  Hours too
    dry for an alert are left out first: one narrow sum finds them, and few
    rows are then left to sort and join.
    """
    hour = F.date_trunc("hour", "data_clct_tm")
    typed = rain.typed_rain_rows(raw)
    amounts = [*rain.RAIN_KEY, "rn_10m"]
    heavy = broadcast_if_small(heavy_hours(typed.select(*amounts).unionByName(state.select(*amounts)), threshold).checkpoint())
    typed, state = (rows.withColumn("hour", hour).join(heavy, ["rf_cd", "hour"], "left_semi") for rows in (typed, state))
    changes = amount_changes(typed, state).checkpoint()
    readings = changes.select(*rain.RAIN_KEY, "first_at", hour.alias("hour")).distinct()
    # A load that changes no amount can raise an alert only for a reading that is new with it.
    near = changes.where((F.col("change") != 0) | (F.col("at") == F.col("first_at"))).select(
        "rf_cd", F.col("data_clct_tm").alias("changed_tm"), "at", "fresh", "change",
        F.explode(F.array(hour, hour + F.lit(HOUR))).alias("hour"),
    )
    reading = [*rain.RAIN_KEY, "first_at"]
    steps = readings.join(near, ["rf_cd", "hour"]).where(
        (F.col("changed_tm") <= F.col("data_clct_tm")) & (F.col("changed_tm") > F.col("data_clct_tm") - F.lit(HOUR))
    ).groupBy(*reading, "at").agg(F.sum("change").alias("change"), F.max("fresh").alias("fresh"))
    so_far = F.sum("change").over(Window.partitionBy(*reading).orderBy("at"))
    reached = steps.withColumn("total", so_far).where(
        F.col("fresh") & (F.col("at") >= F.col("first_at")) & (F.col("total") >= threshold)
    )
    return reached.groupBy(*rain.RAIN_KEY).agg(
        F.min("at").alias("alerted_at"), F.min_by("total", "at").cast("decimal(16,2)").alias("total_mm")
    )


def alert_steps(lake: Lake, checkpoint: str) -> StepTable:
    return StepTable(lake, "rain_alerts", checkpoint, ALERTS)


def rain_alerts(lake: Lake, checkpoint: str) -> DataFrame:
    """Every alert that the stream with this checkpoint has raised."""
    return alert_steps(lake, checkpoint).read_all()


def apply_polls(lake: Lake, checkpoint: str, raw: DataFrame, batch_id: int, threshold: float) -> None:
    """Append the batch's new alerts, then merge its rows into the keyed table.

    A batch that is repeated after a stop finds its alerts written and only
    merges again, which changes nothing if the rows are there.
    """
    steps = alert_steps(lake, checkpoint)
    if batch_id not in steps.complete_steps():
        raised = raised_alerts(raw, nearby_state(lake, raw), threshold)
        steps.write(raised.join(steps.read_all().select(*rain.RAIN_KEY), rain.RAIN_KEY, "left_anti"), batch_id)
    rain.merge_rain_batch(lake, raw)


def nearby_state(lake: Lake, raw: DataFrame) -> DataFrame:
    """Keyed rows on the days that ``raw`` touches and on the days beside them; other partitions aren't read."""
    stored = lake.read("raw", "list_rainfall_service", RAIN_TABLE_STORED)
    if stored is None:
        return lake.spark.createDataFrame([], RAIN_TABLE_STORED)
    touched = rain.typed_rain_rows(raw).select(F.to_date("data_clct_tm").alias("day")).distinct().collect()
    days = {row.day + dt.timedelta(days=n) for row in touched for n in (-1, 0, 1)}
    return stored.where(F.col("day").isin(sorted(days)))


def rain_alert_stream(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    threshold: float = THRESHOLD_MM,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Raise an alert once for every reading whose gauge had ``threshold`` mm within the hour up to it.

    Later corrections neither withdraw nor change an alert; late readings can
    raise one for a past time.  ``lake`` keeps the stream's own keyed table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_polls(lake, checkpoint, batch, batch_id, threshold)

    return _start(_file_stream(spark, landing, RAIN_READINGS, max_files_per_trigger), apply, checkpoint,
                  available_now, processing_time)
