"""Scheduled feed runs: which of them loaded nothing.

Runs are numbered along their feed's schedule, leaving out its daily pause.
A gap is then a jump in the numbers of the runs that did load, so no calendar
of runs is built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.plans.city import snapshots
from urbanpulse.sources.raw import read_landed

DAY_MINUTES = 24 * 60
FIRST_DAY = "1970-01-01"


@dataclass(frozen=True)
class Schedule:
    """A run every ``every`` minutes from ``start`` (minute of the day), none from ``pause_from`` to before ``pause_to``."""

    every: int
    start: int = 0
    pause_from: int = DAY_MINUTES
    pause_to: int = DAY_MINUTES

    @property
    def runs_before_pause(self) -> int:
        return self.pause_from // self.every

    @property
    def runs_paused(self) -> int:
        return (self.pause_to - self.pause_from) // self.every

    @property
    def runs_a_day(self) -> int:
        return DAY_MINUTES // self.every - self.runs_paused

    def run_number(self, loaded_at: Column) -> Column:
        """The number of the run a load belongs to; NULL for loads in the pause."""
        at = loaded_at - F.make_dt_interval(mins=F.lit(self.start))
        slot = F.floor((F.hour(at) * 60 + F.minute(at)) / self.every)
        in_day = F.when(slot < self.runs_before_pause, slot).when(
            slot >= self.runs_before_pause + self.runs_paused, slot - self.runs_paused
        )
        return F.date_diff(F.to_date(at), F.lit(FIRST_DAY).cast("date")).cast("long") * self.runs_a_day + in_day

    def run_start(self, number: Column) -> Column:
        in_day = F.pmod(number, F.lit(self.runs_a_day))
        slot = F.when(in_day < self.runs_before_pause, in_day).otherwise(in_day + self.runs_paused)
        day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(number / self.runs_a_day).cast("int"))
        return day.cast("timestamp_ntz") + F.make_dt_interval(mins=(slot * self.every + self.start).cast("int"))


SCHEDULES = {
    "rain": Schedule(every=10, pause_from=21 * 60, pause_to=22 * 60),
    "air": Schedule(every=DAY_MINUTES, start=10 * 60),
    "city": Schedule(every=30),
}


def missed_runs(loads: DataFrame, feed: str, schedule: Schedule) -> DataFrame:
    """Unbroken stretches of runs without a load, between the first and the last run with one (column ``loaded_at``)."""
    runs = loads.select(schedule.run_number(F.col("loaded_at")).alias("run")).where("run IS NOT NULL").distinct()
    # One row per run that loaded: the calendar bounds the window, not the data.
    before = F.lag("run").over(Window.partitionBy(F.lit(feed)).orderBy("run"))
    return runs.withColumn("before", before).where("run - before > 1").select(
        F.lit(feed).alias("feed"),
        schedule.run_start(F.col("before") + 1).alias("first_run"),
        schedule.run_start(F.col("run") - 1).alias("last_run"),
        (F.col("run") - F.col("before") - 1).alias("missed_runs"),
    )


def missed_feed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missed runs of the rain, air and city feeds; a blocked city run loaded nothing."""
    rain = missed_runs(read_landed(spark, source_dir, "rain_readings"), "rain", SCHEDULES["rain"])
    air = missed_runs(read_landed(spark, source_dir, "air_readings"), "air", SCHEDULES["air"])
    accepted = snapshots(spark, source_dir).select(F.col("created_at").alias("loaded_at"))
    return rain.unionByName(air).unionByName(missed_runs(accepted, "city", SCHEDULES["city"]))
