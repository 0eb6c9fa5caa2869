"""Current weather per area, kept incrementally, plus history and enrichment.

The published refresh runs every half hour (minutes 15 and 45).  Each run
stages the weather elements of snapshots loaded in the last two hours, keeps
those newer than the intermediate table's newest load time (a global mark),
picks one row per area by weather time (compared as text) and load time, and
replaces rows by area.  The fact then admits only rows whose weather time is
later than the fact's newest weather time (another global mark).  Because both
marks are global, an area can keep a stale row; that is the published result.

``weather_latest_corrected`` is the opt-in fix: the newest reading per area over
all snapshots, independent of runs and marks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.parsing import PADDED_MINUTE_PATTERN, digits_and_dots, ntz_literal, parse_minute
from urbanpulse.catalog import ensure_schemas, publish_view
from urbanpulse.lake import Lake, StepTable
from urbanpulse.operators.joins import lookup_join
from urbanpulse.operators.keyed import delete_insert
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.plans.city import log_between, snapshots, stored_log
from urbanpulse.schemas import WEATHER_SECTION
from urbanpulse.sources.raw import read_landed

LOOKBACK = dt.timedelta(hours=2)

NUMERIC = ["temp", "sensible_temp", "max_temp", "min_temp", "humidity", "wind_spd",
           "uv_index_lvl", "pm25", "pm10", "air_idx_mvl"]
STG_COLUMNS = [
    "area_name", "created_at", "weather_time", "temp", "sensible_temp", "max_temp", "min_temp",
    "humidity", "wind_dirct", "wind_spd", "precipitation", "precpt_type", "uv_index_lvl",
    "uv_index", "pm25_index", "pm25", "pm10_index", "pm10", "air_idx", "air_idx_mvl",
]
INT_COLUMNS = STG_COLUMNS[:11] + ["precipitation_mm"] + STG_COLUMNS[11:]
FACT_COLUMNS = [c for c in INT_COLUMNS if c != "created_at"] + ["snapshot_at"]
# Column tie-breakers after weather time and load time, so a pick is repeatable.
TIE_BREAK = [c for c in INT_COLUMNS if c not in ("area_name", "created_at", "weather_time")]

COLUMN_TYPES = {c: "decimal(18,6)" for c in NUMERIC + ["precipitation_mm"]}
COLUMN_TYPES.update({"created_at": "timestamp_ntz", "snapshot_at": "timestamp_ntz"})


def schema_ddl(columns: list[str]) -> str:
    return ", ".join(f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in columns)


# ------------------------------------------------------------------- models

def weather_elements(snaps: DataFrame) -> DataFrame:
    """Every weather element of the snapshots, typed (no time filter)."""
    parsed = snaps.select(
        "area_name", "created_at", F.explode(F.from_json("data", WEATHER_SECTION)["CITYDATA"]["WEATHER_STTS"]).alias("e")
    )
    e = F.col("e")
    typed = []
    for c in STG_COLUMNS[2:]:
        leaf = e[c.upper()]
        typed.append((leaf.cast("decimal(18,6)") if c in NUMERIC else leaf).alias(c))
    return parsed.select("area_name", "created_at", *typed)


def newest_load(rows: DataFrame) -> dt.datetime | None:
    """The newest load time among the rows."""
    return rows.agg(F.max("created_at")).first()[0]


def stg_city_weather(snaps: DataFrame, as_of) -> DataFrame:
    """Weather elements of snapshots loaded at or after ``as_of`` minus two hours."""
    since = ntz_literal(as_of) - F.expr("INTERVAL 2 HOURS")
    return weather_elements(snaps.where(F.col("created_at") >= since))


def with_precipitation_mm(df: DataFrame) -> DataFrame:
    return df.withColumn("precipitation_mm", digits_and_dots("precipitation"))


def pick_order() -> list[Column]:
    return [F.col("weather_time").desc(), F.col("created_at").desc()] + [
        F.col(c).desc_nulls_last() for c in TIE_BREAK
    ]


def int_city_weather(stg: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """One row per area: batch winners newer than the table's mark replace old rows."""
    batch = with_precipitation_mm(stg.where(F.col("weather_time").isNotNull()))
    if previous is not None:
        mark = previous.agg(F.max("created_at")).first()[0]
        batch = batch.where(F.col("created_at") > ntz_literal(mark))
    winners = top_per_group(batch, ["area_name"], pick_order()).select(*INT_COLUMNS)
    return delete_insert(None if previous is None else previous.select(*INT_COLUMNS), winners, ["area_name"])


def fact_city_weather(int_df: DataFrame, as_of, previous: DataFrame | None = None) -> DataFrame:
    """Rows later than the fact's newest weather time replace old rows, stamped ``as_of``."""
    candidates = int_df
    if previous is not None:
        mark = previous.agg(F.max("weather_time")).first()[0]
        candidates = int_df.where(F.col("weather_time") > F.lit(mark))
    stamped = candidates.drop("created_at").withColumn(
        "snapshot_at", ntz_literal(as_of)
    ).select(*FACT_COLUMNS)
    return delete_insert(None if previous is None else previous.select(*FACT_COLUMNS), stamped, ["area_name"])


def run_times(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Run times at minutes 15 and 45, from the first at or after ``first`` to the first after ``last``."""
    def floor_half_hour(t: dt.datetime) -> dt.datetime:
        return t.replace(minute=0 if t.minute < 30 else 30, second=0, microsecond=0)

    step = dt.timedelta(minutes=30)
    start = floor_half_hour(first) + dt.timedelta(minutes=15)
    if start < first:
        start += step
    end = floor_half_hour(last) + dt.timedelta(minutes=15)
    if end <= last:
        end += step
    times = []
    t = start
    while t <= end:
        times.append(t)
        t += step
    return times


def best_of_loads(elements: DataFrame) -> DataFrame:
    """The one element of each area and load that a refresh can pick.

    A refresh takes or leaves the elements of a load together, so no other one
    of the same load can win.
    """
    rows = with_precipitation_mm(elements.where(F.col("weather_time").isNotNull()))
    return top_per_group(rows, ["area_name", "created_at"], pick_order()).select(*INT_COLUMNS)


# The two models that a refresh keeps, by layer.
REFRESHED_MODELS = {"intermediate": "int_city_weather", "marts": "fact_city_weather"}
# Owner of the refresh that publishing makes when none has run.
PUBLISHED = "published"
# A step is named by its last and its first run, twelve digits each.
SPAN = 10**12


class RefreshedWeather:
    """The intermediate table and the fact of the half-hourly refresh, with every row that a run replaced.

    Both lie in one table, told apart by the column ``part``.  A row holds from
    its run, ``snapshot_at``, until ``replaced_at``, the next run with a row for
    the same area (NULL: the row is current).  So many runs are one write, and
    the tables can be read as they were before any of them.
    """

    CURRENT, FACT = REFRESHED_MODELS.values()

    def __init__(self, lake: Lake, owner: str):
        self.table = StepTable(
            lake, "refreshed_city_weather", owner,
            f"part string, {schema_ddl(INT_COLUMNS)}, snapshot_at timestamp_ntz, replaced_at timestamp_ntz",
        )

    def newest_step(self, before: dt.datetime | None = None) -> int | None:
        """The step that holds the newest run, or the newest one before the run ``before``."""
        steps = [divmod(step, SPAN) for step in self.table.complete_steps()]
        if before is not None:
            run = step_of(before)
            steps = [(last, first) for last, first in steps if first < run]
            last, first = max(steps, key=lambda s: (min(s[0], run), s[1]), default=(0, 0))
        else:
            last, first = max(steps, default=(0, 0))
        return last * SPAN + first if last else None

    def read(self, before: dt.datetime | None = None) -> DataFrame | None:
        """Both tables after the newest run, or as they were before the run ``before``; None when there was none."""
        step = self.newest_step(before)
        if step is None:
            return None
        rows, replaced = self.table.read(before=step + 1), F.col("replaced_at")
        if before is None:
            return rows.where(replaced.isNull())
        run = ntz_literal(before)
        return rows.where((F.col("snapshot_at") < run) & (replaced.isNull() | (replaced >= run)))

    def marks(self, stored: DataFrame) -> tuple[dt.datetime | None, str | None]:
        """The newest load time of the intermediate table and the newest weather time of the fact."""
        return tuple(stored.agg(
            F.max(F.when(F.col("part") == self.CURRENT, F.col("created_at"))),
            F.max(F.when(F.col("part") == self.FACT, F.col("weather_time"))),
        ).first())

    def refresh(self, elements: DataFrame, runs: list[dt.datetime]) -> None:
        """Make ``runs`` one after the other over the best ``elements`` of each load.

        How far a run moves the intermediate table's mark is worked out for all
        runs at once; only that short list is followed from run to run.
        """
        stored = self.read(before=runs[0])
        load_mark, weather_mark = (dt.datetime.min, None) if stored is None else self.marks(stored)
        moving = [] if load_mark is None else moving_runs(elements, runs, load_mark, must_start=stored is None)
        if stored is not None and not moving:
            return
        spark = self.table.spark
        seen = in_lookback(elements, spark.createDataFrame(moving, "run timestamp_ntz, mark timestamp_ntz"))
        winners = top_per_group(seen.where(F.col("created_at") > F.col("mark")), ["run", "area_name"], pick_order())
        # One row a run: the newest weather time that the fact held before it.
        held = F.max("newest").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
        held = winners.groupBy("run").agg(F.max("weather_time").alias("newest")).select(
            "run", F.greatest(held, F.lit(weather_mark).cast("string")).alias("held")
        )
        later = F.col("held").isNull() | (F.col("weather_time") > F.col("held"))
        parts = F.when(later, F.array(F.lit(self.CURRENT), F.lit(self.FACT))).otherwise(F.array(F.lit(self.CURRENT)))
        rows = winners.join(held, "run").select(F.explode(parts).alias("part"), *INT_COLUMNS, F.col("run").alias("snapshot_at"))
        if stored is not None:
            rows = rows.unionByName(stored.drop("replaced_at"))
        of_area = Window.partitionBy("part", "area_name").orderBy("snapshot_at")
        self.table.write(rows.withColumn("replaced_at", F.lead("snapshot_at").over(of_area)), step_of(runs[-1]) * SPAN + step_of(runs[0]))

    def publish(self) -> str:
        """Point the catalog's views of both models at the newest table; returns its folder."""
        path = f"{self.table.root}/{self.newest_step()}"
        ensure_schemas(self.table.spark)
        for (layer, name), columns in zip(REFRESHED_MODELS.items(), (INT_COLUMNS, FACT_COLUMNS), strict=True):
            publish_view(
                self.table.spark, layer, name,
                f"SELECT {', '.join(columns)} FROM parquet.`{path}` WHERE part = '{name}' AND replaced_at IS NULL",
            )
        return path

    def fact(self) -> DataFrame | None:
        stored = self.read()
        return None if stored is None else stored.where(F.col("part") == self.FACT).select(*FACT_COLUMNS)


def in_lookback(elements: DataFrame, runs: DataFrame) -> DataFrame:
    """Every element with each of the ``runs`` that looks back on it, found through hours of the clock."""
    run, hour = F.col("run"), dt.timedelta(hours=1)
    since = run - F.lit(LOOKBACK)
    hours = F.explode(F.sequence(F.date_trunc("hour", since), F.date_trunc("hour", run), F.lit(hour)))
    hourly = elements.withColumn("hour", F.date_trunc("hour", "created_at"))
    return hourly.join(runs.withColumn("hour", hours), "hour").where(F.col("created_at").between(since, run)).drop("hour")


def mark_moves(elements: DataFrame, runs: DataFrame) -> DataFrame:
    """To which load time each run moves the mark: the newest ``load`` of its rows whose ``since`` is NULL or not after the mark.

    A run picks an area's best element of the loads after the mark.  That pick
    only gets newer as the mark does, so a row is needed only where it changes.
    """
    newest_first = Window.partitionBy("run", "area_name").orderBy(F.col("created_at").desc())
    picks = in_lookback(elements.select("area_name", "created_at", "weather_time"), runs).select(
        "run",
        F.lead("created_at").over(newest_first).alias("since"),
        F.max(F.struct("weather_time", "created_at")).over(newest_first)["created_at"].alias("load"),
    ).groupBy("run", "since").agg(F.max("load").alias("load"))
    before = F.max("load").over(Window.partitionBy("run").orderBy("since").rowsBetween(Window.unboundedPreceding, -1))
    return picks.withColumn("before", before).where(F.col("before").isNull() | (F.col("load") > F.col("before"))).drop("before")


def moving_runs(elements: DataFrame, runs: list[dt.datetime], mark: dt.datetime, must_start: bool) -> list[tuple]:
    """The runs that find loads after the mark, each with the mark it starts from.

    With ``must_start`` the first run makes the tables: if it finds nothing, they
    stay empty, and so does their mark, which no load can pass.
    """
    moves: dict[dt.datetime, list] = {}
    for run, since, load in mark_moves(elements, elements.sparkSession.createDataFrame([(r,) for r in runs], "run timestamp_ntz")).collect():
        moves.setdefault(run, []).append((since, load))
    if must_start and runs[0] not in moves:
        return []
    moving = []
    for run in runs:
        newest = max((load for since, load in moves.get(run, []) if since is None or since <= mark), default=mark)
        if newest > mark:
            moving.append((run, mark))
            mark = newest
    return moving


def run_refreshes(lake: Lake, owner: str, first: dt.datetime, last: dt.datetime) -> DataFrame | None:
    """Every half-hourly refresh that loads from ``first`` to ``last`` call for; returns the fact after them.

    The weather elements of the period are staged once for all runs.
    """
    runs = run_times(first, last)
    elements = best_of_loads(weather_elements(log_between(stored_log(lake), first - LOOKBACK, last)))
    elements = StepTable(lake, "stg_city_weather", owner, schema_ddl(INT_COLUMNS)).write(elements, step_of(runs[0]))
    state = RefreshedWeather(lake, owner)
    state.refresh(elements, runs)
    state.publish()
    return state.fact()


def refresh_published(lake: Lake) -> str:
    """Refresh the published models once, as of the newest load, if that load is not in them yet; returns their folder."""
    state = RefreshedWeather(lake, PUBLISHED)
    stored, as_of = state.read(), newest_load(stored_log(lake))
    mark = None if stored is None else state.marks(stored)[0]
    if stored is None or (as_of is not None and mark is not None and as_of > mark):
        as_of = as_of or dt.datetime.min
        elements = best_of_loads(weather_elements(log_between(stored_log(lake), max(as_of, dt.datetime.min + LOOKBACK) - LOOKBACK, as_of)))
        state.refresh(elements, [as_of])
    return state.publish()


def step_of(as_of: dt.datetime) -> int:
    """Runs in time order, as whole numbers."""
    return int(as_of.strftime("%Y%m%d%H%M"))


def weather_latest_corrected(snaps: DataFrame) -> DataFrame:
    """The newest parseable reading per area over all snapshots."""
    rows = with_precipitation_mm(weather_elements(snaps).where(F.col("weather_time").isNotNull()))
    parsed = rows.withColumn(
        "_wt", parse_minute("weather_time", PADDED_MINUTE_PATTERN)
    ).where(F.col("_wt").isNotNull())
    order = [F.col("_wt").desc(), F.col("created_at").desc()] + [F.col(c).desc_nulls_last() for c in TIE_BREAK]
    return top_per_group(parsed, ["area_name"], order).select(*INT_COLUMNS)


HISTORY_COLUMNS = [
    "area_name", "weather_time", "created_at", "temp", "humidity", "wind_dirct", "wind_spd",
    "precipitation", "precipitation_mm", "pm10", "pm25",
]


def weather_history_rows(snaps: DataFrame) -> DataFrame:
    """One row per (area, weather time): the latest-loaded reading of it."""
    rows = with_precipitation_mm(weather_elements(snaps).where(F.col("weather_time").isNotNull()))
    order = [F.col("created_at").desc()] + [F.col(c).desc_nulls_last() for c in TIE_BREAK]
    return top_per_group(rows, ["area_name", "weather_time"], order).select(*HISTORY_COLUMNS)


def daily_weather(history: DataFrame) -> DataFrame:
    """Per area and calendar day of weather time: readings, temperature range and peaks.

    ``history`` holds one row per (area, weather time); rows whose weather
    time is not a ``yyyy-MM-dd HH:mm`` minute are left out.  A wet reading
    has a positive precipitation amount.
    """
    day = F.to_date(parse_minute("weather_time", PADDED_MINUTE_PATTERN))
    dated = history.withColumn("day", day).where(F.col("day").isNotNull())
    return dated.groupBy("area_name", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.max("humidity").alias("humidity_max"),
        F.max("precipitation_mm").alias("precipitation_mm_max"),
        F.count_if(F.col("precipitation_mm") > 0).alias("wet_readings"),
        F.max("pm10").alias("pm10_max"),
        F.max("pm25").alias("pm25_max"),
    )


def with_area_and_wind(fact: DataFrame, areas: DataFrame, winds: DataFrame) -> DataFrame:
    """Area key, name and coordinates, and the wind label and bearing (exact text matches).

    Both lookups are small seed tables; each is broadcast after a size check.
    """
    area_cols = areas.select("area_name", "area_key", "area_display_name", "latitude", "longitude")
    wind_cols = winds.select("wind_dirct", "wind_dirct_kr", "wind_degree")
    joined = lookup_join(lookup_join(fact, area_cols, "area_name"), wind_cols, "wind_dirct")
    return joined.select(
        "area_name", "area_key", "area_display_name", "latitude", "longitude", "weather_time",
        "temp", "humidity", "wind_dirct", "wind_dirct_kr", "wind_degree", "wind_spd",
        "precipitation_mm", "snapshot_at",
    )


# --------------------------------------------------------------------- jobs

def staged_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    snaps = snapshots(spark, source_dir)
    return stg_city_weather(snaps, newest_load(snaps)).select(*STG_COLUMNS)


def current_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    snaps = snapshots(spark, source_dir)
    return int_city_weather(stg_city_weather(snaps, newest_load(snaps)))


def weather_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    snaps = snapshots(spark, source_dir)
    as_of = newest_load(snaps)
    return fact_city_weather(int_city_weather(stg_city_weather(snaps, as_of)), as_of)


def refresh_city_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather fact after every half-hourly run over the whole period, from empty tables."""
    bounds = snapshots(spark, source_dir).agg(F.min("created_at"), F.max("created_at")).first()
    fact = None if bounds[0] is None else run_refreshes(Lake.for_source(spark, source_dir), f"replay-{uuid.uuid4().hex}", *bounds)
    return spark.createDataFrame([], schema_ddl(FACT_COLUMNS)) if fact is None else fact


def city_weather_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_latest_corrected(snapshots(spark, source_dir))


def weather_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_history_rows(snapshots(spark, source_dir))


def area_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_weather(weather_history_rows(snapshots(spark, source_dir)))


def weather_area_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_area_and_wind(
        weather_fact(spark, source_dir),
        read_landed(spark, source_dir, "city_areas"),
        read_landed(spark, source_dir, "wind_directions"),
    )

