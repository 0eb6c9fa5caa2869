"""Publishing models to the catalog and delivering marts to a relational store.

Models live in three layers, each a catalog database: ``raw_data`` for
staging, ``intermediate`` and ``analytics`` for marts.  Table models are written
as Parquet under the lake and registered as external tables of their layer.
The incremental weather models are views over the newest state of the refresh,
which every refresh moves on.  View models are catalog views over stored tables: the
rain staging view filters the keyed table, and the other view models, which
parse JSON or text, are stored and read through their view, so readers do not
parse again.  Ephemeral models are not exposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.catalog import LAYER_SCHEMAS, ensure_schemas, publish_table, publish_view, qualified
from urbanpulse.lake import Lake
from urbanpulse.plans import air, commerce, parking, quarter, rain, traffic, weather
from urbanpulse.plans.city import append_snapshots, snapshot_log
from urbanpulse.sources.raw import read_landed

LISTING_SCHEMA = "layer string, schema_name string, model string, kind string, location string"


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every feed, build every model and expose it in its layer.

    Returns one row per published model: layer, schema, name, kind and location.
    """
    lake = Lake.for_source(spark, source_dir)
    ensure_schemas(spark)
    listing: list[tuple] = []

    rain.upsert_rain(lake, read_landed(spark, source_dir, "rain_readings"))
    air_table = air.upsert_air(lake, read_landed(spark, source_dir, "air_readings"))
    append_snapshots(lake, read_landed(spark, source_dir, "city_docs"))
    snaps = snapshot_log(lake)
    text = quarter.replace_quarterly_table(spark, source_dir).drop(*quarter.ROW_PLACE)

    def table(layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        listing.append((layer, LAYER_SCHEMAS[layer], name, "table", publish_table(lake, layer, name, build())))
        return spark.read.table(qualified(layer, name))

    def view(layer: str, name: str, model: DataFrame | str) -> DataFrame:
        """Publish SQL text as a view, or a model by storing it with a view over its table."""
        path = None
        if not isinstance(model, str):
            path = lake.path(layer, name)
            model.write.mode("overwrite").parquet(path)
            model = f"SELECT * FROM parquet.`{path}`"
        publish_view(spark, layer, name, model)
        listing.append((layer, LAYER_SCHEMAS[layer], name, "view", path))
        return spark.read.table(qualified(layer, name))

    # staging views
    stg_air = view("staging", "stg_daily_air_quality", air.stg_daily_air_quality(air_table))
    stg_rain = view("staging", "stg_list_rainfall_service", rain.staging_view_sql(lake))
    as_of = weather.newest_load(snaps)
    view("staging", "stg_realtime_city_weather", weather.stg_city_weather(snaps, as_of))
    stg_road = view("staging", "stg_traffic_road", traffic.stg_traffic_road(snaps))
    stg_parking = view("staging", "stg_traffic_parking_realtime", parking.stg_parking(snaps))
    view("staging", "stg_market_ppl", commerce.market_people(snaps))
    view("staging", "stg_market_store", commerce.market_store(snaps))
    stg_quarter = view("staging", "stg_market_3q_info", quarter.stg_market_quarter(text))

    # intermediate
    int_air = table("intermediate", "int_air_quality", lambda: air.int_air_quality(stg_air))
    int_rain = table("intermediate", "int_rainfall", lambda: rain.int_rainfall(stg_rain))
    int_road = view("intermediate", "int_traffic_road", traffic.int_traffic_road(stg_road))
    int_parking = view("intermediate", "int_traffic_parking_realtime", parking.int_parking(stg_parking))
    int_quarter = quarter.int_market_quarter(stg_quarter)

    # marts
    table("marts", "fact_air_quality", lambda: air.fact_air_quality(int_air))
    table("marts", "fact_rainfall", lambda: rain.fact_rainfall(int_rain))
    table("marts", "dim_rainfall", lambda: rain.dim_rainfall(int_rain))
    state = weather.refresh_published(lake)
    listing.extend((layer, LAYER_SCHEMAS[layer], name, "incremental", state) for layer, name in weather.REFRESHED_MODELS.items())
    view("marts", "fact_traffic_road_congestion", traffic.congestion(int_road, ["road_name"]))
    view("marts", "fact_traffic_parking_map", parking.parking_map(int_parking))
    table("marts", "fact_market_ppl", lambda: commerce.market_people(snaps))
    table("marts", "fact_market_store", lambda: commerce.market_store(snaps))
    table("marts", "dim_market_quarter", lambda: quarter.dim_market_quarter(int_quarter))
    table("marts", "fact_market_quarter", lambda: quarter.fact_market_quarter(int_quarter))

    return spark.createDataFrame(listing, LISTING_SCHEMA)


MART_TABLES = [
    "fact_air_quality", "fact_rainfall", "dim_rainfall", "fact_market_ppl", "fact_market_store",
    "dim_market_quarter", "fact_market_quarter",
]


def deliver_marts(
    lake: Lake,
    url: str,
    properties: dict[str, str],
    tables: Iterable[str] = MART_TABLES,
    mode: str = "overwrite",
    partitions: int = 8,
) -> list[str]:
    """Copy published mart tables to a relational store over JDBC.

    Each table is written with ``partitions`` parallel connections, so the
    store, not Spark, bounds the write rate.  Returns the tables delivered.
    """
    delivered = []
    for name in tables:
        df = lake.read("marts", name)
        if df is None:
            continue
        df.repartition(partitions).write.jdbc(url, name, mode=mode, properties=properties)
        delivered.append(name)
    return delivered
