"""The catalog's view of the lake: one database for each layer, with a table or view for each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.lake import Lake

LAYER_SCHEMAS = {"staging": "raw_data", "intermediate": "intermediate", "marts": "analytics"}


def ensure_schemas(spark: SparkSession) -> None:
    for schema in LAYER_SCHEMAS.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")


def qualified(layer: str, name: str) -> str:
    return f"`{LAYER_SCHEMAS[layer]}`.`{name}`"


def publish_table(lake: Lake, layer: str, name: str, df: DataFrame) -> str:
    """Replace a model's stored table and point its catalog table there; returns the folder."""
    spark, path, table = lake.spark, lake.path(layer, name), qualified(layer, name)
    df.write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    # The table may exist with the folder of another source.
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")
    return path


def publish_view(spark: SparkSession, layer: str, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(layer, name)} AS {query}")
