"""Connected components of a link table by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that it can reach.

    Each round links all larger neighbours of an id to its smallest one, then
    all smaller neighbours to the smallest of them, until every group is a star
    around its smallest id.  The number of rounds grows with the logarithm of
    the longest chain; no group is gathered in one row, and a hot id is
    pre-aggregated before its rows are joined.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        joined = large.join(lowest, "u")
        small = joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.toDF("u", "v")).distinct().checkpoint()
        settled = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if settled:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
