"""Picking rows within groups.

``top_per_group`` is ``row_number() <= n`` over a window.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every task keeps only its
best ``n`` rows per group before anything moves; a hot group costs no more to
shuffle than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``; NULL keys form a group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)

