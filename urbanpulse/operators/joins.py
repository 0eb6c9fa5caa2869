"""Joins against lookup tables.

A lookup side is broadcast only after its size is checked: counting at most
``max_rows + 1`` of its rows is a small job, and a side over the bound is
joined with an ordinary shuffle join instead of being shipped to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    return side.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    side: DataFrame, bound: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``max_rows`` rows, else ``side`` as it is.

    ``bound``, when given, is counted instead: a cheaper DataFrame known to
    have at least as many rows as ``side`` (for example the distinct values of
    one narrow column that ``side`` is filtered from).  Above the bound the
    caller's join stays a shuffle join.
    """
    counted = side if bound is None else bound
    return F.broadcast(side) if fits_broadcast(counted, max_rows) else side


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to a lookup table, broadcasting the lookup only when it is small."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return facts.join(side, on, how)
