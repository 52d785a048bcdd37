"""Joins of a large fact table with a per-ticker dimension.

A dimension keyed by ticker (company types, index members) grows with the
number of listed tickers, not with trading history, but nothing caps it. So
it is broadcast only after its row count has been checked against a bound;
beyond that the join stays a shuffle join, where adaptive execution still
switches to a broadcast at run time if the materialised side is small and
splits skewed partitions of a hot ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every executor. A per-ticker row
# (a short code and a type) takes some tens of bytes in the broadcast hash
# table, so the bound keeps a broadcast near 60 MB; exchanges list thousands of
# tickers, far below it.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows.

    The check runs a count with ``limit(max_rows + 1)``, so it stops early on
    a large side instead of scanning it whole.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``facts`` with a dimension, broadcasting it only when its size is checked."""
    return facts.join(bounded_broadcast(dim, max_rows), on=on, how=how)
