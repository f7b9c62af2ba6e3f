"""Joins against dimension-sized tables.

A side is broadcast only after its row count has been checked against a bound;
above the bound the join stays a shuffle join, which adaptive execution may
still turn into a broadcast once it has measured the real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast. A directory of
# brokers and branches holds a few thousand rows; this bound keeps a broadcast
# under roughly a hundred megabytes even for wide rows.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded too.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
