"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast; above it the join shuffles.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking a large table stays cheap;
    a larger side is left to a shuffled join (with AQE splitting skewed partitions).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
