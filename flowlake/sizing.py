"""Size checks that decide whether a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows. Counts no further than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark df for broadcast when its row count is proven to be at most max_rows.

    Above the bound the DataFrame is returned unmarked and the join shuffles
    both sides (adaptive execution still splits skewed partitions).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
