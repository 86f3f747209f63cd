"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Joins a lookup table, broadcasting it only after checking its row count.

    The count is one cheap pass over the lookup table; past the limit the join
    falls back to a shuffle join, where AQE can still handle skew.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
