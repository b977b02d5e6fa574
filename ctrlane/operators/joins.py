"""Lookups of fitted state, with a size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fitted lookup tables up to this many rows are broadcast; larger ones go
# through a shuffle join (which AQE can still split when a key is hot).
BROADCAST_ROW_LIMIT = 2_000_000
#: Rows of a cached lookup table that one task hands over for a broadcast.
ROWS_PER_TASK = 100_000


def maybe_broadcast(table: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``table`` only when its counted size is within ``row_limit``.

    Every join, and every batch of a stream, collects its broadcast anew, and each task adds a
    report of its own to that. A cached table is therefore handed over by few tasks.
    """
    n = table.count()
    if n > row_limit:
        return table
    return F.broadcast(table.coalesce(max(1, n // ROWS_PER_TASK)) if table.is_cached else table)
