"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

# Rows a side may hold to be broadcast: a million short keys is tens of MB.
BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The frame, computed once, marked for broadcast only if it is small.

    The frame is materialized in the shared checkpoint folder and counted
    there; a side of at most ``max_rows`` rows is broadcast, a larger one is
    left to a shuffle join. Either way the join is right; only its plan
    changes.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
