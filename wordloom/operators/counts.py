"""Counting and ranking: counts by key, totals and top-k lists.

Counts are plain ``groupBy().count()`` aggregates, so Spark combines them
per task before the shuffle and a hot word costs one row per task. Top-k
lists rank with ``row_number`` and keep the first k; Spark plans this as a
``WindowGroupLimit`` on both sides of the shuffle, so at most k rows per
group and task ever cross the network, even for a group holding most of the
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, out: str = "count") -> DataFrame:
    """Occurrences of each key combination: *keys, count (BIGINT)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _order(order_by: Sequence[Column | str] | None) -> list[Column]:
    if order_by is None:
        return [F.desc("count"), F.asc("word")]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def top_k_per_group(df: DataFrame, k: int, by: Sequence[str],
                    order_by: Sequence[Column | str] | None = None,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered 1 to k.

    The default order is count descending, then word ascending in binary
    order, so ties are broken deterministically.
    """
    window = Window.partitionBy(*by).orderBy(*_order(order_by))
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k).withColumn(
        rank, F.col(rank).cast("int")
    )


def head(df: DataFrame, n: int, order_by: Sequence[Column | str], rank: str = "n") -> DataFrame:
    """The first n rows in the given order (for example file order: path,
    line_no), numbered from 1. Rows are ranked per task before one task
    merges at most n from each, so nothing is sorted globally."""
    return top_k(df, n, order_by=order_by, rank=rank)


def top_k(df: DataFrame, k: int = 10,
          order_by: Sequence[Column | str] | None = None,
          rank: str = "rank") -> DataFrame:
    """The k first rows overall, numbered 1 to k.

    Each task keeps its own first k before a single task merges them, and only
    those k are numbered, so no task ever holds all rows, however large k is.
    """
    order = _order(order_by)
    number = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.orderBy(*order).limit(k).withColumn(rank, number)
