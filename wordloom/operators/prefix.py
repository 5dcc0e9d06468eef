"""Running sums and maxima along an ordered key without a single-task window.

A window ordered over a whole group sorts that group in one task. When a
group can hold a large share of the data (one Kafka partition, one day of
batches), the order is cut into chunks instead: each chunk is scanned on its
own with a window bounded by the chunk size, and the totals of earlier
chunks, a small table with one row per chunk, are added back by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize


def running(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
            chunk: Column, how: str = "sum", include_current: bool = True) -> DataFrame:
    """Add ``out``: the running ``how`` ('sum' or 'max') of ``value`` within
    ``by`` in ``order`` order, up to and (with ``include_current``) including
    each row.

    ``chunk`` must be non-decreasing in ``order`` within each group, such as
    ``order // width``. Rows equal in ``order`` must not tie across chunks.
    The input is written once (``materialize``) since both the chunk table and
    the rows read it.
    """
    agg = F.sum if how == "sum" else F.max
    upper = 0 if include_current else -1
    keyed = materialize(df.withColumn("_chunk", chunk), "running")
    per_chunk = keyed.groupBy(*by, "_chunk").agg(agg(value).alias("_chunk_total"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*by, "_chunk", agg("_chunk_total").over(before).alias("_before"))
    inside = Window.partitionBy(*by, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    within = keyed.withColumn("_within", agg(value).over(inside))
    joined = within.join(offsets, [*by, "_chunk"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    else:
        total = F.greatest(F.col("_before"), F.col("_within"))
    return joined.withColumn(out, total).drop("_chunk", "_within", "_before")


def previous_value(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
                   chunk: Column) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within ``by`` in
    ``order`` order (null for the first), without sorting a group whole.

    Inside a chunk it is a ``lag``; the first row of a chunk takes the last
    value of the nearest earlier chunk, from a table of one row per chunk.
    ``order`` must be unique within a group.
    """
    keyed = materialize(df.withColumn("_chunk", chunk), "previous")
    lasts = keyed.groupBy(*by, "_chunk").agg(F.max_by(value, order).alias("_last"))
    before = Window.partitionBy(*by).orderBy("_chunk")
    carried = lasts.select(*by, "_chunk", F.lag("_last").over(before).alias("_carry"))
    inside = Window.partitionBy(*by, "_chunk").orderBy(order)
    within = keyed.withColumn("_lag", F.lag(value).over(inside)).withColumn(
        "_first", F.row_number().over(inside) == 1
    )
    joined = within.join(carried, [*by, "_chunk"], "left")
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    ).drop("_chunk", "_lag", "_first", "_carry")
