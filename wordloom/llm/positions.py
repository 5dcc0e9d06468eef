"""Numbers and running totals within groups of any size.

Rows are dealt over tasks by ranges of their order, so a large group lies in
several consecutive ranges. Each range is summed up on its own. What a group
brings along from earlier ranges is added by a broadcast join: a range begins
inside at most one group, so that is at most one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

RANGE = "_range"

_TOTALS = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running(ranged: DataFrame, group: str, order: Sequence[str], value: Column, out: str, how: str = "sum") -> DataFrame:
    """Add ``out``: the 'sum' or 'xor' of ``value`` over the rows of a group up to
    and including each row. ``ranged`` has the number of each row's range."""
    total, add = _TOTALS[how]
    valued = ranged.withColumn("_value", value)
    sums = valued.groupBy(F.col(group).alias("_group"), F.col(RANGE).alias("_at")).agg(total("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    brought = sums.select("_group", "_at", total("_sum").over(earlier).alias("_brought")).filter("_brought is not null")
    inside = Window.partitionBy(group, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = valued.withColumn("_within", total("_value").over(inside))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col(RANGE) == F.col("_at"))
    joined = within.join(F.broadcast(brought), same, "left")
    whole = add(F.coalesce("_brought", F.lit(0)), F.col("_within"))
    return joined.select(*ranged.columns, whole.alias(out))


def numbered(rows: DataFrame, group: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``, each row's number within its group, from 1, in ascending order
    of the columns ``order``, nulls first, and ``_range`` for ``running``."""
    ranged = rows.repartitionByRange(group, *order)
    ranged = materialize(ranged.withColumn(RANGE, F.spark_partition_id()), "ranges")
    return running(ranged, group, order, F.lit(1).cast("long"), out)
