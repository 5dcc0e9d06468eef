"""Column operators: positional unnesting, equality filters and ordered joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enumerate_fields(df: DataFrame, col: str, keep: Sequence[str] = (),
                     pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per array element, with its 0-based position: *keep, pos, value."""
    return df.select(*keep, F.posexplode(col).alias(pos, value)).withColumn(
        pos, F.col(pos).cast("int")
    )


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals a constant exactly (case-sensitive; a
    bytes constant compares bytes)."""
    return df.filter(F.col(col) == F.lit(value))


def join_ordered(df: DataFrame, col: str, order_by: str, by: Sequence[str] = (),
                 sep: str = ",", out: str = "joined") -> DataFrame:
    """Join a column's values with ``sep`` in ``order_by`` order, per group.

    Uses ``listagg ... WITHIN GROUP``, an aggregate: values are ordered inside
    each group rather than by a global sort. The joined string holds the
    whole group, so groups should be of a size one row can carry.
    """
    sep_sql = sep.replace("'", "''")
    agg = F.expr(f"listagg(`{col}`, '{sep_sql}') WITHIN GROUP (ORDER BY `{order_by}`)").alias(out)
    if by:
        return df.groupBy(*by).agg(agg)
    return df.agg(agg)

