"""User-supplied functions applied to columns.

Each helper takes either a native ``Column`` expression, which stays inside
codegen, or a plain Python callable, which is wrapped in an Arrow-batched UDF.
Prefer expressions: a Python function is the slow path.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.cols import as_col

OK = "[OK]"
FAILED = "[FAILED]"

Predicate = Column | Callable[[Any], bool]
ValueFunction = Column | Callable[[Any], Any]


def predicate(col: Column | str, fn: Predicate) -> Column:
    """A boolean column: ``fn`` applied to ``col``, or ``fn`` itself if it is
    already a Column."""
    if isinstance(fn, Column):
        return fn
    return F.udf(fn, "boolean", useArrow=True)(as_col(col))


def check(df: DataFrame, condition: Predicate, col: Column | str | None = None,
          out: str = "status") -> DataFrame:
    """Label every row '[OK]' when the predicate holds, else '[FAILED]'.

    No row is dropped; a null predicate counts as failed.
    """
    cond = condition if isinstance(condition, Column) else predicate(col, condition)
    return df.withColumn(out, F.when(cond, F.lit(OK)).otherwise(F.lit(FAILED)))


def map_values(df: DataFrame, col: Column | str, fn: ValueFunction, out: str,
               return_type: str = "string", native: bool = False) -> DataFrame:
    """Add ``out`` as ``fn`` applied to ``col``.

    With ``native=True``, ``fn`` maps a Column to a Column (such as
    ``F.upper``) and stays inside codegen. Otherwise ``fn`` is a plain Python
    function of one value, run as an Arrow-batched UDF. A Column may also be
    passed directly as ``fn``.
    """
    if isinstance(fn, Column):
        return df.withColumn(out, fn)
    if native:
        return df.withColumn(out, fn(as_col(col)))
    return df.withColumn(out, F.udf(fn, return_type, useArrow=True)(as_col(col)))


def with_supplied(df: DataFrame, out: str, fn: Callable[[], Any]) -> DataFrame:
    """Add a constant column whose value a supplier gives, called once."""
    return df.withColumn(out, F.lit(fn()))


def for_each(df: DataFrame, col: Column | str, fn: Callable[[Any], None]) -> None:
    """Run a side effect once per value, on the executors, returning nothing.

    Each partition feeds its values to ``fn`` as they stream by. A retried
    task repeats its effects, so ``fn`` should be idempotent or tolerate it.
    """
    values = df.select(as_col(col).alias("value"))

    def run(rows):
        for row in rows:
            fn(row["value"])

    values.foreachPartition(run)
