"""Integer ranges as a distributed source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The default range: 0 to 99,999.
DEFAULT_END = 100_000


def int_range(spark: SparkSession, start: int = 0, end: int = DEFAULT_END,
              partitions: int | None = None) -> DataFrame:
    """The half-open range [start, end) as a column ``id``.

    Each partition generates its own slice, so nothing is built on the
    driver whatever the size.
    """
    return spark.range(start, end, 1, partitions)
