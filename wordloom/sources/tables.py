"""Reading the landed Parquet tables the jobs start from.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Schemas of the landed tables. Reading with a declared schema skips the
# footer-reading job that schema inference would start for every read.
SCHEMAS = {
    "corpus_files": "file_id bigint, path string, modified timestamp, content binary",
    "record_files": "file_id bigint, path string, modified timestamp, content binary",
    "socket_lines": "line_id bigint, session_id bigint, line_no int, received timestamp, line string",
    "topic_messages": (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    ),
    "word_cells": "row_key binary, family string, qualifier string, version timestamp, value binary",
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan gives too few partitions.

    A table of whole files can be a handful of large rows in one row group,
    which one task would then decode and split alone. Rows are dealt round-robin
    when the scan has fewer partitions than the cluster has cores. A large table
    scans in more, so this shuffle stays within one scan split per core.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df if current >= target else df.repartition(target)


def gathered(batch: DataFrame) -> DataFrame:
    """A micro-batch that at most one task reads, marked as a single partition, so that Spark
    counts it in that task without a shuffle. A larger micro-batch stays as it is."""
    return batch.coalesce(1) if batch.rdd.getNumPartitions() <= 1 else batch
