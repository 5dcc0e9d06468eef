"""Message topics: Kafka and socket sources, and the landed topic table.

Records keep Spark's Kafka schema (key, value, topic, partition, offset,
timestamp, timestampType, headers), whether they come live from a broker or
from a table of landed messages. ``(topic, partition, offset)`` names a
message; a re-delivered message appears as an exact copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8
from wordloom.functions.time import batch_start
from wordloom.operators.joins import checked_broadcast

POSITION = ("topic", "partition", "offset")

# Default consumer settings: one local broker, topic 'spark', and reading
# from the newest offset when no checkpoint exists.
DEFAULT_SERVERS = ("localhost:9092",)
DEFAULT_TOPICS = ("spark",)
DEFAULT_STARTING = "latest"


def kafka_records(spark: SparkSession, servers: Sequence[str] = DEFAULT_SERVERS,
                  topics: Sequence[str] = DEFAULT_TOPICS, starting: str = DEFAULT_STARTING,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics as a stream in Spark's Kafka schema.

    Offsets live in the query's checkpoint, so a restart resumes where the
    last committed batch ended; ``starting`` applies to a new checkpoint only.
    Spark chooses a unique consumer group and never commits offsets to Kafka.
    Extra reader options go in ``options``; ``{"maxOffsetsPerTrigger": ...}``
    bounds each micro-batch, and ``{"minPartitions": ...}`` splits busy
    Kafka partitions over more tasks. Needs the ``spark-sql-kafka-0-10``
    package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", ",".join(servers))
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Read lines from a text socket as a stream: line, received.

    The socket source keeps no replayable log, so a restart loses lines sent
    while the job was down; land the lines (``socket_landing``) to keep them.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("received"))
    )


def on_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def repeated_positions(records: DataFrame) -> DataFrame:
    """Positions held by more than one row: topic, partition, offset, copies.

    Only the three position columns are shuffled, combined per task first,
    so a position with many copies costs one row per task.
    """
    return (
        records.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dedupe_positions(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Rows at one position are copies of one message. The positions that have
    copies are found from the position columns alone; rows at the other
    positions pass through untouched, and only rows at repeated positions go
    through a ``distinct``. The repeated positions are broadcast when a count
    shows them small, so message bodies never cross the network for this step;
    a large set falls back to shuffle joins.
    """
    wanted = list(dict.fromkeys([*POSITION, *(columns if columns is not None else records.columns)]))
    rows = records.select(*wanted)
    repeated = checked_broadcast(repeated_positions(records).select(*POSITION))
    single = rows.join(repeated, list(POSITION), "left_anti")
    copies = rows.join(repeated, list(POSITION), "left_semi").distinct()
    return single.unionByName(copies)


def decode_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode key and value as UTF-8 text: *keep, key, line.

    Ill-formed bytes become U+FFFD; null stays null and empty bytes give ''.
    Newlines stay inside the line.
    """
    return records.select(
        *keep, decode_utf8("key").alias("key"), decode_utf8("value").alias("line")
    )


def message_lines(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Messages as lines for counting: *keep, batch_start, line.

    The batch is the epoch-aligned 5-second interval of the message time.
    """
    return records.select(
        *keep, batch_start("timestamp").alias("batch_start"), decode_utf8("value").alias("line")
    )
