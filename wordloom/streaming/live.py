"""The live jobs, started by name.

    python -m wordloom live topic_top_words --source kafka://broker:9092/spark \
        --out hdfs:///data/top_words --checkpoint hdfs:///checkpoints/top_words

``socket_word_count`` prints the first words of every 5-second batch of lines,
``topic_top_words`` logs each batch's most frequent words, and
``topic_running_totals`` keeps every word's all-time count in a store. A job runs
until it is stopped. Started again with the same folders, it goes on after the last
batch it finished.

A source is ``socket://host:port``, ``kafka://server[,server]/topic[,topic]``, or a
folder of landed Parquet files, which is watched for new ones.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions.text import decode_utf8
from wordloom.functions.time import batch_start, day_stamp
from wordloom.sources.messages import DEFAULT_TOPICS, kafka_records, socket_lines
from wordloom.sources.store import store_totals
from wordloom.sources.tables import SCHEMAS
from wordloom.streaming.jobs import (
    increments_path,
    init_store,
    message_words,
    read_batch_counts,
    read_batch_top_words,
    read_store,
    start_batch_counts,
    start_word_totals,
)
from wordloom.streaming.sinks import path_exists, read_epochs, run_to_end

TOP_WORDS = 50
STREAM_ID = "live"
DRAIN = {"availableNow": True}


def _watched(spark: SparkSession, folder: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def open_lines(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Lines of a socket or a folder of landed ones: line, received, batch_start."""
    place = urlsplit(source)
    if place.scheme == "socket":
        lines = socket_lines(spark, place.hostname, place.port)
    else:
        lines = _watched(spark, source, "socket_lines", max_files)
    return lines.select("line", "received", batch_start("received").alias("batch_start"))


def topic_lines(records: DataFrame) -> DataFrame:
    """Messages as lines with their position, time and batch."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        batch_start("timestamp").alias("batch_start"), decode_utf8("value").alias("line"),
    )


def open_topic(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Messages of a Kafka topic, or of the default topic in a folder of landed ones."""
    place = urlsplit(source)
    if place.scheme == "kafka":
        records = kafka_records(spark, place.netloc.split(","), place.path.strip("/").split(","))
    else:
        records = _watched(spark, source, "topic_messages", max_files).filter(F.col("topic").isin(*DEFAULT_TOPICS))
    return topic_lines(records)


def _start_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return start_batch_counts(lines, f"{out}/counts", checkpoint, trigger, records=f"{out}/records")


def _start_top_words(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return start_batch_counts(
        lines, f"{out}/counts", checkpoint, trigger, preview=0, top=TOP_WORDS,
        positions=f"{out}/positions", records=f"{out}/records",
    )


def _start_running_totals(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return start_word_totals(
        lines, message_words(lambda: day_stamp("batch_start")), f"{out}/store", checkpoint, STREAM_ID, trigger,
        positions=f"{out}/positions", records=f"{out}/records",
    )


def _counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batch_counts(spark, f"{out}/counts")


def _increments(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, increments_path(f"{out}/store", STREAM_ID), "word string, count bigint")


class LiveJob(NamedTuple):
    """How a job reads its source, what it starts, and what it leaves: the counts
    of the words it read and its result."""

    open: Callable[..., DataFrame]
    start: Callable[[DataFrame, str, str, dict | None], StreamingQuery]
    counts: Callable[[SparkSession, str], DataFrame]
    result: Callable[[SparkSession, str], DataFrame]


JOBS = {
    "socket_word_count": LiveJob(open_lines, _start_word_count, _counts, _counts),
    "topic_top_words": LiveJob(
        open_topic, _start_top_words, _counts, lambda spark, out: read_batch_top_words(spark, f"{out}/counts", TOP_WORDS)
    ),
    "topic_running_totals": LiveJob(
        open_topic, _start_running_totals, _increments, lambda spark, out: read_store(spark, f"{out}/store")
    ),
}


def start_job(
    spark: SparkSession, name: str, source: str, out: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Start a live job, or resume it where ``checkpoint`` and ``out`` are those of
    an earlier run. ``max_files`` bounds a micro-batch of a watched folder."""
    job = JOBS[name]
    return job.start(job.open(spark, source, max_files), out, checkpoint, trigger)


def seed_store(spark: SparkSession, out: str, cells: DataFrame) -> None:
    """Give a running-totals job that never ran the current totals of a raw cell
    scan to start from. A store that exists is left alone."""
    if not path_exists(spark, f"{out}/store"):
        init_store(f"{out}/store", store_totals(cells))


def job_result(spark: SparkSession, name: str, out: str) -> DataFrame:
    """What a job has produced so far, over all its runs."""
    return JOBS[name].result(spark, out)


def job_report(spark: SparkSession, name: str, out: str) -> DataFrame:
    """What a job has done so far, over all its runs, in one row: job, records (lines
    or messages read), words (occurrences counted) and results (rows of its result)."""
    records = read_epochs(spark, f"{out}/records", "records bigint").agg(F.sum("records").alias("records"))
    words = JOBS[name].counts(spark, out).agg(F.sum("count").alias("words"))
    results = job_result(spark, name, out).agg(F.count(F.lit(1)).alias("results"))
    # Three frames of one row each.
    return records.crossJoin(words).crossJoin(results).select(
        F.lit(name).alias("job"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "words", "results")]
    )


def main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="wordloom live", description="Start a live job, or resume it.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="socket://host:port, kafka://servers/topics or a folder of landed files")
    parser.add_argument("--out", required=True, help="folder for what the job writes")
    parser.add_argument("--checkpoint", required=True, help="folder that remembers which input is done")
    parser.add_argument("--cells", help="raw cell scan that a new store of running totals starts from")
    parser.add_argument("--max-files", type=int, help="files of a watched folder that make one batch")
    parser.add_argument("--drain", action="store_true", help="stop when the present input is done")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(f"wordloom {args.job}").getOrCreate()
    if args.cells:
        seed_store(spark, args.out, spark.read.schema(SCHEMAS["word_cells"]).parquet(args.cells))
    trigger = DRAIN if args.drain else None
    run_to_end(start_job(spark, args.job, args.source, args.out, args.checkpoint, trigger, args.max_files))
    job_report(spark, args.job, args.out).show(truncate=False)
