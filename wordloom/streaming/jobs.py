"""The streaming jobs: per-batch word counts, top words, running totals and
landing tables.

Every job takes any streaming DataFrame of the right shape (a socket, a
Kafka topic, a file folder, or a replay of a landed table), so the same job
runs live and in tests. A "batch" is the epoch-aligned 5-second interval of
a record's time, not Spark's micro-batch: each micro-batch writes what it
adds for each interval it touches, and readers fold the micro-batches
together. Results therefore do not depend on how input is cut into
micro-batches, late records count in the interval of their own stamp, and a
replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions.text import format_pair
from wordloom.operators.counts import count_by, top_k_per_group
from wordloom.operators.joins import BROADCAST_ROWS
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.operators.totals import lookup_previous, merge_totals
from wordloom.sources.files import file_lines
from wordloom.sources.messages import POSITION
from wordloom.sources.store import TOTALS_SCHEMA
from wordloom.sources.tables import gathered
from wordloom.streaming.sinks import (
    StopAfterWrite,
    later_epochs,
    matching_paths,
    path_exists,
    read_epochs,
    start_for_each_batch,
    write_epoch,
)

log = logging.getLogger("wordloom.streaming")

COUNTS_SCHEMA = "batch_start timestamp, word string, count bigint"
PREVIEW_PAIRS = 10


def dedupe_in_batch(batch: DataFrame) -> DataFrame:
    """One row per message position within a micro-batch.

    Copies are whole-row copies, so ``distinct`` keeps one per position with a
    hash aggregate. The source's rate limits bound a micro-batch and with it
    this shuffle.
    """
    return batch.distinct() if all(c in batch.columns for c in POSITION) else batch


def unseen_positions(batch: DataFrame, table: str, epoch: int) -> DataFrame:
    """The rows of a micro-batch whose positions no earlier epoch of ``table`` holds.

    The join reads only the offsets within the micro-batch's own range per topic
    partition, which the Parquet scan prunes by row-group statistics.
    """
    spark = batch.sparkSession
    if not path_exists(spark, table):
        return batch
    # One offset range per topic partition: a handful of rows.
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    if not ranges:
        return batch
    in_range = reduce(operator.or_, [
        (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
        & F.col("offset").between(r["lo"], r["hi"])
        for r in ranges
    ])
    seen = spark.read.parquet(table).filter((F.col("epoch") < F.lit(epoch)) & in_range)
    return batch.join(seen.select(*POSITION), list(POSITION), "left_anti")


def count_once(batch: DataFrame, epoch: int, positions: str | None) -> DataFrame:
    """One row per message position, over all micro-batches if ``positions``
    names a folder to remember them in.

    A live Kafka source never repeats a committed position. A replay of landed
    files may: copies of a message can lie in files of different micro-batches.
    A repeated epoch replaces its own positions and skips only earlier ones, so
    it gives the same rows again.
    """
    if positions is None:
        return dedupe_in_batch(batch)
    write_epoch(batch.select(*POSITION).distinct(), positions, epoch)
    return unseen_positions(dedupe_in_batch(batch), positions, epoch)


def log_records(rows: DataFrame, table: str | None, epoch: int) -> None:
    """Write down how many records a micro-batch brought, if ``table`` is given."""
    if table is not None:
        write_epoch(rows.agg(F.count(F.lit(1)).alias("records")), table, epoch)


# Per-batch word counts -------------------------------------------------------

def start_batch_counts(lines: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, preview: int = PREVIEW_PAIRS,
                       top: int | None = None, nonempty: bool = False,
                       positions: str | None = None, records: str | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Count the words of every 5-second batch of a stream of lines.

    ``lines`` needs ``batch_start`` and ``line`` (message streams may carry
    their position columns, used to drop in-batch copies). Each micro-batch
    writes its (batch_start, word, count) rows to its epoch folder of
    ``table``. It prints up to ``preview`` pairs of each interval, like a
    console sink; with ``top`` it logs the interval's top words as
    'word => count' lines at INFO level. With ``nonempty`` the empty word is not
    counted. ``positions`` is explained at ``count_once``, ``records`` at
    ``log_records``.
    """

    def on_batch(batch: DataFrame, epoch: int) -> None:
        rows = count_once(batch, epoch, positions)
        log_records(rows, records, epoch)
        words = tokenize(rows.select("batch_start", "line"), keep=("batch_start",))
        if nonempty:
            words = drop_empty(words)
        counts = count_by(words, "batch_start", "word")
        path = write_epoch(counts, table, epoch)
        written = batch.sparkSession.read.parquet(path)
        if preview:
            shown = top_k_per_group(written, preview, by=["batch_start"], order_by=("word",))
            for row in shown.orderBy("batch_start", "rank").toLocalIterator():
                print(f"batch {row['batch_start']}: ({row['word']},{row['count']})")
        # The log lines are fetched to the driver only when someone listens.
        if top and log.isEnabledFor(logging.INFO):
            ranked = top_k_per_group(written, top, by=["batch_start"])
            report = ranked.select("batch_start", "rank", format_pair("word", "count", "arrow").alias("text"))
            for row in report.orderBy("batch_start", "rank").toLocalIterator():
                log.info("batch %s: %s", row["batch_start"], row["text"])

    return start_for_each_batch(lines, on_batch, checkpoint, trigger, name)


def read_batch_counts(spark: SparkSession, table: str) -> DataFrame:
    """Word counts per 5-second batch, folded over all micro-batches."""
    parts = read_epochs(spark, table, COUNTS_SCHEMA)
    return parts.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def read_batch_top_words(spark: SparkSession, table: str, k: int) -> DataFrame:
    """The k most frequent words of every batch: batch_start, rank, word, count."""
    return top_k_per_group(read_batch_counts(spark, table), k, by=["batch_start"]).select(
        "batch_start", "rank", "word", "count"
    )


# Per-file top words ----------------------------------------------------------

TOP_SCHEMA = "path string, rank int, word string, count bigint"


def start_file_top_words(files: DataFrame, table: str, checkpoint: str, k: int = 50,
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """The k most frequent words of each file of a file stream, as it arrives.

    ``files`` has ``path`` and ``content``. A file never spans micro-batches,
    so each micro-batch's per-file ranking is final.
    """

    # Words are cut in the stream's own plan, which is built once for all micro-batches.
    words = tokenize(file_lines(files.select("path", "content")), keep=("path",))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        ranked = top_k_per_group(count_by(gathered(batch), "path", "word"), k, by=["path"])
        write_epoch(ranked.select("path", "rank", "word", "count"), table, epoch)

    return start_for_each_batch(words, on_batch, checkpoint, trigger, name)


# Running totals store --------------------------------------------------------

# A snapshot also keeps the latest date that a stream has given each word, so
# that a late batch after a compaction doesn't move the word's date back.
SNAPSHOT_SCHEMA = f"{TOTALS_SCHEMA}, streamed string"
INCREMENT_SCHEMA = "word string, count bigint, date string, previous bigint"
# Words of a micro-batch whose stored totals one task may add up.
GATHERED_WORDS = 100_000

WordsOf = Callable[[DataFrame], DataFrame]


def snapshot_path(store: str) -> str:
    return f"{store}/snapshot"


def increments_path(store: str, stream_id: str) -> str:
    return f"{store}/increments/stream_id={stream_id}"


def init_store(store: str, totals: DataFrame) -> None:
    """Write the store's starting snapshot (word, count, date)."""
    totals.select("word", "count", "date").write.mode("errorifexists").parquet(snapshot_path(store))


def _snapshot_version(spark: SparkSession, store: str) -> int:
    """The newest complete snapshot version of a store, 0 if it was never compacted."""
    root = f"{store}/snapshots"
    names = [path.rpartition("/v=")[2] for path in matching_paths(spark, f"{root}/v=*")]
    for version in sorted((int(name) for name in names if name.isdigit()), reverse=True):
        done = f"{root}/v={version}"
        if path_exists(spark, f"{done}/totals/_SUCCESS") and path_exists(spark, f"{done}/included/_SUCCESS"):
            return version
    return 0


def _base(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame | None]:
    """The newest snapshot and the increments it already holds (or None)."""
    version = _snapshot_version(spark, store)
    if version:
        root = f"{store}/snapshots/v={version}"
        totals = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{root}/totals")
        included = spark.read.schema("stream_id string, max_epoch bigint").parquet(f"{root}/included")
        return totals, included
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path(store)), None


def _increments(spark: SparkSession, store: str, included: DataFrame | None) -> DataFrame:
    """The increments of a store, without the folders that its snapshot holds: those
    are neither listed nor read, so the cost doesn't grow with the streams' age."""
    root, schema = f"{store}/increments", INCREMENT_SCHEMA + ", stream_id string, epoch bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if included is None:
        return reader.parquet(root)
    # One row per stream.
    held = {f"stream_id={r['stream_id']}": r["max_epoch"] for r in included.collect()}
    paths = []
    for stream in matching_paths(spark, f"{root}/stream_id=*"):
        last = held.get(stream.rpartition("/")[2])
        paths += [stream] if last is None else matching_paths(spark, f"{stream}/{later_epochs(last)}")
    return reader.option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _pending(inc: DataFrame, included: DataFrame | None) -> DataFrame:
    """Increments not yet folded into the snapshot."""
    if included is None:
        return inc
    marked = inc.join(F.broadcast(included), "stream_id", "left")
    return marked.filter(F.col("max_epoch").isNull() | (F.col("epoch") > F.col("max_epoch"))).drop("max_epoch")


def _added(snapshot: DataFrame, inc: DataFrame) -> DataFrame:
    """Per word, the counts of the increments and the latest date of any
    stream, those folded into the snapshot included: word, count, date."""
    folded = snapshot.filter("streamed is not null").select("word", F.lit(0).cast("bigint"), "streamed")
    rows = inc.select("word", "count", "date").union(folded)
    return rows.groupBy("word").agg(F.sum("count").alias("count"), F.max("date").alias("date"))


def read_store(spark: SparkSession, store: str, before: tuple[str, int] | None = None,
               words: DataFrame | None = None, gather: bool = False) -> DataFrame:
    """Current totals: word, count, date.

    The newest snapshot plus the increments written after it: counts add
    up and the newest increment date wins, else the snapshot's. With
    ``before=(stream_id, epoch)`` that stream's increments from ``epoch`` on
    are left out, which is the store as it stood before that micro-batch.
    ``words`` (``word``) asks for these words only; their rows are picked before
    anything is added up, in the scans themselves if ``words`` is broadcast. With
    ``gather`` one task adds up the rows picked, which suits a few words.
    """
    snapshot, included = _base(spark, store)
    inc = _pending(_increments(spark, store, included), included)
    if words is not None:
        snapshot, inc = (rows.join(words, "word", "left_semi") for rows in (snapshot, inc))
    if gather:
        snapshot, inc = snapshot.repartition(1), inc.repartition(1)
    if before is not None:
        sid, epoch = before
        inc = inc.filter((F.col("stream_id") != F.lit(sid)) | (F.col("epoch") < F.lit(epoch)))
    return merge_totals(snapshot.drop("streamed"), _added(snapshot, inc))


def compact_store(spark: SparkSession, store: str) -> int:
    """Fold every increment written so far into a new snapshot version.

    Reading the store then scans one snapshot plus the increments written
    after it, however long the streams have run. The new version records,
    per stream, the last epoch it holds; it becomes visible only once both
    its parts are complete, so readers never see half of it. Run it while
    no micro-batch of the store's streams is writing, for example between
    runs or from the streams' own schedule. Returns the new version.
    """
    version = _snapshot_version(spark, store) + 1
    while path_exists(spark, f"{store}/snapshots/v={version}"):  # left half-written by a run that stopped
        version += 1
    snapshot, included = _base(spark, store)
    # One listing of the files serves both the sums and the record of what they hold.
    written = _increments(spark, store, included)
    inc = _pending(written, included)
    root = f"{store}/snapshots/v={version}"
    added = _added(snapshot, inc)
    totals = merge_totals(snapshot.drop("streamed"), added)
    streamed = added.select("word", F.col("date").alias("streamed"))
    totals.join(streamed, "word", "left").write.parquet(f"{root}/totals")
    held = written.groupBy("stream_id").agg(F.max("epoch").cast("bigint").alias("max_epoch"))
    if included is not None:
        held = held.unionByName(included).groupBy("stream_id").agg(F.max("max_epoch").alias("max_epoch"))
    held.write.parquet(f"{root}/included")
    return version


def start_word_totals(stream: DataFrame, words_of: WordsOf, store: str, checkpoint: str,
                      stream_id: str = "0", trigger: dict | None = None, lookup: bool = True,
                      stop_after: Callable[[DataFrame, int], bool] | None = None,
                      compact_every: int | None = None, positions: str | None = None,
                      records: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep every word's all-time count and last-updated date in a store.

    ``words_of(batch)`` turns a micro-batch into (word, date) rows, one per
    non-empty word occurrence. Each micro-batch writes, per word, its count,
    its latest date and the total it found in the store before the batch,
    to its own epoch folder; the write replaces a replay's, so a replayed
    batch adds nothing. Reading the store (``read_store``) sums the
    increments onto the snapshot. The micro-batch's words are looked up in the
    store, and a failed read fails the batch so it is retried.

    A new checkpoint needs a new ``stream_id``: epochs restart at 0 and
    would overwrite an earlier run's increments, so a stream id that has
    increments but no checkpoint is refused. ``stop_after(batch, epoch)``
    returning true stops the query right after that batch's write, for
    restart drills. With ``compact_every`` the job folds the increments
    into a new snapshot after every that many micro-batches, which keeps
    each batch's store read bounded; use it when this stream is the store's
    only writer. ``positions`` is explained at ``count_once``, ``records`` at
    ``log_records``. A store that
    doesn't exist yet starts empty; one that has lost its snapshot fails the batch.
    """
    spark = stream.sparkSession
    if not path_exists(spark, store):
        init_store(store, spark.createDataFrame([], TOTALS_SCHEMA))
    table = increments_path(store, stream_id)
    if path_exists(spark, table) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(
            f"stream id {stream_id!r} already has totals in {store} but no checkpoint at "
            f"{checkpoint}; use a new stream id for a new checkpoint"
        )

    def on_batch(batch: DataFrame, epoch: int) -> None:
        fresh = count_once(gathered(batch), epoch, positions)
        log_records(fresh, records, epoch)
        counts = words_of(fresh).groupBy("word").agg(
            F.count(F.lit(1)).alias("count"), F.max("date").alias("date")
        ).persist()
        try:
            n_rows = counts.count()
            if lookup:
                words = counts.select("word")
                words = F.broadcast(words) if n_rows <= BROADCAST_ROWS else words
                stored = read_store(batch.sparkSession, store, (stream_id, epoch), words, gather=n_rows <= GATHERED_WORDS)
                rows = lookup_previous(counts, stored)
            else:
                rows = counts.withColumn("previous", F.lit(None).cast("bigint"))
            write_epoch(rows.select("word", "count", "date", "previous"), table, epoch)
        finally:
            counts.unpersist()
        log.info("#rows %d (stream %s, epoch %d)", n_rows, stream_id, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_store(batch.sparkSession, store)
        if stop_after is not None and stop_after(batch, epoch):
            raise StopAfterWrite(epoch)

    return start_for_each_batch(stream, on_batch, checkpoint, trigger, name)


def message_words(date: Callable[[], object]) -> WordsOf:
    """Words of a message micro-batch (batch_start, line), dated per batch."""

    def words_of(batch: DataFrame) -> DataFrame:
        lines = batch.select(date().alias("date"), "line")
        return drop_empty(tokenize(lines, keep=("date",)))

    return words_of


def file_words(date: Callable[[], object]) -> WordsOf:
    """Words of a file micro-batch (path, modified, content), dated per file."""

    def words_of(batch: DataFrame) -> DataFrame:
        lines = file_lines(batch.select(date().alias("date"), "content"), keep=("date",))
        return drop_empty(tokenize(lines, keep=("date",)))

    return words_of


# Landing ---------------------------------------------------------------------

def start_landing(stream: DataFrame, table: str, checkpoint: str,
                  partition_by: Sequence[str] = ("day",), trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table partitioned by day.

    Spark's file sink records every committed micro-batch in the table's
    ``_spark_metadata`` log, so a restart never lands a committed batch
    again and readers see only committed files.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start(table)


def start_deduped_landing(stream: DataFrame, table: str, checkpoint: str,
                          columns: Sequence[str], partition_by: Sequence[str] = ("day",),
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Land each message position once, whatever micro-batch brings it.

    In-batch copies are dropped, and so are positions that earlier
    micro-batches landed. Each micro-batch replaces only its own (day, epoch)
    partitions, so a replay lands nothing twice.
    """

    def on_batch(batch: DataFrame, epoch: int) -> None:
        fresh = unseen_positions(dedupe_in_batch(batch).select(*columns, *partition_by), table, epoch)
        (
            fresh.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, "epoch")
            .parquet(table)
        )

    return start_for_each_batch(stream, on_batch, checkpoint, trigger, name)
