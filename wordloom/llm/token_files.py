"""Token ids of a corpus as compressed files that decode in parallel.

A folder of token files holds three Parquet tables:

* ``frequencies`` (``id``, ``frequency``): the shared coding table,
* ``parts`` (``part``, ``first``): where each part begins in the corpus,
* ``blocks``: rows of whole documents in corpus order, each decodable alone.

A row of ``blocks`` lists its documents (``doc_ids``, ``doc_tokens``), where it
begins in its part (``start``), and its ids in segments of at most 131,072. Each
segment is a checkpoint from which decoding can begin: ``states`` holds its
coder states, ``n_words`` the length of its share of ``words``, and ``crc32`` the
checksum of its ids. Spark writes the tables, so a repeated task leaves no trace.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.rans import LANES, Coder, scaled_frequencies
from wordloom.llm.tokenizers import tokenizer_path, worker_encoder
from wordloom.session import run_dir
from wordloom.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEGMENT = 256 * LANES
# Ids after which a row is closed at the next end of a document.
ROW_IDS = 2 * SEGMENT

_BLOCKS = (
    "part int, start long, doc_ids array<long>, doc_tokens array<long>, "
    "states binary, n_words array<long>, words binary, crc32 array<long>"
)


def _encode_texts(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """The ids of every text with the end id, written to ``path`` so that each
    text is encoded once: its part of the corpus, and where in it it begins."""
    shared = docs.sparkSession.sparkContext.broadcast(worker_encoder(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = shared.value.model, TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                ids = [np.append(i, np.uint32(end_id)) for i in encoder.ids_of_all(rows.column("text"))]
                ends = at + np.cumsum([len(i) for i in ids])
                starts, at = np.append(at, ends[:-1]), int(ends[-1])
                place = [pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64())]
                arrays = [*place, rows.column("doc_id"), pa.array([i.tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "start", "doc_id", "ids"])

    schema = "part int, start long, doc_id long, ids binary"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; one row per id and task moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint32))
            longer, shorter = (found, counts) if len(found) > len(counts) else (counts, found)
            longer[: len(shorter)] += shorter
            counts = longer
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    total = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(total["id"].max()) + 1 if len(total) else 1, np.int64)
    counts[total["id"].to_numpy(np.int64)] = total["n"].to_numpy(np.int64)
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``; other columns are
    ignored), append ``end_id`` to each, and write the ids to ``path`` in
    ascending order of doc_id.

    A null text counts as empty. Rows that repeat a doc_id follow each other,
    rows without one come first. An empty table gives empty files.
    """
    spark = docs.sparkSession
    encoded = _encode_texts(docs, tokenizer, end_id, run_dir(spark, "token_ids"))
    frequencies = scaled_frequencies(_count_ids(encoded))
    table = spark.sparkContext.broadcast(frequencies)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        place, held, doc_ids, texts = (0, 0), 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            segments = [ids[at : at + SEGMENT] for at in range(0, len(ids), SEGMENT)]
            states, words = zip(*map(coder.encode, segments))
            row = {
                "part": place[0],
                "start": place[1],
                "doc_ids": doc_ids,
                "doc_tokens": [len(t) for t in texts],
                "states": b"".join(s.tobytes() for s in states),
                "n_words": [len(w) for w in words],
                "words": b"".join(w.tobytes() for w in words),
                "crc32": [zlib.crc32(s.tobytes()) for s in segments],
            }
            longs = pa.list_(pa.int64())
            types = [pa.int32(), pa.int64(), longs, longs, pa.binary(), longs, pa.binary(), longs]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("part", "start", "doc_id")]
            for part, start, doc_id, ids in zip(*columns, batch.column("ids")):
                # A task may read pieces of several parts.
                if texts and (held >= ROW_IDS or (part, start) != (place[0], place[1] + held)):
                    yield block()
                    held, doc_ids, texts = 0, [], []
                if not texts:
                    place = (part, start)
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_buffer(), np.uint32))
                held += len(texts[-1])
        if texts:
            yield block()

    encoded.select("part", "start", "doc_id", "ids").mapInArrow(compress, _BLOCKS).write.parquet(f"{path}/blocks")

    ids = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(ids, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    parts = encoded.groupBy("part").agg(F.max(F.col("start") + F.octet_length("ids") / 4).cast("long").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("first")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start`` (the ids of all
    documents before it), ``n_tokens`` and ``ids``, little-endian unsigned
    32-bit integers. A segment that doesn't match its checksum fails the job."""
    stored = spark.read.schema("id long, frequency long").parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(stored["id"].max()) + 1, np.int64)
    frequencies[stored["id"].to_numpy()] = stored["frequency"].to_numpy()
    table = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                states = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
                words, left, ids = np.frombuffer(row["words"], np.uint32), sum(row["doc_tokens"]), []
                for state, n_words, checksum in zip(states, row["n_words"], row["crc32"]):
                    ids.append(coder.decode(state, words[:n_words], min(SEGMENT, left)))
                    if zlib.crc32(ids[-1].tobytes()) != checksum:
                        raise ValueError(f"damaged token file: part {row['part']}, ids from {row['start']} on")
                    words, left = words[n_words:], left - len(ids[-1])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                whole = np.concatenate(ids)
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"] + row["first"]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([whole[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per written file, so small at any size of the corpus.
    parts = spark.read.schema("part int, first long").parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in a new shared folder, and report
    each document's place and checksum as read back from them."""
    path = run_dir(spark, "token_files")
    write_token_files(load_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
