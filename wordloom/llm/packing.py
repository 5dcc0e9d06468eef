"""Packing token ids into training sequences with little padding.

Documents longer than a sequence are cut into full ones and a rest, so every other
document stays whole. Which lengths go together is a cutting-stock problem over the
histogram of lengths, solved on the driver at a cost that depends on neither the
number nor the size of documents (``cutting_stock``). Each of its patterns claims a
run of ranks in every length class. Pieces are ranked within their class, and a
piece's rank says which sequence it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.cutting_stock import Pattern, patterns
from wordloom.llm.positions import numbered
from wordloom.llm.tokenizers import tokenizer_path, worker_encoder
from wordloom.session import materialize
from wordloom.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE = 4096
# Lengths are rounded up to a multiple of this, one length class for each, which
# costs half of it in padding for every piece.
STEP = 16


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """The ids of every text with the end id, in pieces of ``longest`` and a rest:
    doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit)."""
    shared = docs.sparkSession.sparkContext.broadcast(worker_encoder(tokenizer))
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int64()] * 4 + [pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.model
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part, rows = batch.slice(first, 2000), []
                for doc_id, found in zip(part.column("doc_id").to_pylist(), encoder.ids_of_all(part.column("text"))):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), longest):
                        piece = ids[start : start + longest]
                        rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Seats:
    """Which sequence takes the piece of a given length class and rank. ``classes``
    are the distinct length classes in ascending order."""

    def __init__(self, classes: list[int], amounts: dict[Pattern, int]):
        rows, taken, sequence = [], dict.fromkeys(classes, 0), 0
        for pattern, n in amounts.items():
            for size, each in zip(classes, pattern):
                if each:
                    rows.append((size, taken[size], each, sequence))
                    taken[size] += each * n
            sequence += n
        self.size, self.rank, self.each, self.sequence = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        self.begins = np.searchsorted(self.size, np.arange(max(classes, default=0) + 2))

    def of(self, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The sequences of pieces, for ranks that count from 0."""
        found = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            own, rows = sizes == size, slice(self.begins[size], self.begins[size + 1])
            at = self.begins[size] + np.searchsorted(self.rank[rows], ranks[own], "right") - 1
            found[own] = self.sequence[at] + (ranks[own] - self.rank[at]) // self.each[at]
        return found


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Deal pieces (``piece``, a unique number, and ``length``, 1 to ``capacity``)
    over sequences: piece, sequence_id, offset. Only these numbers move."""
    sized = pieces.select("piece", "length", F.ceil(F.col("length") / step).cast("int").alias("size"))
    histogram = dict(sorted(tuple(r) for r in sized.groupBy("size").count().collect()))
    classes = list(histogram)
    amounts = patterns(np.array(classes, np.int64), np.array(list(histogram.values()), np.int64), capacity // step)
    seats = pieces.sparkSession.sparkContext.broadcast(Seats(classes, amounts))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = seats.value.of(batch.column("size").to_numpy(), batch.column("rank").to_numpy() - 1)
            columns = [batch.column("piece"), batch.column("length"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, names=["piece", "length", "sequence_id"])

    ranked = numbered(sized, "size", ["piece"], "rank").select("piece", "length", "size", "rank")
    seated = ranked.mapInArrow(seat, "piece long, length long, sequence_id long")
    # At most ``capacity`` pieces share a sequence.
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return seated.select("piece", "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE) -> DataFrame:
    """Pack the ids of every text in ``docs`` (``doc_id``, ``text``; other columns
    are ignored), each followed by ``end_id``, into sequences of at most
    ``capacity`` ids, a multiple of 16. ``tokenizer`` is the path of its file.

    Returns a row per piece: ``doc_id``; ``start``, the ids of its document before
    it; ``length``; ``doc_tokens``, the ids of its document; ``ids``, as
    little-endian unsigned 32-bit integers; ``sequence_id``; and ``offset``, its
    place there. Pieces fill a sequence without gaps from 0 on.

    A null text counts as empty and gives the end id alone. Every row is packed,
    also one that repeats a doc_id or has none. An empty table gives an empty result.
    """
    cut = cut_documents(docs, tokenizer, end_id, capacity).withColumn("piece", F.monotonically_increasing_id())
    pieces = materialize(cut, "pieces")
    return pieces.join(assign_sequences(pieces, capacity), "piece").drop("piece")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, and the
    checksum of its ids."""
    packed = pack_documents(load_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
