"""Short codes for embedding vectors by product quantisation in exact integers.

Vectors are scaled to integers and cut into parts; every part is replaced by the
number of its nearest entry in the part's codebook. Codebooks are improved in
rounds, each entry becoming the mean of the parts that chose it. All arithmetic
is exact, so results don't depend on how rows are dealt over tasks.

The dot products behind the distances are matrix products of doubles, which are
exact below 2**53 only. Integers are therefore split into limbs small enough
that no product of two limb matrices gets there, and the products are put
together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.joins import checked_broadcast
from wordloom.session import materialize
from wordloom.sources.tables import load_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors with a scaled component from here on can't be coded: their distances
# would not fit into 64 bits. At the usual scale that is 131,072 and more.
LARGEST = 2**27
# Rows whose distances to all entries are held at once, in a few MB.
ROWS = 2048

Codebooks = list[np.ndarray]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two integer matrices, exact if it fits into 64 bits."""
    bits = (53 - max(a.shape[1] - 1, 1).bit_length()) // 2

    def limbs(x: np.ndarray) -> list[np.ndarray]:
        # All limbs but the last are the low bits; the last one has the sign.
        found = []
        while x.size and max(int(x.max()), -int(x.min())) >= 1 << bits:
            found.append((x & ((1 << bits) - 1)).astype(np.float64))
            x = x >> bits
        return [*found, x.astype(np.float64)]

    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b)
    for i, x in enumerate(limbs(a)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the index of its nearest entry, the first one of equally
    near ones, and its squared distance."""
    codes, errors = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    norms = (entries * entries).sum(axis=1)
    for start in range(0, len(points), ROWS):
        some = points[start : start + ROWS]
        apart = norms - 2 * exact_products(some, entries)
        best = apart.argmin(axis=1)
        codes[start : start + ROWS] = best
        errors[start : start + ROWS] = apart[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return codes, errors


def _integers(column: pa.ListArray, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a column hold a vector that can be coded, and these vectors
    as integers."""
    whole = np.asarray(column.value_lengths().fill_null(-1)) == size
    rows = column.filter(pa.array(whole))
    values = rows.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * scale)
        usable = (np.abs(scaled) < LARGEST).all(axis=1)
    whole[whole] = usable
    return whole, scaled[usable].astype(np.int64)


def _cut(vectors: np.ndarray, parts: int) -> Codebooks:
    return np.array_split(vectors, parts, axis=1)


def _first_vectors(vectors: DataFrame, size: int, scale: int, count: int) -> np.ndarray:
    """The vectors of the smallest ids, at most ``count``."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, found = _integers(batch.column("vector"), size, scale)
            arrays = [batch.column("vec_id").filter(pa.array(kept)), pa.array(list(found), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "vector"])

    rows = vectors.select("vec_id", "vector").mapInArrow(usable, "vec_id long, vector array<long>")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(count).collect()
    return np.array([row.vector for row in first], np.int64).reshape(-1, size)


def _improved(vectors: DataFrame, books: Codebooks, size: int, scale: int) -> Codebooks:
    """Codebooks whose entries are the means of the parts nearest to them. A task
    sends at most one row per entry and component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            _, found = _integers(batch.column("vector"), size, scale)
            for total, points, entries in zip(sums, _cut(found, len(books)), books):
                codes, _ = nearest(points, entries)
                np.add.at(total, codes, np.column_stack([points, np.ones(len(points), np.int64)]))
        for part, total in enumerate(sums):
            entry, place = np.nonzero(np.repeat(total[:, -1:] > 0, total.shape[1], axis=1))
            columns = [np.full(len(entry), part), entry, place, total[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long")
    found = totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas()
    improved = []
    for part, entries in enumerate(books):
        total = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        own = found[found["part"] == part]
        total[own["entry"], own["place"]] = own["total"]
        used = total[:, -1] > 0
        entries = entries.copy()
        entries[used] = total[used, :-1] // total[used, -1:]
        improved.append(entries)
    return improved


def train_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> Codebooks:
    """A codebook for each of ``parts`` parts of ``vectors`` (``vec_id``,
    ``vector``; other columns are ignored), an integer matrix with a row per entry.

    Entries start as the parts of the vectors with the smallest ids. The table is
    read twice and then once for each round.

    The most common length of a vector is taken as the length of all; a length
    that isn't a multiple of ``parts`` makes the first parts one longer. Vectors
    that ``encode_vectors`` can't code are left out. Repeated rows count
    repeatedly. An empty table gives codebooks without entries.
    """
    lengths = vectors.filter("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else parts
    books = _cut(_first_vectors(vectors, size, scale, entries), parts)
    for _ in range(rounds if len(books[0]) else 0):
        books = _improved(vectors, books, size, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """Code every vector of ``vectors`` (``vec_id``, ``vector``, ``label``; other
    columns are ignored): ``vec_id``, ``label``, ``codes`` (a number per part) and
    ``error``, the squared distance to the coded vector in scaled integers.

    Left out are vectors that are null, hold a null or non-finite component or one
    from 131,072 on (at the usual scale), or have another length than the
    codebooks. Repeated rows stay, and an empty table gives an empty result.
    """
    size = sum(b.shape[1] for b in books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(books[0]) else ():
            kept, found = _integers(batch.column("vector"), size, scale)
            coded = [nearest(points, entries) for points, entries in zip(_cut(found, len(books)), books)]
            codes = np.column_stack([c for c, _ in coded]).astype(np.int32)
            kept = pa.array(kept)
            arrays = [
                batch.column("vec_id").filter(kept),
                batch.column("label").filter(kept),
                pa.array(list(codes), pa.list_(pa.int32())),
                pa.array(sum(e for _, e in coded), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "label", "codes", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "vector", "label").mapInArrow(
        encode, f"vec_id long, label {label}, codes array<int>, error long"
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, the summed error of all with its
    label, and a digest of the codebooks: vec_id, code, error, label_error,
    codebooks_sha256."""
    vectors = load_table(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector")
    books = train_codebooks(vectors)
    numbers = ",".join(str(x) for entries in books for x in entries.ravel().tolist())
    coded = materialize(encode_vectors(vectors, books), "vector_codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = checked_broadcast(labels.withColumnRenamed("label", "own"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
