"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Its signature keeps two bits
of each of 512 minima, packed into 128 bytes. Documents that agree in
all four minima of one of 32 bands are candidates; the share of equal bit
pairs, corrected for chance, estimates their similarity, and pairs that may
reach the threshold are confirmed on their full shingle sets.

Documents with equal sets are one node from the start. In each band the nodes
are first compared with one of them, chosen at random for that band, which
joins groups of near copies at a cost in proportion to their size. Only where
a band then still spans several components are its pairs across components
estimated, in blocks of bounded size: first each node's closest ones, then all
that remain. Those are estimated from 2048 minima, so that few pairs just below
the threshold need their full sets.

A pair at the threshold shares no band with a chance of 5 in 10**8, and is
estimated below the margin with about 1 in 10**5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.hashing import window_hashes, word_hashes
from wordloom.session import materialize
from wordloom.sources.tables import load_table

MINIMA = 512
# Minima for nodes whose pairs are all compared: half the error for four times the bytes.
FINE_MINIMA = 2048
KEPT_BITS = 2
BANDS = 32
BAND_ROWS = 4
# How far an estimate may lie below the threshold for a pair to be confirmed:
# over four standard errors, which halve with four times the minima.
MARGIN = 0.1
FINE_MARGIN = 0.05
# Nodes of one band compared with each other in one task.
BLOCK = 2000
# Nearest nodes of other components that each node is compared with first.
CLOSEST = 4

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text in ascending order; ASCII letters
    count as lower case, a shorter text is one shingle."""
    hashes = word_hashes(text.lower())
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over the shingles."""
    low = np.full(count, 2**32 - 1, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(keys), 1024):
        np.minimum(low, (keys[start : start + 1024, None] * _FACTORS[:count] + _OFFSETS[:count]).min(axis=0), out=low)
    return low


def pack(low: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 times two to an integer. The minima are mixed
    first: their own lowest bits depend only on those of the shingle, so that all
    hash functions would agree by chance together."""
    mixed = (low ^ (low >> np.uint32(15))) * np.uint32(0x9E3779B1)
    bits = (mixed >> np.uint32(32 - KEPT_BITS)).astype(np.uint64).reshape(-1, 64 // KEPT_BITS)
    shifts = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(bits << shifts, axis=1).view(np.int64)


def band_keys(low: np.ndarray) -> np.ndarray:
    """A key per band; equal where all minima of the band are."""
    rows = low[: BANDS * BAND_ROWS].astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = window_hashes(np.column_stack([np.arange(BANDS, dtype=np.uint64), rows]).ravel(), BAND_ROWS + 1)
    return keys[:: BAND_ROWS + 1].view(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    texts = batch.column("text").cast(pa.binary())
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        yield doc_id, texts[i].as_py() or b""


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in _texts(batch):
                shingles = shingle_set(text, size)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                low = minima(shingles)
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), pack(low), band_keys(low)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    longs = pa.list_(pa.int64())
    names, types = ["doc_id", "n_shingles", "set_id", "signature", "bands"], [pa.int64(), pa.int64(), pa.binary(), longs, longs]
    schema = "doc_id long, n_shingles long, set_id binary, signature array<long>, bands array<long>"
    return docs.mapInArrow(sign, schema)


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [shingle_set(text, size).view(np.int64) for _, text in _texts(part)]
                arrays = [part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def _fine_signatures(sets: DataFrame) -> DataFrame:
    """Longer signatures, from shingle sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = (s.values.to_numpy().view(np.uint64) for s in batch.column("shingles"))
            found = [pack(minima(s, FINE_MINIMA)) for s in shingles]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "signature"])

    return sets.mapInArrow(sign, "doc_id long, signature array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: the share of equal bit pairs,
    less those equal by chance."""
    pairs = F.lit(int("01" * 32, 2)).cast("long")

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        return F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(pairs))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    return _corrected(apart)


def _corrected(apart, count: int = MINIMA):
    chance = 1 / (1 << KEPT_BITS)
    return (1 - apart / count - chance) / (1 - chance)


def _both_ends(links: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """The links with a column of their nodes as ``column``_a and ``column``_b."""
    for end in ("a", "b"):
        side = table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}"))
        links = links.join(side, end)
    return links


def _crowded(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key``, ``doc_id``, ``root``) whose band still
    spans several components, with the number of blocks the band is cut into."""
    size = members.groupBy("key").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    return members.join(size.filter("low < high").select("key", "blocks"), "key")


def _pairs_across(members: DataFrame, least: float, closest: int | None) -> DataFrame:
    """Pairs of one band's nodes in different components (``root``) whose
    estimated similarity is at least ``least``: all of them, or for each node
    its ``closest`` ones in each block."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = members.select("*", own.alias("own"))
    cells = cells.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.select(
        "key", "doc_id", "root", "signature", "bands", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, roots, own = (table.column(c).to_numpy() for c in ("doc_id", "root", "own"))
        lists = lambda column: table.column(column).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        signatures, bands, key = lists("signature").view(np.uint64), lists("bands"), table.column("key")[0].as_py()
        across = table.column("x")[0] != table.column("y")[0]
        odd = np.uint64(int("01" * 32, 2))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i in range(len(ids)):
            others = np.arange(0 if closest else i + 1, len(ids))
            others = others[(roots[others] != roots[i]) & ((own[others] != own[i]) | (not across))]
            # A pair belongs to the first band that it shares.
            others = others[bands[i][np.argmax(bands[others] == bands[i], axis=1)] == key] if len(others) else others
            d = signatures[others] ^ signatures[i]
            apart = np.bitwise_count((d | (d >> np.uint64(1))) & odd).sum(axis=1)
            likely = _corrected(apart, signatures.shape[1] * 64 // KEPT_BITS) >= least
            near = others[likely][np.argsort(apart[likely], kind="stable")[:closest]]
            found.append((np.full(len(near), ids[i]), ids[near]))
        a, b = (np.concatenate(side) if side else ids[:0] for side in zip(*found)) if found else (ids[:0], ids[:0])
        return pa.table({"a": a, "b": b})

    return cells.groupBy("key", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group the near-duplicates among ``docs`` (``doc_id``, ``text``; other
    columns are ignored): documents whose shingle sets have a Jaccard
    similarity of at least ``threshold`` are linked, directly or over others.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id of its group) and ``kept``, true for the document that has it.

    A null text counts as empty; texts without words are linked with nothing.
    Rows that repeat a doc_id are one document, linked by any of its texts.
    Rows without a doc_id take part only as exact copies. An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(_signatures(docs, shingle_words), "signatures")
    copies = materialize(
        signed.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first")), "copies"
    )
    nodes = signed.join(copies.select("set_id", F.col("first").alias("doc_id")), ["set_id", "doc_id"], "left_semi")

    keyed = nodes.select("doc_id", F.explode("bands").alias("key"))
    center = F.min_by("doc_id", F.xxhash64("doc_id", "key")).alias("center")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), center).filter("n > 1")
    members = materialize(keyed.join(shared, "key"), "bands")

    sets = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = materialize(_shingle_sets(sets, shingle_words), "sets")

    def confirmed(links: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        either = F.size("shingles_a") + F.size("shingles_b") - both
        return _both_ends(links, sets, "shingles").filter(both >= threshold * either - 1e-9).select("a", "b")

    links = members.filter("doc_id <> center").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = _both_ends(links, nodes, "signature").filter(
        estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= threshold - MARGIN
    )
    # A repeated doc_id is one document, so it links the first ones of all its texts' sets.
    repeated = signed.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    own = signed.select("doc_id", "set_id").join(repeated, "doc_id", "left_semi").join(copies, "set_id")
    own = own.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    stars = connected_components(confirmed(likely.select("a", "b")).union(own))

    # Bands of two nodes are settled: their only pair has been compared. In the
    # others, the closest pairs across components join most of what belongs
    # together; then all pairs that are still across are compared.
    for closest in (CLOSEST, None):
        rows = members.filter("n > 2").select("key", "doc_id").join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        rows = materialize(_crowded(rows.withColumn("root", F.coalesce("root", "doc_id"))), "crowded")
        signatures, margin = nodes.select("doc_id", "signature"), MARGIN
        if closest is None:
            signatures = _fine_signatures(sets.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
            margin = FINE_MARGIN
        rows = rows.join(signatures, "doc_id").join(nodes.select("doc_id", "bands"), "doc_id")
        pairs = _pairs_across(rows, threshold - margin, closest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = materialize(pairs.distinct(), "pairs")
        stars = connected_components(stars.toDF("a", "b").union(confirmed(pairs)))

    component = F.coalesce("root", "first", "doc_id")
    grouped = signed.select("doc_id", "n_shingles", "set_id").join(copies, "set_id", "left")
    grouped = grouped.join(stars.withColumnRenamed("node", "first"), "first", "left")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=4)
