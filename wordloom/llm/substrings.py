"""Removing passages that repeat across documents.

Every window of 13 consecutive words gets a Rabin-Karp hash. Spark brings equal
hashes together and finds, for each, the document with the smallest id; in all
later documents the window is repeated. Repeated windows merge into maximal
intervals, which are cut out of the text.

Windows travel packed, many to a row. A window's bucket is chosen by the
smallest hash among its four-word sequences, which neighbouring windows mostly
share, so the answer for a document comes back as a few intervals and not as
single windows. Where a sequence is so common that its windows would fill a
bucket, they are dealt out by their own hashes instead.

Each task first settles what repeats within its own documents. These windows are
intervals at once and pass by the buckets, so of a passage that fills the corpus
only one document per packed chunk meets the others.

Two different windows of n in all share a 64-bit hash with a chance of
n**2 / 2**65.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.llm.columns import words
from wordloom.llm.hashing import window_hashes, word_hashes
from wordloom.sources.tables import load_table

WINDOW_WORDS = 13
BUCKET_WORDS = 4
# Windows that a task packs at once, and that a bucket holds on average.
PACKED = 1_000_000
BUCKET_WINDOWS = 500_000
# Windows of a full bucket that a sample of the documents shows, on average.
SAMPLED = 500
# A low guess of a word's bytes, its space included: buckets then hold fewer windows.
BYTES_PER_WORD = 5

_PIECE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _smallest_over(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` consecutive values."""
    n = len(values) - span + 1
    low = values[:n].copy()
    for k in range(1, span):
        np.minimum(low, values[k : k + n], out=low)
    return low


def _merge(ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals (document, start, end) covered by repeated windows, which are
    given by document and ascending start; windows that follow each other
    directly make one interval."""
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (at[1:] != at[:-1] + 1)
    last = np.roll(first, -1)
    return ids[first], at[first], at[last] + size


def _later_copies(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    order = np.lexsort((ids, hashes))
    sorted_hashes, sorted_ids = hashes[order], ids[order]
    first = np.ones(len(order), bool)
    first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    smallest = sorted_ids[first][np.cumsum(first) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = sorted_ids > smallest
    return repeated


def _expand(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows (document, start) of runs of neighbouring windows."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.repeat(ids, lengths), np.arange(lengths.sum(), dtype=np.int32) + np.repeat(starts - before, lengths)


def _bucket_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of a text's words the smallest hash of its sequences."""
    return _smallest_over(window_hashes(hashes, BUCKET_WORDS), size - BUCKET_WORDS + 1)


def _common_sequences(docs: DataFrame, size: int) -> np.ndarray:
    """The sequences, in ascending order, that would bring over half a bucket of
    windows together, judged by a sample. They only decide where windows meet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (word_hashes(text.as_py()) for text in batch.column("text").cast(pa.binary()))
            chosen = [_bucket_hashes(hashes, size) for hashes in texts if len(hashes) >= size]
            if chosen:
                keys, n = np.unique(np.concatenate(chosen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["sequence", "n"])

    share = min(1.0, SAMPLED / BUCKET_WINDOWS)
    counts = docs.sample(share, seed=3).select("text").mapInArrow(count, "sequence long, n long")
    common = counts.groupBy("sequence").agg(F.sum("n").alias("n")).filter(F.col("n") > share * BUCKET_WINDOWS / 2)
    return np.sort(np.array([r["sequence"] for r in common.collect()], np.int64).view(np.uint64))


_PACKED_SCHEMA = "bucket long, hashes binary, ids binary, starts binary, ends binary"


def _pack_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Rows of packed windows per bucket: a hash for each, and documents and
    places for each run of neighbours. Windows that are already known to repeat
    come as intervals of words, without hashes, in one row per chunk; its bucket
    is negative and depends on the chunk's first such document."""
    names = ["bucket", "hashes", "ids", "starts", "ends"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    common = _common_sequences(docs, size)

    def packed(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, chosen = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        ids = np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts])
        at = np.concatenate([np.arange(len(p[1]), dtype=np.int32) for p in parts])
        settled = _later_copies(hashes, ids)
        rows = []
        if settled.any():
            found = _merge(ids[settled], at[settled], size)
            rows.append((-1 - (int(found[0][0]) & (2**63 - 1)), None, *[part.tobytes() for part in found]))
        if len(common):
            chosen = np.where(np.isin(chosen, common), hashes, chosen)
        into = (chosen % np.uint64(buckets)).astype(np.int64)
        picked = np.flatnonzero(~settled)
        picked = picked[np.argsort(into[picked], kind="stable")]
        ends = np.flatnonzero(np.diff(into[picked], append=-1)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            one = picked[start:end]
            runs = _merge(ids[one], at[one], 1)
            rows.append((int(into[one[0]]), hashes[one].tobytes(), *[part.tobytes() for part in runs]))
        for start in range(0, len(rows), 200):
            columns = zip(*rows[start : start + 200])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                hashes = word_hashes(texts[i].as_py())
                if len(hashes) < size:
                    continue
                parts.append((doc_id, window_hashes(hashes, size), _bucket_hashes(hashes, size)))
                held += len(hashes)
                if held >= PACKED:
                    yield from packed(parts)
                    parts, held = [], 0
        if parts:
            yield from packed(parts)

    return docs.mapInArrow(pack, _PACKED_SCHEMA)


def repeated_intervals(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Word intervals (``doc_id``, ``start``, ``end``) covered by windows that
    also start in a document with a smaller id. Intervals of one document may
    touch or overlap."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, n_bytes // (BYTES_PER_WORD * BUCKET_WINDOWS))

    def find(table: pa.Table) -> pa.Table:
        join = lambda column, kind: np.frombuffer(b"".join(table.column(column).to_pylist()), kind)
        found = join("ids", np.int64), join("starts", np.int32), join("ends", np.int32)
        if not table.column("hashes").null_count:
            ids, at = _expand(*found)
            repeated = _later_copies(join("hashes", np.uint64), ids)
            ids, at = ids[repeated], at[repeated]
            order = np.lexsort((at, ids))
            found = _merge(ids[order], at[order], size)
        return pa.table({"doc_id": found[0], "start": found[1].astype(np.int32), "end": found[2].astype(np.int32)})

    windows = _pack_windows(docs, size, buckets)
    return windows.groupBy("bucket").applyInArrow(find, "doc_id long, start int, end int")


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut repeated passages out of ``docs`` (``doc_id``, ``text``; other
    columns are ignored): every word covered by a ``size``-word window that
    also starts in a document with a smaller id. Windows are judged on the
    input, not on what is left.

    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the
    maximal intervals of removed words: ``start``, and ``end`` exclusive),
    ``kept_text``, the text without them, and the columns named in ``carry`` as
    they are. Spacing between kept words stays.

    A null text has no words and stays null, as does an empty one. Rows that
    repeat a doc_id don't count as another document, and are cut by the
    windows found in any of them. Rows without a doc_id are kept whole. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", *carry)
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    found = repeated_intervals(docs, size).groupBy("doc_id").agg(spans)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts, removed, kept = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    text, merged = text.as_py(), []
                    for s in spans.as_py() or ():
                        if merged and s["start"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                        else:
                            merged.append(s)
                    if merged:
                        pieces = _PIECE.findall(text)
                        counts.append(len(pieces))
                        for s in reversed(merged):
                            del pieces[s["start"] : s["end"]]
                        text = "".join(pieces)
                    else:
                        counts.append(len((text or "").encode().split()))
                    removed.append(merged)
                    kept.append(text)
                arrays = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, span), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays([*arrays, *map(part.column, carry)], names=schema.names)

    schema = StructType().add("doc_id", "long").add("n_words", "long").add("removed", found.schema["spans"].dataType)
    schema.add("kept_text", "string")
    for name in carry:
        schema.add(docs.schema[name])
    result = docs.join(found, "doc_id", "left").select("doc_id", "text", "spans", *carry).mapInArrow(cut, schema)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return result.select("doc_id", "n_words", n_removed.alias("n_removed"), "removed", "kept_text", *carry)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated 13-word windows take from each document, and a digest of
    the words left."""
    found = remove_repeats(load_table(spark, tables_dir, "documents"))
    left = F.array_join(words(F.col("kept_text")), " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
