"""Language identification with language-bitmask n-gram filters.

Training finds the letter n-grams each language is known by and stores them in
a Bloom filter whose slots hold a bit per language: combining the slots of an
n-gram returns every language that contains it, in one lookup. Every 64
languages have a filter of their own. For a text, the
hits of each language are counted over all its n-grams and corrected for the
filter's false positives; the language with most hits wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.sources.tables import load_table

UNKNOWN = "und"
SIZES = (2, 3, 4)
HASHES = 3
SLOTS_PER_GRAM = 16
SLOT_BITS = 64
# Code points looked at together, which bounds the memory of very long texts.
PIECE = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none."""
    fold = lambda c: ord(chr(c).lower()[0]) if unicodedata.category(chr(c))[0] == "L" else 32
    return np.fromiter(map(fold, range(0x110000)), np.uint32, 0x110000)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the letter n-grams of a text, piece by piece; a gram may begin
    or end with the gap between two words but has none inside."""
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start : start + PIECE].encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate([[32], _letters()[codes], [32]]).astype(np.uint64)
        gap = codes == 32
        keep = np.ones(len(codes), bool)
        keep[1:] = ~(gap[1:] & gap[:-1])
        codes, gap = codes[keep], gap[keep]
        for size in SIZES:
            n = len(codes) - size + 1
            if n <= 0:
                continue
            key, inside = np.full(n, size, np.uint64), np.zeros(n, bool)
            for k in range(size):
                key = key * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
                if 0 < k < size - 1:
                    inside |= gap[k : k + n]
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            yield (key ^ (key >> np.uint64(32)))[~inside]


@dataclass(frozen=True)
class LanguageFilter:
    """The trained filters: their languages, for every 64 of these the slots with
    a bit per language, and each language's rate of false positives."""

    languages: list[str]
    slots: list[np.ndarray]
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        filters, fill = [], []
        for start in range(0, len(languages), SLOT_BITS):
            group = languages[start : start + SLOT_BITS]
            # Each language has its own bits, so its filter is as full as its own n-grams make it.
            largest = max(len(grams[language]) for language in group)
            slots = np.zeros(1 << max(10, (SLOTS_PER_GRAM * largest).bit_length()), np.uint64)
            for bit, language in enumerate(group):
                for at in _places(grams[language], len(slots)):
                    slots[at] |= np.uint64(1 << bit)
            fill += [float(((slots >> np.uint64(bit)) & np.uint64(1)).mean()) for bit in range(len(group))]
            filters.append(slots)
        return cls(languages, filters, np.array(fill) ** HASHES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and the share of the text's n-grams it contains."""
        total, hits = 0, np.zeros(len(self.languages))
        for grams in _grams(text or ""):
            total += len(grams)
            for k, slots in enumerate(self.slots):
                masks = np.bitwise_and.reduce([slots[at] for at in _places(grams, len(slots))])
                found = hits[k * SLOT_BITS : (k + 1) * SLOT_BITS]
                found += [np.count_nonzero(masks & np.uint64(1 << bit)) for bit in range(len(found))]
        if not total or not self.languages:
            return UNKNOWN, 0.0
        shares = (hits / total - self.false_positives) / (1 - self.false_positives)
        best = int(np.argmax(shares))
        return self.languages[best], float(min(1.0, max(0.0, shares[best])))


def _places(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram, one array per hash function."""
    step = (grams >> np.uint64(32)) | np.uint64(1)
    return [((grams + np.uint64(k) * step) % np.uint64(slots)).astype(np.int64) for k in range(HASHES)]


def train(labelled: DataFrame, max_grams: int = 50_000, least_share: float = 1e-5, rarer: float = 0.1) -> LanguageFilter:
    """Learn from all rows of ``labelled`` (``text``, ``lang``).

    A language contains an n-gram that makes up at least ``least_share`` of all
    its n-grams, and at least ``rarer`` times the share that it has in the
    language where it is most common, so quotations from other languages leave
    no trace. Of these, at most its ``max_grams`` most frequent ones are kept,
    which bounds the model. Rows without text or language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[np.ndarray]] = {}
            held = 0

            def counted() -> Iterator[pa.RecordBatch]:
                for language, grams in seen.items():
                    keys, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
                    )
                seen.clear()

            for text, language in zip(batch.column("text"), batch.column("lang")):
                for grams in _grams(text.as_py()):
                    seen.setdefault(language.as_py(), []).append(grams)
                    held += len(grams)
                if held > 4 * PIECE:
                    yield from counted()
                    held = 0
            yield from counted()

    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    share = share.filter(F.col("share") >= least_share)
    share = share.withColumn("best", F.max("share").over(Window.partitionBy("gram"))).filter(F.col("share") >= rarer * F.col("best"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram"))
    kept = share.withColumn("rank", rank).filter(F.col("rank") <= max_grams).select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: rows["gram"].to_numpy().view(np.uint64) for lang, rows in kept.groupby("lang")})


def identify(docs: DataFrame, model: LanguageFilter, carry: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``;
    other columns are ignored) from its whole text.

    Returns per row ``doc_id``, ``lang_pred`` and ``score``, the share of the
    text's n-grams that the language contains, and the columns named in
    ``carry`` as they are, which may be the text itself. A text that is null or has no
    letter gives 'und' and 0. Between languages with equal hits the first by
    name wins. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            names, scores = zip(*found) if found else ((), ())
            arrays = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*arrays, *map(batch.column, carry)], names=schema.names)

    schema = StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    for name in carry:
        schema.add(docs.schema[name])
    return docs.select(*dict.fromkeys(["doc_id", "text", *carry])).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents not held out."""
    docs = load_table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
