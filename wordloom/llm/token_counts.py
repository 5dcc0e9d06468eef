"""Token counts per document without moving a single pre-token.

A first pass finds the most frequent pre-tokens of the whole corpus with a
mergeable sketch. Their token counts are broadcast as one compact table; each
task looks pre-tokens up there first, then in its worker's own cache, and
encodes only what neither holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.tokenizers import CACHED, LONGEST_CACHED, load_encoder, read_tokenizer, tokenizer_path
from wordloom.sources.tables import load_table

TOKENIZER = "piece_bpe_32k.model"
# Pre-tokens in the broadcast table, a few MB at most, and those the sketch tracks.
FREQUENT = 50_000
TRACKED = 200_000
# Groups of tasks whose sketches are merged on their own.
GROUPS = 200
TOKEN_LIMIT = 4096


def frequent_words(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """About the ``size`` most frequent words between spaces, over all texts.
    A task sends its sketch and no words. Sketches are merged in groups first, so
    that no task gets those of all others."""
    spaced = docs.select(F.explode(F.split("text", " ")).alias("word")).filter(F.length("word").between(1, LONGEST_CACHED))
    tracked = max(TRACKED, size)
    groups = spaced.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("group"))
    sketches = groups.agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    # Grouped, so that an empty table gives no row instead of an empty merge.
    merged = sketches.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {size})").alias("top")).first()
    return [entry["item"] for entry in top["top"] or ()] if top else []


class Lengths:
    """Token counts of pre-tokens: the shared table, and behind it a bounded
    cache of what this worker has encoded."""

    def __init__(self, encoder, words: list[str], counts: bytes):
        self.encoder = encoder
        self.shared = dict(zip(words, np.frombuffer(counts, np.uint32).tolist()))
        self.own: dict[str, int] = {}

    def of(self, text: str) -> int:
        """The tokens of a text. What neither table holds is encoded in one
        call, since a call costs far more than a pre-token."""
        if not text:
            return 0
        parts, own = self.encoder.split(text), self.own
        found = list(map(self.shared.get, parts))
        rare = [part for part, n in zip(parts, found) if n is None]
        missing = list(set(rare).difference(own))
        if len(own) + len(missing) > CACHED:
            own.clear()
            missing = list(set(rare))
        own.update(zip(missing, map(len, self.encoder.encode(missing))))
        total = sum(filter(None, found)) + sum(map(own.__getitem__, rare))
        for part in missing:
            if len(part) > LONGEST_CACHED:
                del own[part]
        return total


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """Count the tokens of every text in ``docs`` (``doc_id``, ``text``; other
    columns are ignored) as the tokenizer's own library gives them, without
    added special tokens. ``tokenizer`` is the path of a SentencePiece model or
    of a tokenizers JSON file.

    Returns ``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens`` per row. A null
    text counts as empty. An empty table gives an empty result.
    """
    kind, content = read_tokenizer(tokenizer)
    words = frequent_words(docs, frequent)
    counts = np.array([len(ids) for ids in load_encoder(kind, content).encode(words)] if words else [], np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast((kind, content, " ".join(words), counts.tobytes(), len(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, content, words, counts, n = shared.value
        lengths = Lengths(load_encoder(kind, content), words.split(" ") if n else [], counts)
        for batch in batches:
            found = [lengths.of(text.as_py() or "") for text in batch.column("text")]
            arrays = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of
    a training sequence."""
    counted = count_tokens(load_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
