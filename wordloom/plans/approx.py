"""Approximate summaries: distinct words, heavy hitters and length quantiles.

Sketches aggregate partially on every task and merge after the shuffle, so
each task sends one small sketch instead of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, java_split, sketch_key
from wordloom.operators.counts import count_by
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.plans.corpus import corpus_words
from wordloom.plans.topics import topic_messages

# HyperLogLog size for the corpus-wide distinct count: 2^16 buckets give a
# relative standard error of about 0.4%.
CORPUS_LG_K = 16
# Share of all word occurrences a heavy hitter holds at least.
HEAVY_SHARE = 0.001
QUANTILES = (0.5, 0.9, 0.99)
# Rank accuracy of the quantile sketch: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_corpus_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words of the corpus, one row."""
    words = corpus_words(spark, tables_dir)
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("word"), CORPUS_LG_K)).cast("double").alias("distinct_words")
    )


def approx_topic_heavy_hitters(spark: SparkSession, tables_dir: str,
                               share: float = HEAVY_SHARE) -> DataFrame:
    """Words of topic 'spark' holding at least ``share`` of its non-empty
    words, with their counts: word, count.

    The counts come from a partially aggregated count per word, so they are
    exact; the threshold applies to the total from the same aggregate.
    """
    msgs = topic_messages(spark, tables_dir, ["value"]).select(decode_utf8("value").alias("line"))
    counts = count_by(drop_empty(tokenize(msgs)), "word")
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").cast("double").alias("count")
    )


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the number of words per message: q, words.

    Messages with a null value are left out; empty words count.
    """
    msgs = topic_messages(spark, tables_dir, ["value"]).filter(F.col("value").isNotNull())
    lengths = msgs.select(F.size(java_split(decode_utf8("value"))).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = lengths.agg(F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("v"))
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("words"))).alias("r")).select(
        F.col("r.q").cast("double").alias("q"), F.col("r.words").cast("bigint").alias("words")
    )
