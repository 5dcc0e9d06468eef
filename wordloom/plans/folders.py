"""Jobs over a folder of text files too large for one task each."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import format_pair
from wordloom.operators.counts import count_by, top_k
from wordloom.operators.tokens import tokenize
from wordloom.plans.corpus import TOP_WORDS, TOTAL_LABEL
from wordloom.session import materialize
from wordloom.sources.files import read_text_lines

log = logging.getLogger("wordloom.jobs")


def folder_word_counts(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Occurrences of every distinct word in each file of a folder: path, word, count.

    Files are read in pieces, so none has to fit into a task. At INFO level the most
    frequent words of all files are logged as '(word,count)' lines, then the total.
    """
    counts = materialize(count_by(tokenize(read_text_lines(spark, folder, glob), keep=("path",)), "path", "word"), "folder_words")
    if log.isEnabledFor(logging.INFO):
        totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
        for row in top_k(totals, TOP_WORDS).orderBy("rank").select(format_pair("word", "count").alias("text")).collect():
            log.info("%s", row["text"])
        log.info("%s%s", TOTAL_LABEL, counts.agg(F.sum("count")).first()[0] or 0)
    return counts
