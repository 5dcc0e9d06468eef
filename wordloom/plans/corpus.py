"""Jobs over the landed corpus: a folder of prose files, one row per file.

Every job reads ``corpus_files`` (path, modified, content), decodes each
file as UTF-8, cuts it into lines and splits lines into words on single
spaces. Byte copies of a file are counted as files of their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import LINE_ENDING, decode_utf8, format_pair, is_utf8, java_split, split_lines
from wordloom.operators.counts import count_by, top_k, top_k_per_group
from wordloom.operators.files import file_checks
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.session import save_table
from wordloom.sources.files import file_lines
from wordloom.sources.tables import load_table, spread

log = logging.getLogger("wordloom.jobs")

TOP_WORDS = 10
TOTAL_LABEL = "Nº words: "


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "corpus_files")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, line_no, line for every line of every corpus file."""
    files = spread(corpus_files(spark, tables_dir).select("path", "content"))
    return file_lines(files)


def corpus_words(spark: SparkSession, tables_dir: str, pos: bool = False) -> DataFrame:
    lines = corpus_lines(spark, tables_dir)
    if pos:
        return tokenize(lines, keep=("path", "line_no"), pos="pos")
    return tokenize(lines, keep=("path",))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus folder read as text: path, line_no, line, in file order."""
    return corpus_lines(spark, tables_dir)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every line: path, line_no, pos, word."""
    return corpus_words(spark, tables_dir, pos=True).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word: word, count."""
    return count_by(corpus_words(spark, tables_dir), "word")


def nonempty_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct non-empty word: word, count.

    The empty words that doubled spaces make are dropped before counting;
    tabs, CR and no-break spaces stay inside words.
    """
    return count_by(drop_empty(corpus_words(spark, tables_dir)), "word")


def corpus_top_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words with the corpus's total word count.

    rank, word, count, total_words. The total is a scalar subquery over the
    same counts, so it is one extra aggregate over the shuffled counts. At
    INFO level the top words are logged as '(word,count)' lines, then the
    total word count.
    """
    counts = corpus_word_counts(spark, tables_dir)
    total = counts.select(F.sum("count")).scalar()
    top = top_k(counts, k).select(
        "rank", "word", "count", F.coalesce(total, F.lit(0)).cast("bigint").alias("total_words")
    )
    if log.isEnabledFor(logging.INFO):
        rows = top.orderBy("rank").collect()
        for row in rows:
            log.info("(%s,%s)", row["word"], row["count"])
        log.info("%s%s", TOTAL_LABEL, rows[0]["total_words"] if rows else 0)
    return top


def corpus_top_words_report(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The top words as log lines '(word,count)', then 'Nº words: <total>'.

    n, text; n is the line's position.
    """
    counts = corpus_word_counts(spark, tables_dir)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"))
    lines = top_k(counts, k).select(F.col("rank").alias("n"), format_pair("word", "count").alias("text"))
    last = total.select(
        (F.lit(1) + lines.select(F.count(F.lit(1))).scalar()).cast("int").alias("n"),
        F.concat(F.lit(TOTAL_LABEL), F.col("total").cast("string")).alias("text"),
    )
    return lines.unionByName(last)


def corpus_total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total_words, distinct_words, total_lines of the whole corpus, one row.

    One pass: every line yields its words, or one null row when it has none,
    so lines are the rows at position 0 or with no position.
    """
    lines = corpus_lines(spark, tables_dir)
    rows = lines.select(F.posexplode_outer(java_split("line")).alias("pos", "word"))
    per_word = rows.groupBy("word").agg(
        F.count("pos").alias("n"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("lines"),
    )
    return per_word.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words"),
        F.count("word").cast("bigint").alias("distinct_words"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
    )


def corpus_top_words_per_file(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words of each file: path, rank, word, count."""
    counts = count_by(corpus_words(spark, tables_dir), "path", "word")
    return top_k_per_group(counts, k, by=["path"]).select("path", "rank", "word", "count")


def corpus_word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every non-empty word: how many files hold it and its total count.

    Counts per (file, word) first, so the second aggregate sees one row per
    file holding the word.
    """
    per_file = count_by(drop_empty(corpus_words(spark, tables_dir)), "path", "word")
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("count").cast("bigint").alias("count")
    )


def file_line_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: path, n_bytes, n_lines, n_empty_lines, n_words.

    One projection per file: the file's lines are an array, counted with
    array functions (no explode, shuffle or join), so an empty file simply
    gives zeros.
    """
    files = spread(corpus_files(spark, tables_dir).select("path", "content"))
    staged = files.select(
        "path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        split_lines(decode_utf8("content")).alias("lines"),
    )
    return staged.select(
        "path",
        "n_bytes",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line == "")).cast("bigint").alias("n_empty_lines"),
        F.aggregate(
            "lines", F.lit(0).cast("bigint"), lambda total, line: total + F.size(java_split(line))
        ).alias("n_words"),
    )


def corpus_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks before counting, one row per corpus file.

    path, n_bytes, has_bom, valid_utf8, endings ('none', 'lf', 'crlf', 'cr'
    or 'mixed') and same_as: the smallest other path with byte-identical
    content.
    """
    return file_checks(corpus_files(spark, tables_dir))


def clean_text(content: Column) -> Column:
    """A file's bytes as clean text: without byte-order marks at its start, read as
    Latin-1 unless all of it is UTF-8, and with every line ending as LF."""
    marks = "^\ufeff++"
    latin_marks = "^(?:\u00ef\u00bb\u00bf)++"
    text = F.when(is_utf8(content), F.regexp_replace(content.cast("string"), marks, "")).otherwise(
        F.regexp_replace(F.decode(content, "ISO-8859-1"), latin_marks, "")
    )
    return F.regexp_replace(text, LINE_ENDING, "\n")


def corpus_clean_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new clean copy of the corpus, ready to count: file_id, path, encoding
    ('utf-8' or 'latin-1'), copies (files with the same clean text) and text.

    The file with the smallest path stands for all copies. Tasks bring their own
    copies together by digest first, so a text crosses the network once per task.
    """
    files = spread(corpus_files(spark, tables_dir).select("file_id", "path", "content"))
    encoding = F.when(is_utf8("content"), "utf-8").otherwise("latin-1")
    cleaned = files.select("path", "file_id", encoding.alias("encoding"), clean_text(F.col("content")).alias("text"))
    first = F.min(F.struct("path", "file_id", "encoding", "text")).alias("first")
    distinct = cleaned.groupBy(F.sha2("text", 256).alias("digest")).agg(F.count(F.lit(1)).alias("copies"), first)
    return save_table(
        distinct.select("first.file_id", "first.path", "first.encoding", "copies", "first.text"), "clean_corpus"
    )
