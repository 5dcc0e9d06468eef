"""Jobs on the corpus vocabulary: spellings and corrections of a word, neighbouring
words, the words that characterise a file, and a search index. Empty words are no
words here."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordloom.functions.text import java_split
from wordloom.operators.counts import count_by, top_k_per_group
from wordloom.operators.joins import checked_broadcast
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.plans.corpus import corpus_files, corpus_lines, nonempty_word_counts
from wordloom.session import materialize, save_table
from wordloom.sources.files import file_lines
from wordloom.sources.tables import spread

KEYWORDS = 10
# Scores that differ by less than this share are equal.
SAME_SCORE = 1e-9
# A correction is a word this many times as frequent; shorter words have too many neighbours.
MORE_FREQUENT = 20
SHORTEST_TYPO = 5


@lru_cache(maxsize=100_000)
def base_form(word: str) -> str:
    """A word without case, attached punctuation and accent encoding: composed,
    stripped of what isn't a letter, mark or number at its ends, and case-folded."""
    word = unicodedata.normalize("NFC", word)
    start, end = 0, len(word)
    while start < end and unicodedata.category(word[start])[0] not in "LMN":
        start += 1
    while start < end and unicodedata.category(word[end - 1])[0] not in "LMN":
        end -= 1
    return unicodedata.normalize("NFC", word[start:end].casefold())


def with_base_forms(words: DataFrame) -> DataFrame:
    """Add ``base``, the base form of the column ``word``. Meant for words that were
    counted before, so that few of them reach Python."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = pa.array(map(base_form, batch.column("word").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, bases], names=[*batch.schema.names, "base"])

    return words.mapInArrow(fold, StructType([*words.schema.fields, StructField("base", StringType())]))


def corpus_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that an exact count splits over several spellings: base, spellings,
    count, main_spelling (the most frequent one) and main_count.

    Words are counted first, so Python folds each distinct word once and not each
    of its occurrences.
    """
    folded = with_base_forms(nonempty_word_counts(spark, tables_dir)).filter("base <> ''")
    first = F.min(F.struct((-F.col("count")).alias("less"), "word"))
    grouped = folded.groupBy("base").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("count").cast("bigint").alias("count"), first.alias("first")
    )
    return grouped.filter("spellings > 1").select(
        "base", "spellings", "count", F.col("first.word").alias("main_spelling"), (-F.col("first.less")).alias("main_count")
    )


def word_pairs(lines: DataFrame) -> DataFrame:
    """Neighbouring words of every line, however many spaces lie between them:
    word, next_word, once for each place."""
    found = lines.select(F.array_remove(java_split("line"), "").alias("words")).filter(F.size("words") > 1)
    pairs = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("word"), F.slice("words", F.lit(2), F.size("words") - 1).alias("next_word")
    )
    return found.select(F.inline(pairs).alias("word", "next_word"))


def corpus_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which word follows which, and how likely: word, next_word, count, share (of
    all pairs with the same first word).

    Tasks count their own pairs before any are sent, so a very common first word
    costs a row for each different follower. The counts are stored, since the
    totals per first word read them too.
    """
    counts = materialize(count_by(word_pairs(corpus_lines(spark, tables_dir)), "word", "next_word"), "word_pairs")
    totals = checked_broadcast(counts.groupBy("word").agg(F.sum("count").alias("total")))
    return counts.join(totals, "word").select("word", "next_word", "count", (F.col("count") / F.col("total")).alias("share"))


def top_scored(scored: DataFrame, k: int, by: str) -> DataFrame:
    """The k rows with the largest ``score`` in each group, numbered by ``rank``.
    Nearly equal scores are ties, which go by ``word``.

    The k-th largest score decides the ties that are cut: whatever nearly equals it
    is ranked by word alone. Groups are never sorted whole, since each task keeps
    its first k rows.
    """
    scored = materialize(scored, "scores")
    last = top_k_per_group(scored, k, [by], [F.desc("score")]).groupBy(by).agg(F.min("score").alias("last"))
    near = F.abs(F.col("score") - F.col("last")) < SAME_SCORE * F.col("last")
    leveled = scored.join(last, by).withColumn("level", F.when(near, F.col("last")).otherwise(F.col("score")))
    chosen = top_k_per_group(leveled, k, [by], [F.desc("level"), F.asc("word")]).drop("rank")
    # Only k rows a group are left. A new level begins where the score falls.
    down = Window.partitionBy(by).orderBy(F.desc("score"))
    falls = F.coalesce(F.lag("score").over(down) - F.col("score") >= SAME_SCORE * F.col("score"), F.lit(True))
    levels = chosen.withColumn("falls", falls.cast("int")).withColumn("level", F.sum("falls").over(down.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.row_number().over(Window.partitionBy(by).orderBy("level", "word")).cast("int")
    return levels.select(*scored.columns, rank.alias("rank"))


def corpus_file_keywords(spark: SparkSession, tables_dir: str, k: int = KEYWORDS) -> DataFrame:
    """The words that are frequent in a file and rare in the others (tf-idf):
    file_id, path, rank, word, count, files, score.

    The score is the count times ln(N / files), for N files with words. Words that
    all files have score 0 and are left out.
    """
    files = corpus_files(spark, tables_dir)
    lines = file_lines(spread(files.select("file_id", "content")), keep=("file_id",))
    counts = materialize(count_by(drop_empty(tokenize(lines, keep=("file_id",))), "file_id", "word"), "file_words")
    n_files = counts.select(F.count_distinct("file_id")).scalar()
    spread_over = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(spread_over, "word").withColumn("score", F.col("count") * F.log(n_files / F.col("files")))
    top = top_scored(scored.filter("score > 0"), k, "file_id")
    return top.join(files.select("file_id", "path"), "file_id").select(
        "file_id", "path", "rank", "word", "count", "files", "score"
    )


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new search index of the corpus: term, file_id, path, count (occurrences in the
    file) and lines (the numbers of the lines that hold it, ascending).

    Terms are base forms, so a word is found whatever its case, attached punctuation
    or accent encoding. The index is written in the order of its terms, which lets
    ``look_up`` skip the parts that can't hold a term.
    """
    files = spread(corpus_files(spark, tables_dir).select("file_id", "path", "content"))
    keys = ["file_id", "path"]
    words = drop_empty(tokenize(file_lines(files, keep=keys), keep=(*keys, "line_no")))
    held = words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"), F.collect_set("line_no").alias("lines"))
    terms = with_base_forms(held).filter("base <> ''").groupBy(F.col("base").alias("term"), *keys).agg(
        F.sum("count").alias("count"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines")
    )
    # The file is part of the order, so that a term of very many files is spread too.
    ordered = terms.repartitionByRange("term", "file_id").sortWithinPartitions("term", "file_id")
    return save_table(ordered, "search_index")


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The rows of a search index for a word in any spelling. A word without letters,
    marks or numbers has none."""
    return index.filter(F.col("term") == base_form(word))


def _shortened(word: Column) -> Column:
    """A word as it is, and without each of its characters: rest, at, gone."""
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)).alias("rest"),
        i.alias("at"),
        F.substr(word, i, F.lit(1)).alias("gone"),
    ))
    whole = F.struct(word.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))
    return F.concat(F.array(whole), without)


def corrections(counts: DataFrame) -> DataFrame:
    """Likely typos among distinct words (``word``, ``count``), each with the most
    frequent word that one edit makes of it: word, count, correction, correction_count.

    An edit inserts, deletes or replaces a character or swaps two neighbours. Words one
    edit apart become equal when each loses at most one character, so they meet in
    a join on what is left. Few words share such a rest, however large the corpus is.
    """
    typos = counts.filter(F.length("word") >= SHORTEST_TYPO).select("word", "count", F.inline(_shortened(F.col("word"))))
    frequent = counts.filter(F.col("count") >= MORE_FREQUENT).select(
        F.col("word").alias("correction"), F.col("count").alias("correction_count"), F.inline(_shortened(F.col("word"))).alias("rest", "to", "new")
    )
    one_lost = (F.col("at") == 0) | (F.col("to") == 0)
    swapped = (F.abs(F.col("at") - F.col("to")) == 1) & (F.col("gone") == F.col("new"))
    one_edit = one_lost | (F.col("at") == F.col("to")) | swapped
    near = typos.join(frequent, "rest").filter((F.col("correction_count") >= MORE_FREQUENT * F.col("count")) & one_edit)
    best = F.min(F.struct((-F.col("correction_count")).alias("less"), "correction"))
    return near.groupBy("word", "count").agg(best.alias("best")).select(
        "word", "count", F.col("best.correction").alias("correction"), (-F.col("best.less")).alias("correction_count")
    )


def corpus_word_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely typos and damaged characters of the corpus, by base form, with the far
    more frequent word that each is one letter away from."""
    folded = with_base_forms(nonempty_word_counts(spark, tables_dir)).filter("base <> ''")
    counts = folded.groupBy(F.col("base").alias("word")).agg(F.sum("count").alias("count"))
    return corrections(materialize(counts, "base_forms"))
