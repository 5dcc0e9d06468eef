"""Line-first quality rules for documents.

Every line of a text is judged on its own: does it read as a sentence, is it
a navigation bar, is it boilerplate. Failing lines are removed, and a document
that loses too much of its text with them is rejected, as is one that is very
short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.columns import BLANKS, window_hashes, words
from wordloom.sources.tables import load_table

SYMBOLS = "#*$%&|<>"

# A line of prose ends its sentence, perhaps inside quotes or brackets.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$"
# Marks that decorate words instead of ending sentences: "token###", "NOW!!". A match
# begins only where a run of marks does and never gives any back, so long runs cost
# no more than letters.
DECORATED_WORD = r"(?:(?<![#*$%&<>|~^=_])[#*$%&<>|~^=_]++|(?<![!?])[!?]{2,}+)(?:[\x20\x09-\x0D]|$)"
# What stands between the entries of menus and breadcrumb trails.
MENU_MARK = r"(?:^|[\x20\x09])[|>»›•·/](?=[\x20\x09]|$)"
# Phrases of page furniture and legal notices.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|privacy policy|cookie policy|uses cookies|accept cookies|terms of (?:use|service)"
    r"|copyright \d{4}|\(c\) \d{4}|licensed under|enable javascript|click here|sign up|log ?in to|subscribe to)\b"
)


def _covered(starts: Column, size: int) -> Column:
    """How many words the windows at these ascending starts cover."""
    step = lambda seen, start: F.struct(
        (start + size).alias("end"), (seen["n"] + start + size - F.greatest(start, seen["end"])).alias("n")
    )
    return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda seen: seen["n"])


def repeated_words(hashes: Column, size: int) -> Column:
    """How many words lie in windows that occur twice or more in their text,
    from the hashes of all its windows in order."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def starts(sorted_: Column) -> Column:
        same = lambda item, other: F.coalesce(item["h"] == F.get(sorted_, other)["h"], F.lit(False))
        twice = F.filter(sorted_, lambda item, i: same(item, i - 1) | same(item, i + 1))
        return F.array_sort(F.transform(twice, lambda item: item["at"]))

    counted = F.transform(F.array(placed), lambda sorted_: _covered(starts(sorted_), size))[0]
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(counted)


def line_fails(line: Column, max_decorated: float = 0.3, max_menu: float = 0.2) -> Column:
    """Whether a line is to be removed: it has words but doesn't end a
    sentence, is full of decorated words or menu marks, or is boilerplate."""
    n = F.greatest(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    return (
        ~line.rlike(SENTENCE_END)
        | (F.regexp_count(line, F.lit(DECORATED_WORD)) > max_decorated * n)
        | (F.regexp_count(line, F.lit(MENU_MARK)) > max_menu * n)
        | line.rlike(BOILERPLATE)
    )


def clean_documents(
    docs: DataFrame,
    min_words: int = 10,
    window: int = 5,
    max_repeat_pct: int = 20,
    max_lost: float = 0.5,
) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``; other columns
    are ignored) and clean it line by line, in one pass without a shuffle.

    Returns one row per input row: the counts ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` (words in ``window``-word
    windows found twice or more); ``clean_text``, the lines that passed;
    ``lost``, the share of the characters removed with the others;
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them repeated) and ``kept``, true when that
    isn't so and at most ``max_lost`` of the text was removed.

    A null text counts as empty: no words, not kept. Repeated rows are judged
    alike. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"), F.split(text, "\n").alias("lines"))
    lines = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    passed = F.filter(lines, lambda line: ~line_fails(line))
    hashes = F.when(F.size("words") >= window, window_hashes(F.col("words"), window)).otherwise(
        F.array().cast("array<bigint>")
    )
    cut = split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        lines.alias("lines"),
        F.array_join(passed, "\n").alias("clean_text"),
        hashes.alias("hashes"),
    )
    visible = lambda text: F.length(F.translate(text, BLANKS, ""))
    counted = cut.select(
        "doc_id",
        "n_words",
        visible(F.col("text")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes"), window).cast("long").alias("n_repeat_words"),
        "clean_text",
        visible(F.col("clean_text")).alias("left"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    lost = 1 - F.col("left") / F.greatest(F.col("word_chars"), F.lit(1))
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost <= max_lost)).alias("kept"),
        lost.alias("lost"),
        "clean_text",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return clean_documents(load_table(spark, tables_dir, "documents")).drop("clean_text")
