"""A corpus pipeline: from raw documents to token ids of a training mixture.

Each stage takes the documents its predecessor kept, with all their columns, and
is also usable alone: ``(spark, docs, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import language, mixing, near_dedup, piece_transducer, substrings
from wordloom.llm.tokenizers import tokenizer_path
from wordloom.session import materialize
from wordloom.sources.tables import load_table

# A text of which a language contains fewer n-grams than this is no prose in it.
MIN_LANGUAGE_SCORE = 0.3


def _text_apart(docs: DataFrame) -> DataFrame:
    """The documents as ``doc_id``, ``text`` and ``row``, which holds every column
    but the text, so that a text travels once."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _restored(rows: DataFrame, columns: list[str], new: dict[str, Column]) -> DataFrame:
    """The named columns, from ``new`` or else from ``row``."""
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones know.

    Documents whose text is null, empty or without letters go. Repeated rows are
    judged alike, and an empty table stays empty.
    """
    model = language.train(docs)
    found = language.identify(_text_apart(docs), model, carry=("text", "row"))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restored(found.filter(known), docs.columns, {"text": F.col("text")})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows.

    Documents without words are nobody's duplicates, and documents without a
    doc_id stay unless another row repeats them. An empty table stays empty.
    """
    dropped = near_dedup.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left without words.

    Documents that had no words before, and those without a doc_id, stay as they
    are. Repeated rows are cut alike, and an empty table stays empty.
    """
    cut = substrings.remove_repeats(_text_apart(docs), carry=("row",)).filter("n_removed = 0 or n_removed < n_words")
    text = F.col("kept_text")
    return _restored(cut, docs.columns, {"text": text, "n_chars": F.length(text).cast("long")})


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use each document as often as its rate says: as many times as the rate has
    whole parts, and once more for a share of the documents, chosen by a hash, that
    equals the rest. Every domain so gets the tokens it should have.

    Documents without text have a rate like others and add no tokens. Repeated rows
    are drawn alike, and an empty table stays empty.
    """
    mixed = mixing.mix(docs, mixing.labelled_domains(spark, tables_dir))
    drawn = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("int")
    used = mixed.withColumn("copies", copies.cast("int")).filter("copies > 0")
    return used.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and its text decoded from them.

    A null text counts as empty and has no ids. Repeated rows stay.
    """
    return piece_transducer.encode_documents(docs, tokenizer_path(piece_transducer.TOKENIZER))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("domain mixing", mix_domains),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written before the
    next one reads it."""
    docs = load_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
