"""Tokenizing lines into words.

A word is what ``String.split(" ")`` gives for a line: only U+0020
separates, runs of spaces give empty words, trailing spaces give none, and
nothing is normalised, so 'a', 'A' and 'a,' are three words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import java_split


def tokenize(df: DataFrame, col: str = "line", sep: str = " ", keep: Sequence[str] = (),
             pos: str | None = None, out: str = "word") -> DataFrame:
    """One row per word of every line: *keep, [pos,] word.

    With ``pos`` the word's 0-based position in its line is kept too. A null
    line gives no words, the empty line one empty word.
    """
    words = java_split(col, sep)
    if pos:
        return df.select(*keep, F.posexplode(words).alias(pos, out))
    return df.select(*keep, F.explode(words).alias(out))


def drop_empty(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop null and '' words; whitespace such as a tab or CR stays a word."""
    return df.filter(F.col(col) != "")
