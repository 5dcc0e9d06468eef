"""Column expressions for text: decoding bytes, cutting lines and splitting fields.

Everything here builds a Catalyst expression, so it runs inside whole-stage
codegen on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.cols import as_col

# Line endings: a CR LF pair is one ending, and a lone CR or LF is one too.
LINE_ENDING = r"\r\n|\r|\n"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, each ill-formed sequence becoming U+FFFD.

    Replacement follows the Unicode maximal-subpart practice. A byte-order
    mark is kept as U+FEFF. Null stays null and empty bytes give ''.
    """
    return F.make_valid_utf8(as_col(col).cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(as_col(col).cast("string"))


def split_lines(text: Column | str) -> Column:
    """Cut text into its lines, endings excluded.

    A final ending adds no line, so '' has no lines, 'a\\n' one and '\\n' one
    empty line.
    """
    parts = F.split(as_col(text), LINE_ENDING, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def java_split(col: Column | str, sep: str = " ") -> Column:
    """Split a string on one literal character the way ``String.split`` does.

    Every separator splits, so runs of it give empty strings and a leading
    one gives a leading ''. Trailing empty strings are dropped: a string made
    only of separators gives [] while '' gives ['']. Null gives null.
    """
    if len(sep) != 1:
        raise ValueError(f"a separator is one character: {sep!r}")
    c = as_col(col)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep if sep.isalnum() else "\\" + sep, -1))
    )


def prefix(col: Column | str, text: str) -> Column:
    """Put a fixed label right before a value, adding nothing between."""
    return F.concat(F.lit(text), as_col(col))


def format_pair(word: Column | str, count: Column | str, style: str = "tuple") -> Column:
    """Render a word and its count as a log line.

    ``tuple`` gives '(word,count)' and ``arrow`` gives 'word => count'.
    """
    w, n = as_col(word), as_col(count).cast("string")
    if style == "tuple":
        return F.concat(F.lit("("), w, F.lit(","), n, F.lit(")"))
    if style == "arrow":
        return F.concat(w, F.lit(" => "), n)
    raise ValueError(f"unknown style {style!r}")


def sketch_key(col: Column | str) -> Column:
    """A word made non-empty for sketches, one-to-one with the word.

    Sketch functions skip empty strings, while the empty word is a word; a
    fixed leading character keeps every word distinct and none empty.
    """
    return F.concat(F.lit("w"), as_col(col))
