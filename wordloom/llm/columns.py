"""Column expressions the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for
    a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, size: int) -> Column:
    """One 64-bit hash per window of ``size`` consecutive words; one for the
    whole sequence when it is shorter, none when there are no words."""

    def windows(hashes: Column) -> Column:
        after = lambda i: [F.get(hashes, i + k) for k in range(1, size)]
        each = F.transform(hashes, lambda first, i: F.xxhash64(first, *after(i)))
        return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1)))

    return let(F.transform(words, lambda word: F.xxhash64(word)), windows)
