"""Expressions for the binary cells of the word-totals store.

A count cell holds a 4-byte big-endian two's-complement integer and a date
cell the ASCII text 'yyyyMMdd'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.cols import as_col

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def int32_be(value: Column | str, short_as: Column | int | None = None) -> Column:
    """Read the first 4 bytes of a value as a big-endian signed integer.

    A value shorter than 4 bytes gives ``short_as`` (null by default); a
    null value gives null.
    """
    v = as_col(value)
    unsigned = F.conv(F.hex(F.substring(v, 1, 4)), 16, 10).cast("bigint")
    signed = unsigned - F.when(unsigned >= F.lit(2**31), F.lit(2**32)).otherwise(F.lit(0))
    fallback = short_as if isinstance(short_as, Column) else F.lit(short_as).cast("bigint")
    return F.when(v.isNull(), F.lit(None).cast("bigint")).when(
        F.octet_length(v) >= 4, signed
    ).otherwise(fallback)


def int64_be(value: Column | str) -> Column:
    """Read 8 bytes as a big-endian signed integer."""
    return F.conv(F.hex(as_col(value)), 16, -10).cast("bigint")


def int32_be_bytes(count: Column | str) -> Column:
    """Encode a count as 4 big-endian two's-complement bytes.

    A count outside the signed 32-bit range raises an error instead of
    wrapping or being cut.
    """
    c = as_col(count).cast("bigint")
    hex16 = F.lpad(F.hex(c), 16, "0")
    encoded = F.unhex(F.substring(hex16, 9, 8))
    return F.when(
        (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX)),
        F.raise_error(F.concat(F.lit("count does not fit 32 bits: "), c.cast("string"))),
    ).otherwise(encoded).cast("binary")


def is_day_text(value: Column | str) -> Column:
    """True when bytes are 8 ASCII digits naming a real Gregorian day."""
    text = as_col(value).cast("string")
    return (
        (F.octet_length(as_col(value)) == 8)
        & text.rlike("^[0-9]{8}$")
        & F.try_to_date(text, "yyyyMMdd").isNotNull()
    )


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    return F.encode(as_col(text), "UTF-8")
