"""Time expressions: fixed batches of a timestamp and UTC day stamps.

They work on microseconds since the epoch, so the result does not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.cols import as_col

MICROS_PER_DAY = 86_400_000_000

# The batch interval of every streaming job, in seconds.
BATCH_SECONDS = 5


def batch_start(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``.

    This is a tumbling window on the timestamp: every record lands in exactly
    one interval, and late records land in the interval of their own stamp.
    """
    micros = F.unix_micros(as_col(ts))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a DATE."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def day_stamp(ts: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """The UTC day of a timestamp as text, 'yyyyMMdd' by default."""
    return F.date_format(utc_date(ts), fmt)


def date_stamp(as_of: dt.date | str | None = None, fmt: str = "yyyyMMdd") -> Column:
    """A day as 'yyyyMMdd': ``as_of`` when given, else the current date.

    The current date is fixed once per query, as the batch jobs take their
    date once per batch.
    """
    if as_of is None:
        return F.date_format(F.current_date(), fmt)
    if isinstance(as_of, str) and len(as_of) == 8 and as_of.isdigit():
        return F.lit(as_of)
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return F.lit(day.strftime("%Y%m%d"))
