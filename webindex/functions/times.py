"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(SECONDS_PER_HOUR * MICROS_PER_SECOND))
    )
