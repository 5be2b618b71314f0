"""ISO-8601 rendering and parsing of UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction, then 'Z', '+HH:MM' or '+HHMM' (either sign).
ISO_OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp whose session-zone rendering is the instant's UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction only when it is not zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))) \
        .otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")))


def parse_iso_offset(text: Column) -> Column:
    """The instant of an ISO-8601 date-time with an explicit offset, else NULL."""
    return F.when(text.rlike(ISO_OFFSET_PATTERN), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def from_epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(millis)
