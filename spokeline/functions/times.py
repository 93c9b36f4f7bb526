"""Date and time expressions for zone-less wall-clock text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip times are zone-less text in this layout.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TRIP_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Extraction stamps: ISO local time with six fraction digits.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def start_date(c: Column) -> Column:
    """DATE of a valid ``yyyy-MM-dd HH:mm:ss`` time, else null.

    The day is read from the text itself, so the session time zone cannot move
    a trip to another day. A trip belongs wholly to the day it starts.
    """
    valid = c.rlike(_TRIP_TIME_TEXT) & F.try_to_timestamp(c, F.lit(TRIP_TIME_FORMAT)).isNotNull()
    return F.when(valid, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def trip_time(c: Column) -> Column:
    """TIMESTAMP_NTZ of a valid ``yyyy-MM-dd HH:mm:ss`` time, else null."""
    return F.when(c.rlike(_TRIP_TIME_TEXT), c.try_cast("timestamp_ntz"))


def year_month(day: Column) -> Column:
    """``yyyy-MM`` text of a date; null with it."""
    return F.date_format(day, "yyyy-MM")


def iso_local_time(c: Column) -> Column:
    """TIMESTAMP_NTZ of ISO local text, with or without a fraction; null when unreadable."""
    return c.try_cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    """The TIMESTAMP_NTZ at which the hour of ``ts`` begins.

    Taken from its text, since ``date_trunc`` would read it in the session's time zone.
    """
    return F.concat(F.substring_index(ts.cast("string"), ":", 1), F.lit(":00:00")).try_cast("timestamp_ntz")


def iso_micros_text(ts: Column) -> Column:
    """Zone-less ISO text with six fraction digits, e.g. ``2024-01-01T00:00:00.000000``."""
    return F.date_format(ts, ISO_MICROS_FORMAT)
