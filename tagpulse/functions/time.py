"""Time parsing and labelling that does not depend on the session time zone.

Spark formats and parses timestamps in the session time zone, so UTC labels are built here
from epoch arithmetic, and parsed text always carries an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

# Service date form after its weekday is dropped, e.g. 'Mar 06 08:44:04 +0000 2024'.
SERVICE_DATE_PATTERN = "MMM dd HH:mm:ss Z yyyy"
SERVICE_DATE_REGEX = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# ISO 8601 with a zone designator ('Z' or a numeric offset) at the end.
ISO_WITH_OFFSET_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _utc_parts(ts: Column) -> tuple[Column, Column]:
    seconds = F.floor(F.unix_micros(ts) / _MICROS_PER_SECOND)
    day = F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    return day, second_of_day


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, as a DATE."""
    return _utc_parts(ts)[0]


def utc_minute_label(ts: Column) -> Column:
    """Instant floored to its UTC minute and written ``yyyy-MM-dd HH:mm``."""
    day, sod = _utc_parts(ts)
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d",
        day.cast("string"),
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
    ))


def utc_second_label(ts: Column) -> Column:
    """Instant floored to its UTC second and written ``yyyy-MM-dd HH:mm:ss``."""
    day, sod = _utc_parts(ts)
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    ))


def normalize_timestamp(text: Column) -> Column:
    """Parse ``y-M-d H:m:s`` text (one or two digits per part after the year) and reprint it
    zero-padded as ``yyyy-MM-dd HH:mm:ss``; anything else gives null instead of an error."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z"))
    shape = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$")
    return F.when(shape, utc_second_label(parsed))


def parse_created_at(text: Column) -> Column:
    """Instant denoted by a creation time in the service's text form or ISO 8601 with an offset.

    The service form is 'Wed Mar 06 08:44:04 +0000 2024'; its weekday is not checked.
    ISO fractions are kept to the millisecond.  Anything else gives null, never an error.
    """
    service = F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(SERVICE_DATE_PATTERN))
    # Spark reads no time without seconds.
    to_the_second = F.regexp_replace(text, r"^(.{16})([Z+-])", "$1:00$2")
    iso = F.timestamp_millis(F.unix_millis(to_the_second.try_cast("timestamp")))
    return F.when(text.rlike(ISO_WITH_OFFSET_REGEX), iso).when(
        text.rlike(SERVICE_DATE_REGEX), service
    )
