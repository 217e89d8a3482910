"""Parse timestamp text of mixed formats into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: a date written YYYY-MM-DD or YYYY/MM/DD (one separator
# throughout), alone or followed by a space or 'T', HH:MM:SS, an optional
# fraction of up to six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def parse_timestamp_text(text: Column | str) -> Column:
    """Instant for ``text``, or NULL when it is not an accepted timestamp.

    Text without a zone is UTC; an offset is applied. Impossible dates and
    times (31 February, hour 25) give NULL because the strict parser rejects
    them. The current date is never used, so a bare time or number is NULL.
    The pattern is matched once and rewritten once into
    'date|hh:mm:ss|fraction|zone'; the rest is plain string slicing.
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = F.regexp_replace(c, TIMESTAMP_TEXT_PATTERN, "$1-$3-$4|$5:$6:$7|$8|$9")
    date = F.substring_index(parts, "|", 1)
    clock = F.substring_index(F.substring_index(parts, "|", 2), "|", -1)
    fraction = F.substring_index(F.substring_index(parts, "|", 3), "|", -1)
    zone = F.substring_index(parts, "|", -1)
    canonical = F.concat(
        date,
        F.lit(" "),
        F.when(clock == "::", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def epoch_nanos_to_timestamp(value: Column | str) -> Column:
    """Instant for a count of nanoseconds since 1970, truncated to microseconds.

    An integer column in the place of a timestamp always holds nanoseconds: so Spark reads nanosecond
    Parquet timestamps, and so data-frame libraries read plain integers.
    """
    nanos = (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")
    return F.timestamp_micros(F.floor(nanos / F.lit(1000)).cast("long"))
