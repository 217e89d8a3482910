"""Amount conversion and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits, then an optional point and fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount_text(text: Column | str) -> Column:
    """Double for amount text; 'NaN' gives NaN, anything else unparsable gives NULL.

    Surrounding white space is ignored. Grouped digits such as '1,234.50',
    words, '' and NULL give NULL, and a bad value never fails the job.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return (
        F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.try_cast("double"))
        .when(trimmed == "NaN", F.lit(float("nan")))
    )


def nan_to_null(value: Column | str) -> Column:
    """NULL where ``value`` is NaN, else ``value``, so aggregates skip it."""
    v = _col(value)
    return F.when(~F.isnan(v), v)
