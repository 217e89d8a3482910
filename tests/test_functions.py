import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import key_reject_reason, nan_to_null, parse_amount_text, parse_timestamp_text, valid_key

UTC = dt.timezone.utc

TIMESTAMP_CASES = [
    ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T10:00:00+05:30", dt.datetime(2024, 1, 1, 4, 30)),
    ("2025-01-03T01:00:00+05:30", dt.datetime(2025, 1, 2, 19, 30)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    ("2024/01/02 10:00:00", dt.datetime(2024, 1, 2, 10, 0)),
    ("2024/01/02", dt.datetime(2024, 1, 2)),
    ("2025-01-19 02:53:52.669391", dt.datetime(2025, 1, 19, 2, 53, 52, 669391)),
    ("2025-01-19 02:53:52.5", dt.datetime(2025, 1, 19, 2, 53, 52, 500000)),
    ("2025-01-19T02:53:52.25-01:00", dt.datetime(2025, 1, 19, 3, 53, 52, 250000)),
    ("2024", None),
    ("10:00:00", None),
    ("epoch", None),
    ("01/02/2024", None),
    ("14/02/2025 10:00", None),
    ("31-02-2025 10:00", None),
    ("2025-02-31 10:00:00", None),
    ("2025-02-30", None),
    ("2025-01-01 25:00:00", None),
    ("2024-01-01/10:00:00", None),
    ("2024-01/02", None),
    ("2025-01-19 02:53:52.1234567", None),
    ("N/A", None),
    ("yesterday", None),
    ("0", None),
    ("00/00/0000", None),
    ("", None),
    (" 2024-01-01", None),
    (None, None),
]


def test_parse_timestamp_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    got = {r.t: r.p for r in df.select("t", parse_timestamp_text("t").alias("p")).collect()}
    for text, want in TIMESTAMP_CASES:
        value = got[text]
        if want is None:
            assert value is None, text
        else:
            assert value.replace(tzinfo=None) == want, text


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2024-01-01 10:00:00",)], "t string")
        value = df.select(F.unix_micros(parse_timestamp_text("t")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == int(dt.datetime(2024, 1, 1, 10, tzinfo=UTC).timestamp() * 1_000_000)


@pytest.mark.parametrize(
    "text, want",
    [
        ("12.50", 12.5), ("  -7.25 ", -7.25), ("+3", 3.0), ("0", 0.0), ("1000000000.99", 1000000000.99),
        ("\t42.0\n", 42.0), ("1,234.50", None), ("N/A", None), ("", None), (None, None), ("1e5", None),
        (".5", None), ("5.", None), ("--1", None), ("NaN", "nan"),
    ],
)
def test_parse_amount_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    value = df.select(parse_amount_text("t").alias("a")).first().a
    if want == "nan":
        assert value is not None and math.isnan(value)
    else:
        assert value == want


def test_nan_to_null_keeps_other_values(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (0.0,), (-1.5,), (1e300,)], "a double")
    got = [r.a for r in df.select(nan_to_null("a").alias("a")).collect()]
    assert got == [None, None, 0.0, -1.5, 1e300]


def test_key_rules(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("TX1 ",), ("TX1",)], "k string")
    rows = df.select("k", valid_key("k").alias("ok"), key_reject_reason("k").alias("why")).collect()
    assert [(r.k, r.ok, r.why) for r in rows] == [
        (None, False, "null_key"), ("", False, "empty_key"), (" ", True, None), ("TX1 ", True, None), ("TX1", True, None),
    ]


def test_integer_timestamps_are_nanoseconds_of_any_age(spark):
    from ledgerlake.functions.timestamps import epoch_nanos_to_timestamp

    values = [1704103200000000999, 76204800000000000, 1000, -1000, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.t for r in df.select(epoch_nanos_to_timestamp("v").alias("t")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 10), dt.datetime(1972, 6, 1), dt.datetime(1970, 1, 1, 0, 0, 0, 1),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None,
    ]
