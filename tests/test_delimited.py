import datetime as dt

from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources.delimited import read_delimited, write_delimited

# Made-up rows whose strings carry the characters a delimited format can break on.
ROWS = [
    ("t1", "a\tb", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), 5411, 'say "hi"', 0.1 + 0.2, "D", "line1\nline2"),
    (" ", "", None, None, "  padded  ", -0.0, None, "naïve ₹ café"),
    ("t3 ", None, dt.datetime(2100, 1, 1), 2**62, "", 1e300, "REV", ""),
    ("t4", "back\\slash", dt.datetime(1999, 12, 31, 23, 59, 59), -1, "\\N", 5e-324, "d", None),
]


def test_roundtrip_is_exact_except_null_marker(spark, scratch):
    df = spark.createDataFrame(ROWS, TXN_SCHEMA)
    write_delimited(df, f"{scratch}/tsv")
    back = {r.transaction_id: tuple(r) for r in read_delimited(spark, f"{scratch}/tsv", TXN_SCHEMA).collect()}
    want = {r[0]: r for r in ROWS}
    assert set(back) == set(want)
    for k in ("t1", " ", "t3 "):
        assert back[k] == want[k], k
    # A string equal to the NULL marker itself is the one permitted loss.
    assert back["t4"][4] is None and back["t4"][:4] == want["t4"][:4] and back["t4"][5:] == want["t4"][5:]


def test_csv_with_header_roundtrip(spark, scratch):
    df = spark.createDataFrame(ROWS[:3], TXN_SCHEMA)
    write_delimited(df, f"{scratch}/csv", sep=",", header=True)
    back = read_delimited(spark, f"{scratch}/csv", TXN_SCHEMA, sep=",", header=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS[:3], key=str)
