"""Hand-written rows covering every upsert branch, with expected silver, metrics and gold."""

import datetime as dt

import pytest

from ledgerlake.operators import gold
from ledgerlake.operators.conform import conform
from ledgerlake.operators.silver import load_metrics, rebuild_silver, standalone_silver
from ledgerlake.schema import TXN_SCHEMA

# batch, id, account, timestamp text, mcc, channel, amount, type, counterparty
GOLDEN = [
    ("b0", "t1", "a1", "2024-01-01 10:00:00", 5411, "UPI", 10.0, "D", "p1"),
    ("b0", "t1", "a1", "2024-01-01 11:00:00", 5411, "UPI", 20.0, "D", "p1"),
    ("b0", "t2", "a1", "2024-01-01 12:00:00", 5411, "UPI", 30.0, "C", "p2"),
    ("b0", "t3", "a2", "2024-01-02 09:00:00", 5812, "ATM", 40.0, "D", ""),
    ("b0", "t4", "a2", None, 5812, "ATM", 50.0, "D", None),
    ("b0", "t5", "a3", None, None, None, 60.0, "C", "p1"),
    ("b0", None, "a9", "2024-01-01 00:00:00", 1, "UPI", 999.0, "D", "p9"),
    ("b0", "", "a9", "2024-01-01 00:00:00", 1, "UPI", 999.0, "D", "p9"),
    ("b1", "t1", "a1", "2024-01-01 09:00:00", 5411, "UPI", 70.0, "D", "p1"),
    ("b1", "t2", "a1", "2024-01-01 12:00:00", 5411, "UPI", 80.0, "C", "p2"),
    ("b1", "t3", "a2", None, 5812, "ATM", 90.0, "D", "p3"),
    ("b1", "t4", "a2", "2024-01-03T01:00:00+05:30", 5812, "ATM", -10.0, "D", None),
    ("b1", "t5", "a3", None, None, None, 120.0, "C", "p1"),
    ("b1", " ", None, "2024-01-02 10:00:00", 5999, "POS", None, "D", "p4"),
]
RAW_DDL = (
    "source_file string, transaction_id string, account_id string, transaction_timestamp string, "
    "mcc_code int, channel string, amount double, txn_type string, counterparty_id string"
)


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def raw(spark):
    return conform(spark.createDataFrame(GOLDEN, RAW_DDL))


@pytest.fixture(scope="module")
def silver(raw):
    return rebuild_silver(raw).cache()


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_silver_rows(silver):
    got = {r.transaction_id: r for r in silver.collect()}
    assert set(got) == {"t1", "t2", "t3", "t4", "t5", " "}
    assert got["t1"].amount == 20.0 and got["t1"].transaction_timestamp == ts("2024-01-01 11:00:00")
    assert got["t2"].amount == 30.0
    assert got["t3"].amount == 40.0 and got["t3"].counterparty_id == ""
    assert got["t4"].amount == -10.0 and got["t4"].transaction_timestamp == ts("2024-01-02 19:30:00")
    assert got["t5"].amount == 120.0 and got["t5"].transaction_timestamp is None
    assert got[" "].account_id is None and got[" "].amount is None


def test_load_metrics(raw):
    got = sorted(rows(load_metrics(raw), ["source_file", "rows_loaded", "rows_upserted"]))
    assert got == [("b0", 5, 5), ("b1", 6, 3)]


def test_gold_daily(silver):
    assert rows(gold.gold_daily(silver)) == [
        (dt.date(2024, 1, 1), 2, 1, 50.0, 25.0, 20.0, 30.0),
        (dt.date(2024, 1, 2), 3, 1, 30.0, 15.0, -10.0, 40.0),
        (None, 1, 1, 120.0, 120.0, 120.0, 120.0),
    ]


def test_gold_by_channel(silver):
    assert sorted(rows(gold.gold_by_channel(silver)), key=str) == sorted(
        [("ATM", 2, 30.0, 15.0), ("UPI", 2, 50.0, 25.0), ("POS", 1, None, None), (None, 1, 120.0, 120.0)], key=str
    )


def test_gold_by_type(silver):
    got = sorted(rows(gold.gold_by_type(silver)), key=str)
    assert got[0] == ("C", 2, 150.0, 75.0)
    assert got[1][:3] == ("D", 4, 50.0) and got[1][3] == pytest.approx(50 / 3)


def test_gold_top_counterparties_null_volume_first(silver):
    assert rows(gold.gold_top_counterparties(silver)) == [("p4", 1, None), ("p1", 2, 140.0), ("p2", 1, 30.0)]


def test_gold_by_mcc(silver):
    assert rows(gold.gold_by_mcc(silver)) == [(5999, 1, None), (None, 1, 120.0), (5411, 2, 50.0), (5812, 2, 30.0)]


def test_gold_channel_share(silver):
    got = {r.channel: r for r in gold.gold_channel_share(silver).collect()}
    assert got["ATM"].txn_share == pytest.approx(1 / 3) and got["ATM"].amount_share == pytest.approx(0.15)
    assert got["POS"].txn_share == pytest.approx(1 / 6) and got["POS"].amount_share is None
    assert got[None].amount_share == pytest.approx(0.6)
    assert sum(r.txn_share for r in got.values()) == pytest.approx(1.0)


def test_standalone_tables(raw):
    s = standalone_silver(raw)
    assert rows(gold.standalone_daily(s)) == [
        (dt.date(2024, 1, 1), 2, 50.0, 25.0), (dt.date(2024, 1, 2), 3, 30.0, 15.0)
    ]
    # t5 only ever has NULL timestamps, so without batch order either of its rows (60 or 120) may be kept.
    t5 = s.where("transaction_id = 't5'").first().amount
    assert t5 in (60.0, 120.0)
    assert rows(gold.standalone_top_counterparties(s)) == [("p1", 2, 20.0 + t5), ("", 1, 40.0), ("p2", 1, 30.0), ("p4", 1, None)]
    assert sorted(rows(gold.standalone_by_mcc(s)), key=str) == sorted(
        [(5411, 2, 50.0, 25.0), (5812, 2, 30.0, 15.0), (5999, 1, None, None), (None, 1, t5, t5)], key=str
    )
    share = rows(gold.standalone_channel_share(s))
    assert [r[0] for r in share] == ([None, "UPI", "ATM", "POS"] if t5 > 50 else ["UPI", None, "ATM", "POS"])
    assert dict((r[0], r[2]) for r in share)["UPI"] == pytest.approx(100 * 50 / (80 + t5), abs=1e-4)


def test_empty_silver_gives_empty_gold(spark):
    empty = spark.createDataFrame([], TXN_SCHEMA)
    for name, df in gold.build_gold(empty, "warehouse").items():
        assert df.count() == 0, name
    for name, df in gold.build_gold(empty, "standalone").items():
        assert df.count() == 0, name


def test_zero_total_shares_are_null(spark):
    s = spark.createDataFrame(
        [("a", "x", None, 1, "UPI", 5.0, "D", None), ("b", "x", None, 1, "ATM", -5.0, "D", None)], TXN_SCHEMA
    )
    for r in gold.gold_channel_share(s).collect():
        assert r.amount_share is None and r.txn_share == 0.5
    for r in gold.standalone_channel_share(s).collect():
        assert r.pct_of_total is None


def test_nan_amount_counts_as_null(spark):
    raw = spark.createDataFrame(
        [("t1", "a", None, 1, "UPI", float("nan"), "D", None, "f"), ("t2", "a", None, 1, "UPI", 4.0, "D", None, "f")],
        "transaction_id string, account_id string, transaction_timestamp timestamp, mcc_code bigint, channel string, "
        "amount double, txn_type string, counterparty_id string, source_file string",
    )
    r = gold.gold_daily(rebuild_silver(raw)).first()
    assert (r.txn_count, r.total_amount, r.avg_amount, r.min_amount) == (2, 4.0, 4.0, 4.0)


def test_standalone_orders_match_builders(raw):
    from ledgerlake.operators.gold import STANDALONE, STANDALONE_ORDER, in_order

    s = standalone_silver(raw)
    for name, build in STANDALONE.items():
        built = build(s)
        assert rows(in_order(built, STANDALONE_ORDER[name])) == rows(built), name


def test_totals_keep_every_amount(spark):
    from ledgerlake.operators.gold import total

    amounts = {"huge": [6e29, 6e29], "mixed": [6e29, 6e29, 2e30], "tiny": [1e-9, 2e-9], "cents": [0.1] * 10, "none": [None], "part": [1.5, None]}
    df = spark.createDataFrame([(k, a) for k, v in amounts.items() for a in v], "k string, amount double")
    got = {r.k: r.t for r in df.groupBy("k").agg(total().alias("t")).collect()}
    assert got["cents"] == 1.0 and got["none"] is None and got["part"] == 1.5
    assert [got[k] for k in ("huge", "mixed", "tiny")] == pytest.approx([1.2e30, 3.2e30, 3e-9], rel=1e-15)
