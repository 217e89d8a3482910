"""Ledger views on rows made up for the test, with their expected values written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ledger
from ledgerlake.operators.silver import rebuild_silver, superseded_rows
from ledgerlake.schema import TXN_SCHEMA

T = lambda d, h=0: dt.datetime(2025, 1, d, h)
NAN = float("nan")


def raw(spark, rows):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TXN_SCHEMA.fields)
    return spark.createDataFrame(rows, fields + ", source_file string")


def row(key, account, time, amount, kind="D", file="f1", other="shop"):
    return (key, account, time, 5411, "POS", amount, kind, other, file)


def test_versions_and_restatements(spark):
    rows = raw(spark, [row("a", "x", T(1), 10.0), row("a", "x", T(2), 7.5, file="f2"), row("a", "x", T(1), 9.0, file="f3"), row("b", "x", None, NAN, file="f2")])
    history = ledger.version_history(rows)
    got = {(r.transaction_id, r.version_no, r.amount, r.applied_file, r.replaced_by_file) for r in history.collect()}
    assert got == {("a", 1, 10.0, "f1", "f2"), ("a", 2, 7.5, "f2", None), ("b", 1, None, "f2", None)}
    assert {tuple(r) for r in ledger.daily_restatements(history).collect()} == {
        ("f1", T(1).date(), 1, 0, 10.0, None), ("f2", T(1).date(), 0, 1, None, 10.0),
        ("f2", T(2).date(), 1, 0, 7.5, None), ("f2", None, 1, 0, None, None),
    }


def test_superseded_and_kept_rows_are_all_valid_rows(spark):
    rows = raw(spark, [row("a", "x", T(1), NAN)] * 3 + [row("a", "x", T(1), None), row("b", "x", T(1), NAN), row("", "x", T(1), 1.0)])
    gone = [str(r.amount) for r in superseded_rows(rows).collect()]
    assert sorted(gone) == ["None", "nan", "nan"] and rebuild_silver(rows).count() == 2


def test_statements_carry_forward(spark):
    rows = raw(spark, [row("a", "x", T(1), 10.0, "C"), row("b", "x", T(2), 4.0), row("c", "x", dt.datetime(2025, 3, 1), 1.0), row("d", "x", T(3), 5.0, "REV")])
    got = [tuple(r)[2:] for r in ledger.monthly_statements(rows).orderBy("month").collect()]
    assert got == [(3, 0.0, 10.0, 4.0, 6.0, 1), (1, 6.0, 0.0, 1.0, 5.0, 0)]


def test_duplicate_charges_within_a_day(spark):
    rows = raw(spark, [row("a", "x", T(1), 3.0), row("a ", "x", T(1), 3.0), row("b", "x", T(2), 3.0), row("c", "x", T(3, 1), 3.0), row("d", "x", T(1), 3.0, other="")])
    got = {(r.transaction_id, r.previous_transaction_id, r.gap_seconds) for r in ledger.duplicate_charges(rows).collect()}
    assert got == {("a ", "a", 0.0), ("b", "a ", 86400.0)}


def test_percentiles_and_tokens(spark):
    rows = raw(spark, [row(str(i), f"x{i % 3}", T(1), float(i), other="" if i % 2 else None) for i in range(1, 1001)])
    r = ledger.amount_percentiles(rows).first()
    assert r.amount_count == 1000 and (r.p50, r.p95, r.p99) == pytest.approx((500, 950, 990), abs=5)
    one, two = (ledger.pseudonymised(rows, s).agg(F.collect_set("account_token"), F.collect_set("counterparty_token")).first() for s in ("s1", "s2"))
    assert len(set(one[0])) == 3 and not set(one[0]) & set(two[0]) and one[1] == [""]
