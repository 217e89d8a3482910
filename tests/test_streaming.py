"""The file-ingest stream on a small tree built by the test."""

import datetime as dt
import os

import pytest

from ledgerlake.operators.silver import rebuild_silver
from ledgerlake.plans.tables import LayerStore

DDL = ("transaction_id string, account_id string, transaction_timestamp timestamp, mcc_code long, channel string, "
       "amount double, txn_type string, counterparty_id string")


def T(text):
    return dt.datetime.fromisoformat(text) if text else None


FILES = {
    "a/part_0001.parquet": ("2025-01-01T00:00:00", [
        ("k1", "a", T("2025-01-01 10:00:00"), 1, "UPI", 1.0, "D", None),
        ("k2", "a", None, 1, "UPI", 2.0, "D", None),
        ("k3", "b", T("2025-01-01 09:00:00"), 1, "ATM", 3.0, "C", None),
        (None, "z", None, 1, "UPI", 9.0, "D", None),
    ]),
    "b/part_0002.parquet": ("2025-01-02T00:00:00", [
        ("k1", "a", T("2025-01-01 09:00:00"), 1, "UPI", 10.0, "D", None),
        ("k2", "a", None, 1, "UPI", 20.0, "D", None),
        ("k3", "b", T("2025-01-01 09:00:00"), 1, "ATM", 30.0, "C", None),
        ("k4", "c", T("2025-01-02 09:00:00"), 2, "POS", 40.0, "D", "p"),
    ]),
    "part_0003.parquet": ("2025-01-03T00:00:00", [
        ("k1", "a", T("2025-01-03 10:00:00"), 1, "UPI", 100.0, "D", None),
        ("k5", "d", None, 3, "NEFT", float("nan"), "C", None),
    ]),
}


def _lay(spark, tree, names):
    for name in names:
        when, rows = FILES[name]
        target = os.path.join(tree, name)
        staging = target + ".staging"
        spark.createDataFrame(rows, DDL).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [n for n in os.listdir(staging) if n.startswith("part-") and n.endswith(".parquet")][0]
        os.replace(os.path.join(staging, part), target)
        ts = dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(target, (ts, ts))


def _expected(spark, names):
    rows = []
    for i, name in enumerate(names):
        rows += [r + (f"{i:03d}",) for r in FILES[name][1]]
    return rebuild_silver(spark.createDataFrame(rows, DDL + ", source_file string"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_on_read_layer_resolves_and_compacts(spark, scratch):
    from ledgerlake.plans.tables import LayerStore, MergeOnReadLayer

    schema = "k string, v long"
    layer = MergeOnReadLayer(LayerStore(spark, f"{scratch}/store"), "t", "k",
                             spark.createDataFrame([], schema).schema)
    layer.commit(spark.createDataFrame([("a", 1), ("b", 1)], schema), 1)
    layer.commit(spark.createDataFrame([("b", 2), ("c", 2)], schema), 2)
    assert sorted(map(tuple, layer.read().collect())) == [("a", 1), ("b", 2), ("c", 2)]
    keys = spark.createDataFrame([("b",)], "k string")
    assert [tuple(r) for r in layer.read(keys).collect()] == [("b", 2)]
    assert layer.compact() == 2 and layer.live_deltas() == []
    layer.commit(spark.createDataFrame([("a", 3)], schema), 3)
    assert sorted(map(tuple, layer.read().collect())) == [("a", 3), ("b", 2), ("c", 2)]
    assert layer.is_committed(1) and layer.is_committed(3) and not layer.is_committed(4)


def test_a_large_base_is_rewritten_less_often(spark, scratch):
    from ledgerlake.plans.tables import LayerStore, MergeOnReadLayer

    row = spark.createDataFrame([("a", 1)], "k string, v long")
    layer = MergeOnReadLayer(LayerStore(spark, f"{scratch}/store"), "t", "k", row.schema)
    layer.store.write("t", row, version=10)
    for version in range(11, 21):
        assert layer.base_version() == 10
        layer.commit(row, version)
        layer.compact_if_due()
    assert layer.base_version() == 20 and layer.live_deltas() == []
