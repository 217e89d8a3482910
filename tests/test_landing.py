"""The warehouse job on a folder of real files, damaged ones included."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import landing
from ledgerlake.plans.tables import LayerStore
from ledgerlake.schema import GOLD_TABLES


def write(path, keys, **columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    n = len(keys)
    table = {"transaction_id": pa.array(keys, pa.string()), "amount": pa.array([1.0] * n), "account_id": [f"a{i}" for i in range(n)]}
    pq.write_table(pa.table(table | columns), path, row_group_size=1000)


def damage(path):
    """Spoil data pages in the middle of a file and leave its footer as it is."""
    with open(path, "r+b") as file:
        at = os.path.getsize(path) // 2
        file.seek(at)
        file.write(b"\xff" * 3000)


@pytest.fixture()
def folder(scratch):
    root = f"{scratch}/landing"
    write(f"{root}/a/one.parquet", ["k1", "k2", "k2", None, ""])
    write(f"{root}/b c/two+%.parquet", ["k2", "k3"], mcc_code=pa.array([5, 6], pa.int32()))
    write(f"{root}/empty.parquet", [])
    write(f"{root}/keyless.parquet", [None, ""])
    write(f"{root}/damaged.parquet", [f"d{i}" for i in range(20_000)])
    damage(f"{root}/damaged.parquet")
    # Made-up files for the test: one that is no Parquet at all, one that is no data.
    for name in ("none.parquet", "notes.txt"):
        with open(f"{root}/{name}", "w") as file:
            file.write("not a table")
    return root


WANT = {
    "one.parquet": ("loaded", 2, 1), "two+%.parquet": ("loaded", 2, 2), "empty.parquet": ("nothing_to_load", 0, 0),
    "keyless.parquet": ("nothing_to_load", 0, 0), "damaged.parquet": ("unreadable", None, None), "none.parquet": ("unreadable", None, None),
}


def test_every_file_is_accounted_for(spark, folder, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    for _ in range(2):  # a rerun gives the same tables
        report = landing.run(spark, folder, store.root)
        # Without times the later file's row stays, so k2 comes from the second file.
        assert {os.path.basename(r.path): tuple(r)[1:] for r in report.collect()} == WANT
        assert sorted(r.transaction_id for r in store.read("silver").collect()) == ["k1", "k2", "k3"]
        assert store.read("gold", "gold_by_channel").agg(F.sum("txn_count")).first()[0] == 3


def test_folders_without_rows_or_files(spark, scratch, caplog):
    store = LayerStore(spark, f"{scratch}/store")
    write(f"{scratch}/some/one.parquet", ["k1"])
    landing.run(spark, f"{scratch}/some", store.root)
    os.makedirs(f"{scratch}/none")
    assert landing.run(spark, f"{scratch}/none", store.root).count() == 0 and "left unchanged" in caplog.text
    assert store.read("silver").count() == 1
    write(f"{scratch}/keyless/one.parquet", [None])
    landing.run(spark, f"{scratch}/keyless", store.root)
    assert store.read("silver").count() == 0
    assert [store.read("gold", name).count() for name in GOLD_TABLES] == [0] * 6
