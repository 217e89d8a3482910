"""Versioned layer storage: replace, create-if-missing, groups, and half-written versions."""

import os

import pytest

from ledgerlake.plans.tables import LayerStore


def test_replace_and_create_if_missing(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    assert not store.exists("silver")
    store.write("silver", spark.createDataFrame([(1,)], "x int"), mode="replace")
    assert store.write("silver", spark.createDataFrame([(2,)], "x int"), mode="ignore") is None
    assert [r.x for r in store.read("silver").collect()] == [1]
    store.write("silver", spark.createDataFrame([(3,)], "x int"), mode="replace")
    assert [r.x for r in store.read("silver").collect()] == [3]
    with pytest.raises(ValueError):
        store.write("silver", spark.createDataFrame([(4,)], "x int"), mode="append")


def test_half_written_version_is_invisible(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    store.write("silver", spark.createDataFrame([(1,)], "x int"))
    # A write that died before its marker: data present, no _COMMITTED.
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{store.root}/silver/b")
    assert store.current_version("silver") == 1
    assert [r.x for r in store.read("silver").collect()] == [1]
    # The next write replaces the dead one.
    store.write("silver", spark.createDataFrame([(5,)], "x int"))
    assert store.current_version("silver") == 2
    assert [r.x for r in store.read("silver").collect()] == [5]


def test_old_versions_go_and_a_running_reader_finishes(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    for x in range(5):
        before = store.read("silver") if x else None
        store.write("silver", spark.createDataFrame([(x,)], "x int"))
        if before:
            assert [r.x for r in before.collect()] == [x - 1]
    kept = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/silver")
    assert sorted(r.x for r in kept.collect()) == [3, 4]


def test_one_table_of_a_group_is_replaced(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    for name, x in [("a", 1), ("b", 2), ("a", 3)]:
        store.write_member("gold", name, spark.createDataFrame([(x,)], "x int"))
    assert [store.read("gold", n).first().x for n in "ab"] == [3, 2]


def test_group_switches_together(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    store.write_group("gold", {"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(1,)], "x int")})
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{store.root}/gold/b/a")
    assert store.current_version("gold") == 1
    assert [r.x for r in store.read("gold", "a").collect()] == [1]
    assert os.path.exists(f"{store.root.removeprefix('file:')}/gold/a/_COMMITTED")


def test_append_parts_are_idempotent(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    store.append("log", spark.createDataFrame([(1,)], "x int"), "0")
    store.append("log", spark.createDataFrame([(1,)], "x int"), "0")
    store.append("log", spark.createDataFrame([(2,)], "x int"), "1")
    assert sorted(r.x for r in store.read_appended("log").collect()) == [1, 2]
