"""Withdrawn files and erased accounts stay out of every stored table, also after the files are loaded again."""

from pyspark.sql import functions as F

from ledgerlake.operators.silver import rebuild_silver
from ledgerlake.plans import removals, warehouse
from ledgerlake.plans.tables import PLACES, LayerStore
from ledgerlake.schema import GOLD_TABLES
from tests.test_ledger import T, raw, row


def rows_of(df):
    return sorted(map(str, df.collect()))


def files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def test_withdrawn_files_stay_out(spark, scratch):
    landed = raw(spark, [
        row("a", "x", T(1), 1.0), row("a", "x", T(3), 2.0, file="f2"), row("b", "x", T(1), 4.0, file="f2"),
        row("c", "x", T(2), 8.0), row("c", "x", T(1), 9.0, file="f2"), row("d", "x", None, 5.0, file="f3"), row("d", "x", None, 6.0, file="f2"),
    ])
    store = LayerStore(spark, scratch)
    removals.load(store, landed)
    reader = store.read("silver")
    old = rows_of(rebuild_silver(landed))
    changes = removals.withdraw(store, landed, files(spark, "f2", "never landed"))
    assert {tuple(r) for r in changes.collect()} == {("a", "restored", "f1", T(1)), ("b", "removed", None, None)}
    assert rows_of(reader) == old
    right = rows_of(rebuild_silver(landed.where("source_file <> 'f2'")))
    assert rows_of(store.read("silver")) == right and store.read("gold", "gold_daily").agg(F.sum("txn_count")).first()[0] == 3

    version = store.current_version("silver")
    assert removals.withdraw(store, landed, files(spark, "f2")).count() == 2 and store.current_version("silver") == version
    warehouse.run(spark, landed, store)
    assert rows_of(store.read("silver")) == right
    # A second delivery is judged without the first.
    assert [tuple(r) for r in removals.withdraw(store, landed, files(spark, "f3")).collect()] == [("d", "removed", None, None)]
    assert rows_of(store.read("silver")) == rows_of(rebuild_silver(landed.where("source_file = 'f1'")))


def test_erased_accounts_leave_nothing_behind(spark, scratch):
    landed = raw(spark, [
        row("a", "gone", T(1), 1.0), row("a", None, T(2), 1.5, file="f2"), row("a", "other", T(3), 1.7, file="f3"),
        row("b", "stays", T(1), 2.0), row("", "gone", T(1), 3.0), row("", "stays", T(1), 4.0), row(None, None, T(1), 5.0), row("a ", "stays", T(1), 6.0),
        row("c", "other", T(1), 7.0, file="f2"),
    ])
    asked = spark.createDataFrame([("gone",), ("gone",), ("unknown",), (None,)], "account_id string")
    report = {tuple(r) for r in removals.erasure_report(landed, asked).collect()}
    assert report == {("f1", 6, 2, 0), ("f2", 2, 1, 0), ("f3", 1, 1, 1)}

    plan = removals.erasure_report(landed, asked)._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert "amount" not in plan and plan.count("Join") == 1  # ids, times and files decide the counts

    store = LayerStore(spark, scratch)
    removals.load(store, landed)
    removals.load(store, landed)
    store.write("withdrawal", spark.createDataFrame([("a",), ("c",)], "transaction_id string"))
    removals.erase(store, asked)
    assert [r.transaction_id for r in store.read("withdrawal").collect()] == ["c"]
    kept = landed.where("coalesce(transaction_id, '') <> 'a' and coalesce(account_id, '') <> 'gone'")

    def check():
        assert rows_of(store.read("landed")) == rows_of(kept) and rows_of(store.read("silver")) == rows_of(rebuild_silver(kept))
        assert store.read("gold", "gold_daily").agg(F.sum("txn_count")).first()[0] == 3

    check()
    former = [f"{scratch}/{name}/{place}" for name in ("landed", "silver") for place in PLACES if f"/{name}/{place}" not in store.place(name)[1]]
    former += [f"{scratch}/gold/{place}/{t}" for t in GOLD_TABLES for place in PLACES if f"/gold/{place}" not in store.place("gold")[1]]
    assert len(former) == 8 and all(spark.read.parquet(path).isEmpty() for path in former)
    removals.load(store, landed)
    check()
    # Only the version with the erased account's id is gone from this file; its transaction stays out too.
    removals.load(store, landed.where("source_file = 'f3'"))
    assert store.read("silver").isEmpty()
