"""Jobs without exact reference SQL, checked against brute-force versions."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.silver import dedup_in_batch
from ledgerlake.plans import jobs
from ledgerlake.sources import landed


def test_approx_daily_accounts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.day: r for r in jobs.approx_daily_accounts(spark, root).collect()}
    exact = {r.day: r for r in jobs.gold_daily(spark, root).collect()}
    assert set(approx) == set(exact)
    for day, e in exact.items():
        a = approx[day]
        assert a.txn_count == e.txn_count
        assert a.total_amount == pytest.approx(e.total_amount, rel=1e-12)
        lo, hi = math.floor(e.unique_accounts * 0.95), math.ceil(e.unique_accounts * 1.05)
        assert lo <= a.approx_accounts <= hi, day
        assert (a.approx_accounts == 0) == (e.unique_accounts == 0)


def test_stage_bronze_batch_holds_only_the_last_file(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    bronze = jobs.stage_bronze_batch(spark, root)
    raw = landed.raw_rows(spark, root)
    last = raw.agg(F.max("source_file")).first()[0]
    want = dedup_in_batch(raw).where(F.col("source_file") == last).select("transaction_id")
    got = bronze.select("transaction_id")
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0
    stamps = bronze.agg(F.count_distinct("loaded_at").alias("d"), F.count_if(F.col("loaded_at").isNull()).alias("z")).first()
    assert (stamps.d, stamps.z) == (1, 0)


def test_sql_over_layers_binds_parameters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.sql_over_layers(spark, root, "SELECT count(*) AS n FROM silver WHERE channel = :c", {"c": "UPI"}).first().n
    silver = jobs.rebuild_silver_job(spark, root)
    assert got == silver.where(F.col("channel") == "UPI").count()


def test_warehouse_run_without_input_keeps_silver(spark, data_dir, scratch):
    from ledgerlake.plans import warehouse
    from ledgerlake.plans.tables import LayerStore

    store = LayerStore(spark, f"{scratch}/store")
    raw = landed.raw_rows(spark, f"{data_dir}/sf0.001")
    first = warehouse.run(spark, raw, store).collect()
    version = store.current_version("silver")
    out = warehouse.run(spark, raw.limit(0), store)
    assert out.count() == 0 and store.current_version("silver") == version
    again = warehouse.run(spark, raw, store).collect()
    assert sorted(first) == sorted(again)


def test_statistics_count_is_null_until_computed(spark):
    from ledgerlake.plans.catalog import save_with_stats, stats_row_count

    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    name = save_with_stats(spark, df, "stats_probe")
    assert stats_row_count(spark, name) == 3
    spark.sql("CREATE TABLE stats_probe_plain (x int) USING parquet")
    spark.sql("INSERT INTO stats_probe_plain VALUES (1)")
    assert stats_row_count(spark, "stats_probe_plain") is None


def test_standalone_run_fails_without_input(spark, data_dir, scratch):
    from ledgerlake.plans import standalone
    from ledgerlake.plans.tables import LayerStore

    store = LayerStore(spark, f"{scratch}/store")
    empty = landed.raw_rows(spark, f"{data_dir}/sf0.001").limit(0)
    with pytest.raises(standalone.NoInputFiles):
        standalone.run(spark, empty, store)
    assert not store.exists("silver")
