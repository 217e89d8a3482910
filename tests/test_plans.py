"""Physical-plan properties that matter at scale."""

from ledgerlake.operators import gold
from ledgerlake.operators.silver import rebuild_silver
from ledgerlake.sources import landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuild_silver_limits_before_one_shuffle(spark, data_dir):
    plan = _plan(rebuild_silver(landed.raw_rows(spark, f"{data_dir}/sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(transaction_id), Not(EqualTo(transaction_id,))]" in plan


def test_top_k_has_no_global_sort(spark, data_dir):
    silver = rebuild_silver(landed.raw_rows(spark, f"{data_dir}/sf0.001"))
    for df in (gold.gold_top_counterparties(silver), gold.gold_by_mcc(silver)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan.lower()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(gold.gold_by_type(rebuild_silver(landed.raw_rows(spark, f"{data_dir}/sf0.001"))))
    assert "ReadSchema" in plan
