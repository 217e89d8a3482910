"""Every job against its reference SQL, on the small and the odd tables."""

import os

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.reference_sql import BY_QUERY
from tests.compare import duck, same_rows

JOBS = {
    "rebuild_silver": jobs.rebuild_silver_job,
    "standalone_silver": jobs.standalone_silver_job,
    "upsert_last_file": jobs.upsert_last_file,
    "delimited_roundtrip": jobs.delimited_roundtrip,
    "jdbc_publish_silver": jobs.jdbc_publish_silver,
    "dedup_latest_in_file": jobs.dedup_latest_in_file,
    "load_metrics_per_file": jobs.load_metrics_per_file,
    "sequential_upsert_replay": jobs.sequential_upsert_replay,
    "upsert_outcomes_last_file": jobs.upsert_outcomes_last_file,
    "conform_legacy_rows": jobs.conform_legacy_rows,
    "parse_timestamp_text": jobs.parse_timestamp_texts,
    "valid_key_rows": jobs.valid_key_rows_job,
    "nan_amount_to_null": jobs.nan_amount_to_null,
    "quarantine_rejected_rows": jobs.quarantine_rejected_rows,
    "raw_union_by_name": jobs.raw_union_by_name,
    "exact_duplicate_rows": jobs.exact_duplicate_rows,
    "superseded_versions": jobs.superseded_versions,
    "late_rows_by_file": jobs.late_rows_by_file,
    "conform_failures_by_file": jobs.conform_failures_by_file,
    "schema_drift_by_file": jobs.schema_drift_by_file,
    "dataset_part_files": jobs.dataset_part_files,
    "unreadable_files": jobs.unreadable_files,
    "gold_daily": jobs.gold_daily,
    "gold_by_channel": jobs.gold_by_channel,
    "gold_by_type": jobs.gold_by_type,
    "gold_top_counterparties": jobs.gold_top_counterparties,
    "gold_by_mcc": jobs.gold_by_mcc,
    "gold_channel_share": jobs.gold_channel_share,
    "preview_gold_daily": jobs.preview_gold_daily,
    "standalone_daily": jobs.standalone_daily,
    "standalone_by_channel": jobs.standalone_by_channel,
    "standalone_by_type": jobs.standalone_by_type,
    "standalone_top_counterparties": jobs.standalone_top_counterparties,
    "standalone_by_mcc": jobs.standalone_by_mcc,
    "standalone_channel_share": jobs.standalone_channel_share,
    "check_unique_raw_keys": jobs.check_unique_raw_keys,
    "check_not_null_raw": jobs.check_not_null_raw,
    "quality_report": jobs.quality_report,
    "layer_row_counts": jobs.layer_row_counts,
    "warehouse_batch_run": jobs.warehouse_batch_run,
    "warehouse_gold_refresh": jobs.warehouse_gold_refresh,
    "standalone_batch_run": jobs.standalone_batch_run,
    "table_stats_row_count": jobs.table_stats_row_count,
    "materialize_layers": jobs.materialize_layers,
    "message_validation": jobs.message_validation,
    "message_driven_ingest": jobs.message_driven_ingest,
    "silver_before_last_file": jobs.silver_before_last_file,
    "account_daily_activity": jobs.account_daily_activity,
    "counterparty_concentration": jobs.counterparty_concentration,
    "account_velocity_alerts": jobs.account_velocity_alerts,
    "fraud_label_drift": jobs.fraud_label_drift,
    "withdraw_faulty_delivery": jobs.withdraw_faulty_delivery,
    "erase_accounts": jobs.erase_accounts,
}

ORDERED = {"gold_daily", "preview_gold_daily", "standalone_daily", "gold_top_counterparties", "gold_by_mcc",
           "standalone_top_counterparties", "quality_report", "check_not_null_raw"}


def test_every_reference_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = JOBS[name](spark, root).collect()
    want = duck(root).execute(BY_QUERY[name]).fetchall()
    ok, msg = same_rows(got, want, ordered=name in ORDERED)
    assert ok, msg
