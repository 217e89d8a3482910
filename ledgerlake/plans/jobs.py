"""Named jobs over a landed-data root.

Each function takes a Spark session and the root folder holding the landed
tables (see ``ledgerlake.sources.landed``) and returns a DataFrame. Jobs that
store layers write them to a folder of the session's store that depends only on
the job and the root (``ledgerlake.session.job_folder``), as a new version that
replaces the one before, and return what they read back. Silver and gold of the
warehouse profile are in ``layers(spark, root)``: ``read("silver")``, and
``read("gold", "gold_daily")`` for each gold table.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_timestamp_text
from ledgerlake.operators import audit, flows, gold, ingest, ledger, quality
from ledgerlake.operators.clean import null_nan_amounts, rejected_rows, valid_key_rows
from ledgerlake.operators.silver import (
    dedup_in_batch,
    load_metrics,
    rebuild_silver,
    replay_report,
    silver_history,
    standalone_silver,
    superseded_rows,
)
from ledgerlake.operators.upsert import merge_outcomes, stage_batch, upsert
from ledgerlake.plans import exposure, removals
from ledgerlake.plans import standalone as standalone_job
from ledgerlake.plans import warehouse as warehouse_job
from ledgerlake.plans.tables import LayerStore
from ledgerlake.schema import BRONZE_SCHEMA, GOLD_TABLES, KEY, SOURCE, TXN_COLUMNS, TXN_SCHEMA
from ledgerlake.session import job_folder, prepare
from ledgerlake.sources import delimited, jdbc, landed

log = logging.getLogger("ledgerlake.jobs")


def _store(spark: SparkSession, job: str, root: str) -> LayerStore:
    return LayerStore(spark, job_folder(spark, job, root))


def layers(spark: SparkSession, root: str, profile: str = "warehouse") -> LayerStore:
    """The stored silver and gold of a profile."""
    return _store(spark, profile, root)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_silver(landed.raw_rows(spark, root))


def _standalone_silver(spark: SparkSession, root: str) -> DataFrame:
    return standalone_silver(landed.raw_rows(spark, root))


# ---- silver ------------------------------------------------------------------


def rebuild_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver from every landed file in one pass and store it, replacing the previous version."""
    store = layers(spark, root)
    return warehouse_job.build_silver_layer(store, landed.raw_rows(spark, root))


def standalone_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per key over all landed rows at once, with no batch order."""
    return _standalone_silver(spark, root)


def dedup_latest_in_file(spark: SparkSession, root: str) -> DataFrame:
    """One latest row per (file, key): what each file stages before its upsert."""
    staged = dedup_in_batch(landed.raw_rows(spark, root))
    return staged.select(SOURCE, *TXN_COLUMNS)


def load_metrics_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file in path order: keys loaded after filter and in-file dedup, keys inserted or updated."""
    metrics = load_metrics(landed.raw_rows(spark, root)).cache()
    totals = metrics.agg(F.sum("rows_loaded").alias("l"), F.sum("rows_upserted").alias("u")).first()
    log.info("total rows loaded %s, rows upserted %s", totals.l, totals.u)
    return metrics.select(F.col(SOURCE).alias("file_path"), "rows_loaded", "rows_upserted")


def sequential_upsert_replay(spark: SparkSession, root: str) -> DataFrame:
    """Files applied one at a time in path order to an empty silver: loaded, upserted and silver size per file.

    Silver after every file is stored as one history table (the row versions
    each file applied), from which silver as of any file is a filter and a
    window; the final silver is stored as its own layer.
    """
    raw = landed.raw_rows(spark, root)
    store = _store(spark, "replay", root)
    store.write("silver_history", silver_history(raw))
    store.write("silver", rebuild_silver(raw))
    report = replay_report(load_metrics(raw))
    return report.select(
        F.col(SOURCE).alias("file_path"), "batch_no", "rows_loaded", "rows_upserted", "silver_rows"
    )


def _last_file_split(spark: SparkSession, root: str):
    raw = landed.raw_rows(spark, root)
    last = raw.agg(F.max(SOURCE).alias("f")).first().f
    earlier = raw.where(F.col(SOURCE) < F.lit(last))
    batch = raw.where(F.col(SOURCE) == F.lit(last))
    return raw, earlier, batch, last


def upsert_last_file(spark: SparkSession, root: str) -> DataFrame:
    """Merge the last file (path order) into silver built from all earlier files; store and return it."""
    _, earlier, batch, last = _last_file_split(spark, root)
    store = _store(spark, "upsert", root)
    store.write("silver", rebuild_silver(earlier))
    target = store.read("silver")
    staged = stage_batch(batch).cache()
    merged, outcomes = upsert(target, staged)
    store.write("silver", merged)
    changed = outcomes.where(F.col("outcome") != "keep").count()
    log.info("upserted %d keys from %s", changed, last)
    staged.unpersist()
    return store.read("silver")


def upsert_outcomes_last_file(spark: SparkSession, root: str) -> DataFrame:
    """Per key of the last file: whether the merge inserts, updates or keeps the stored row."""
    _, earlier, batch, _ = _last_file_split(spark, root)
    staged = stage_batch(batch)
    # Only the batch's keys matter, so earlier rows of other keys are dropped before they are ranked.
    return merge_outcomes(rebuild_silver(earlier.join(staged.select(KEY), KEY, "left_semi")), staged)


def stage_bronze_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stage the last file as bronze: its in-file-deduplicated rows stamped with one load time.

    Bronze is cleared for every batch, so it holds only this file's keys.
    """
    _, _, batch, _ = _last_file_split(spark, root)
    path = f"{job_folder(spark, 'bronze', root)}/bronze"
    stage_batch(batch).withColumn("loaded_at", F.current_timestamp()).write.mode("overwrite").parquet(path)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def superseded_versions(spark: SparkSession, root: str) -> DataFrame:
    """Valid-key rows silver discards (older versions, losing ties, repeats of the kept row); stored for audit."""
    store = _store(spark, "audit", root)
    store.write("superseded_versions", superseded_rows(landed.raw_rows(spark, root)))
    return store.read("superseded_versions")


# ---- cleaning ------------------------------------------------------------------


def conform_legacy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows in the typed schema: codes widened, text parsed, extras dropped, NaN kept."""
    return landed.legacy_rows(spark, root)


def parse_timestamp_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw legacy timestamp text with the UTC instant it parses to (NULL if none)."""
    prepare(spark)
    texts = landed.read_table(spark, root, "txn_legacy").select(F.col("transaction_timestamp").alias("timestamp_text"))
    return texts.distinct().select("timestamp_text", parse_timestamp_text("timestamp_text").alias("parsed"))


def valid_key_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with a key that is neither NULL nor '', untrimmed, repeats kept."""
    return valid_key_rows(landed.raw_rows(spark, root))


def nan_amount_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Current-format landed rows with NaN amounts turned into NULL."""
    return null_nan_amounts(landed.landing_rows(spark, root))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped for a NULL or '' key, with the reason; stored as a quarantine table."""
    store = _store(spark, "quarantine", root)
    store.write("quarantine", rejected_rows(landed.raw_rows(spark, root)))
    return store.read("quarantine")


def raw_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of every file in the transaction schema, matched by name, repeats kept."""
    return landed.raw_rows(spark, root)


# ---- audits ----------------------------------------------------------------------


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current-format rows repeated exactly, with occurrences and number of files."""
    return audit.exact_duplicate_rows(landed.landing_rows(spark, root))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per current-format file: rows arriving more than 7 days after their time, and the greatest lag."""
    return audit.late_rows_by_file(landed.landing_rows(spark, root), landed.file_listing(spark, root))


def conform_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy file: rows that lose their key, timestamp or amount when conformed."""
    prepare(spark)
    return audit.conform_failures_by_file(landed.read_table(spark, root, "txn_legacy"))


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per readable Parquet file: missing and extra transaction columns, and column order drift."""
    return audit.schema_drift(landed.file_listing(spark, root))


def dataset_part_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files named part_NNNN[a][b].parquet at any depth, with their sizes."""
    from ledgerlake.sources.files import dataset_part_files as select_parts

    return select_parts(landed.file_listing(spark, root)).select("path", "size_bytes")


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed Parquet files that cannot be read ('unreadable') or hold no rows ('empty')."""
    from ledgerlake.sources.files import classify_listed_files

    return classify_listed_files(landed.file_listing(spark, root))


# ---- gold ------------------------------------------------------------------------


def _stored_gold(store: LayerStore, name: str, table: DataFrame) -> DataFrame:
    """Store one of the six gold tables and read it back, as one partition so that its rows keep their order."""
    return store.write_member("gold", name, table.coalesce(1))


def _gold(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _stored_gold(layers(spark, root), name, gold.WAREHOUSE[name](_silver(spark, root)))

    job.__name__ = name
    job.__doc__ = gold.WAREHOUSE[name].__doc__
    return job


def _standalone(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        table = gold.STANDALONE[name](_standalone_silver(spark, root))
        return _stored_gold(layers(spark, root, "standalone"), name, table)

    job.__name__ = "standalone_" + name.removeprefix("gold_")
    job.__doc__ = gold.STANDALONE[name].__doc__
    return job


gold_daily = _gold("gold_daily")
gold_by_channel = _gold("gold_by_channel")
gold_by_type = _gold("gold_by_type")
gold_top_counterparties = _gold("gold_top_counterparties")
gold_by_mcc = _gold("gold_by_mcc")
gold_channel_share = _gold("gold_channel_share")

standalone_daily = _standalone("gold_daily")
standalone_by_channel = _standalone("gold_by_channel")
standalone_by_type = _standalone("gold_by_type")
standalone_top_counterparties = _standalone("gold_top_counterparties")
standalone_by_mcc = _standalone("gold_by_mcc")
standalone_channel_share = _standalone("gold_channel_share")


def approx_daily_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and totals with an approximate distinct-account count."""
    return gold.approx_daily_accounts(_silver(spark, root))


def preview_gold_daily(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of gold_daily in its own order."""
    return quality.preview(gold.gold_daily(_silver(spark, root)), 5)


# ---- quality ---------------------------------------------------------------------


def check_unique_raw_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL landed transaction_id occurring more than once, with its count."""
    return quality.duplicated_values(landed.landing_rows(spark, root), KEY)


def check_not_null_raw(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of the current-format landed rows, in one pass."""
    return quality.null_profile(landed.landing_rows(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 17 declared uniqueness and not-null checks on silver and warehouse gold.

    Silver and the six gold tables are stored first, so each check reads a
    stored table instead of recomputing gold from silver.
    """
    store = _store(spark, "quality", root)
    store.write("silver", _silver(spark, root))
    warehouse_job.refresh_gold(store)
    tables = {"silver": store.read("silver")}
    tables.update({name: store.read("gold", name) for name in GOLD_TABLES})
    return quality.run_checks(tables)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts of bronze (all raw rows), silver and the six warehouse gold tables.

    Silver and gold are stored and counted from their file footers; bronze is counted by a scan.
    """
    raw = landed.raw_rows(spark, root)
    store = _store(spark, "counts", root)
    store.write("silver", rebuild_silver(raw))
    warehouse_job.refresh_gold(store)
    counted = [("bronze", raw.count()), ("silver", store.written_rows["silver"])]
    counted += [(name, store.written_rows[f"gold/{name}"]) for name in GOLD_TABLES]
    return spark.createDataFrame(counted, "table_name string, row_count bigint")


def table_stats_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Store silver as a catalogue table, compute its statistics and report the row count they hold."""
    from ledgerlake.plans.catalog import save_with_stats, stats_row_count

    name = save_with_stats(spark, _silver(spark, root), "silver")
    return spark.createDataFrame([("silver", stats_row_count(spark, name))], "table_name string, row_count bigint")


# ---- end-to-end jobs ---------------------------------------------------------------


def warehouse_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Landed files -> stored silver -> six stored gold tables; row count of each stored table."""
    store = _store(spark, "warehouse", root)
    raw = landed.raw_rows(spark, root)
    return warehouse_job.run(spark, raw, store, listing=landed.file_listing(spark, root))


def warehouse_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six gold tables from stored silver alone and report their row counts.

    Silver is left as it is; only where none is stored yet, it is built first.
    """
    store = layers(spark, root)
    if not store.exists("silver"):
        warehouse_job.build_silver_layer(store, landed.raw_rows(spark, root))
    return warehouse_job.run(spark, None, store, layers=("gold",))


def standalone_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows -> standalone silver and gold in one pass, with row counts and samples."""
    store = _store(spark, "standalone", root)
    return standalone_job.run(spark, landed.raw_rows(spark, root), store)


def materialize_layers(spark: SparkSession, root: str, cutoff: str = "2025-02-15T00:00:00Z") -> DataFrame:
    """Store early silver in replace mode, then full silver in create-if-missing mode; read back.

    The second store finds the table present and leaves it untouched, so the
    result is the silver of the files modified on or before ``cutoff``.
    """
    raw = landed.raw_rows(spark, root)
    listing = landed.file_listing(spark, root)
    early = listing.where(F.col("modified_at") <= F.to_timestamp(F.lit(cutoff))).select(F.col("path").alias(SOURCE))
    store = _store(spark, "materialize", root)
    store.write("silver", rebuild_silver(raw.join(early, SOURCE, "left_semi")), mode="replace")
    store.write("silver", rebuild_silver(raw), mode="ignore")
    return store.read("silver")


def delimited_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Silver written as tab-separated text with \\N for NULL, read back with the silver schema."""
    store_root = job_folder(spark, "delimited", root)
    delimited.write_delimited(_silver(spark, root), f"{store_root}/silver_tsv")
    return delimited.read_delimited(spark, f"{store_root}/silver_tsv", TXN_SCHEMA)


def jdbc_publish_silver(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Publish silver to a database table 'silver' with a primary key, then read it back.

    Without ``url`` an in-memory embedded database private to this process is used.
    """
    import uuid

    url = url or f"jdbc:derby:memory:ledgerlake_{uuid.uuid4().hex[:8]};create=true"
    jdbc.ensure_table(spark, url, "silver", jdbc.SILVER_DDL)
    jdbc.publish(jdbc.with_digest_key(_silver(spark, root)), url, "silver")
    back = jdbc.read_table(spark, url, "silver", predicates=jdbc.KEY_RANGES)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in TXN_SCHEMA.fields])


def sql_over_layers(spark: SparkSession, root: str, sql: str | None = None, args: dict | None = None
                    ) -> DataFrame:
    """Run a user SQL text, or a query of ``layers_sql.NAMED_QUERIES`` by name, against bronze, silver and gold views.

    With no text, runs the named query ``channel_day_volume`` for channel 'UPI'.
    """
    from ledgerlake.plans.layers_sql import register_layers, run_sql

    register_layers(spark, landed.raw_rows(spark, root))
    if sql is None:
        sql, args = "channel_day_volume", {"channel": "UPI"}
    return run_sql(spark, sql, args)


def message_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each file notification classified as file, missing_file, unknown_type, bad_json or other_error."""
    from ledgerlake.sources.messages import classify

    c = classify(landed.file_messages(spark, root), landed.file_listing(spark, root))
    return c.select("msg_id", "outcome", "file_path")


def message_driven_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Consume notifications in queue order, upsert each announced file, one result per message."""
    raw = landed.raw_rows(spark, root)
    results = ingest.message_results(landed.file_messages(spark, root), landed.file_listing(spark, root)).cache()
    store = _store(spark, "messages", root)
    store.write("silver", ingest.ingested_silver(results, raw))
    store.write("ingest_log", ingest.ingest_log(results, raw))
    return store.read("ingest_log")


def account_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fraud-risk score per silver account, learnt from investigation labels with cross-fitting."""
    from ledgerlake.operators.risk import account_features, score_features

    store = _store(spark, "risk", root)
    store.write("account_features", account_features(_silver(spark, root)))
    scores, auc = score_features(store.read("account_features"), landed.account_flags(spark, root))
    store.write("account_risk_scores", scores)
    log.info("held-out area under the ROC curve: %s", auc)
    return store.read("account_risk_scores")



# ---- added reports -------------------------------------------------------------------


def silver_before_last_file(spark: SparkSession, root: str) -> DataFrame:
    """Silver as it stood before the last file (path order), read from the stored history.

    The history table keeps every row version a file applied, so silver as of
    any file is a filter and a per-key window over it; nothing is rebuilt.
    """
    from ledgerlake.operators.silver import silver_as_of

    raw = landed.raw_rows(spark, root)
    store = _store(spark, "history", root)
    store.write("silver_history", silver_history(raw))
    history = store.read("silver_history")
    last = history.agg(F.max(SOURCE).alias("f")).first().f
    return silver_as_of(history, F.col(SOURCE) < F.lit(last))


def account_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day: transactions, total and largest amount, distinct counterparties."""
    return gold.account_daily_activity(_silver(spark, root))


def counterparty_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per account: gross volume, top counterparty and its share of the volume."""
    return gold.counterparty_concentration(_silver(spark, root))


def account_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose count or total is far above the account's trailing seven active days."""
    return gold.account_velocity_alerts(gold.account_daily_activity(_silver(spark, root)))


def fraud_label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per labelling source and month: label count, positive rate and agreement with the resolved label."""
    from ledgerlake.operators.risk import label_drift

    return label_drift(landed.account_flags(spark, root))


def silver_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each transaction has had, with the file that brought it and the file that replaced it; stored."""
    store = _store(spark, "versions", root)
    store.write("silver_versions", ledger.version_history(landed.raw_rows(spark, root)))
    return store.read("silver_versions")


def daily_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Per file and day: rows and amounts the file adds to the day and takes from it."""
    return ledger.daily_restatements(silver_version_history(spark, root))


def account_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: opening, credits, debits and closing, carried forward."""
    return ledger.monthly_statements(_silver(spark, root))


def amount_percentiles_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant code: typical and high amounts as approximate percentiles."""
    return ledger.amount_percentiles(_silver(spark, root))


def duplicate_charges(spark: SparkSession, root: str) -> DataFrame:
    """Payments probably booked twice within a day, with the payment before."""
    return ledger.duplicate_charges(_silver(spark, root))


def pseudonymised_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver for analysts with accounts and counterparties as tokens, stored apart from silver.

    Tokens depend on the setting ``ledgerlake.pseudonym.secret``. Without it every run draws its own
    secret and forgets it, so tokens then match only within one copy.
    """
    secret = spark.conf.get("ledgerlake.pseudonym.secret", None) or secrets.token_hex(32)
    store = _store(spark, "analysts", root)
    store.write("pseudonymised_silver", ledger.pseudonymised(_silver(spark, root), secret))
    return store.read("pseudonymised_silver")


def rapid_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Per account: money received, how much of it was spent, and how much left again within a day."""
    store = _store(spark, "flows", root)
    store.write("movements", flows.movements(_silver(spark, root)))
    return flows.passed_on(store.read("movements"))


def fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per account: how closely shared counterparties tie it to accounts labelled as fraudulent."""
    from ledgerlake.operators.risk import account_labels

    confirmed = account_labels(landed.account_flags(spark, root)).where("label = 1")
    store = _store(spark, "exposure", root)
    store.write("fraud_exposure", exposure.watchlist_exposure(store, exposure.payment_ties(_silver(spark, root)), confirmed))
    return store.read("fraud_exposure")


def withdraw_faulty_delivery(
    spark: SparkSession, root: str, since: str = "2025-02-01T00:00:00Z", before: str = "2025-03-01T00:00:00Z"
) -> DataFrame:
    """Take back the files that arrived from ``since`` until ``before``; every transaction that changes.

    The corrected silver and gold are in ``layers(spark, root, "corrected")``.
    """
    arrived = F.col("modified_at")
    files = landed.file_listing(spark, root).where((arrived >= F.lit(since).cast("timestamp")) & (arrived < F.lit(before).cast("timestamp")))
    return removals.withdraw(layers(spark, root, "corrected"), landed.raw_rows(spark, root), files.select(F.col("path").alias(SOURCE)))


def erase_accounts(spark: SparkSession, root: str, requested_by: str = "customer_report") -> DataFrame:
    """Erase every account that has a label from ``requested_by``; what each landed file lost.

    The remaining landed rows, silver and gold are in ``layers(spark, root, "erased")``.
    """
    raw, store = landed.raw_rows(spark, root), layers(spark, root, "erased")
    accounts = landed.account_flags(spark, root).where(F.col("flag_source") == requested_by)
    removals.load(store, raw)
    removals.erase(store, accounts)
    store.write("erasure_report", removals.erasure_report(raw, accounts))
    return store.read("erasure_report")
