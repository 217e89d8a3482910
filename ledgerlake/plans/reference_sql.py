"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs.py`` return.

Each constant computes one job's result from the landed tables registered as
views under their own names. They are an independent statement of the rules,
used by the tests to check the Spark plans; the jobs never run them.
"""

from __future__ import annotations

# Legacy rows conformed: timestamp text accepted only as YYYY-MM-DD or
# YYYY/MM/DD, optionally followed by ' ' or 'T', HH:MM:SS, up to six fraction
# digits and 'Z' or an offset; amounts parsed from plain signed decimals.
_TS_SHAPE = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def _parse_ts(col: str) -> str:
    norm = (
        f"replace(substr({col}, 1, 10), '/', '-') || "
        f"CASE WHEN length({col}) = 10 THEN ' 00:00:00' ELSE replace(substr({col}, 11), 'T', ' ') END"
    )
    with_zone = (
        f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {norm} "
        f"ELSE {norm} || '+00:00' END"
    )
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TS_SHAPE}') "
        f"THEN TRY_CAST({with_zone} AS TIMESTAMPTZ) END"
    )


def _parse_amount(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE END"
    )


LEGACY_CONFORMED = f"""
SELECT transaction_id, account_id, {_parse_ts('transaction_timestamp')} AS transaction_timestamp,
       CAST(mcc_code AS BIGINT) AS mcc_code, channel, {_parse_amount('amount')} AS amount, txn_type,
       CAST(NULL AS VARCHAR) AS counterparty_id, source_file
FROM txn_legacy
"""

RAW_ROWS = f"""
SELECT transaction_id, account_id, transaction_timestamp, mcc_code, channel, amount, txn_type,
       counterparty_id, source_file FROM txn_landing
UNION ALL {LEGACY_CONFORMED}
"""

VALID_ROWS = f"""
SELECT transaction_id, account_id, transaction_timestamp, mcc_code, channel,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, txn_type, counterparty_id, source_file,
       r.amount AS raw_amount
FROM ({RAW_ROWS}) r WHERE transaction_id IS NOT NULL AND transaction_id <> ''
"""

_TIES = "account_id NULLS LAST, mcc_code NULLS LAST, channel NULLS LAST, amount NULLS LAST, txn_type NULLS LAST, counterparty_id NULLS LAST"
_BATCH_ORDER = (
    "transaction_timestamp DESC NULLS LAST, "
    "CASE WHEN transaction_timestamp IS NOT NULL THEN source_file END ASC NULLS LAST, "
    "CASE WHEN transaction_timestamp IS NULL THEN source_file END DESC NULLS LAST, " + _TIES
)
TXN = "transaction_id, account_id, transaction_timestamp, mcc_code, channel, amount, txn_type, counterparty_id"

RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_BATCH_ORDER}) AS rn FROM ({VALID_ROWS}) v
"""

SILVER = f"SELECT {TXN} FROM ({RANKED}) x WHERE rn = 1"

STANDALONE_SILVER = f"""
SELECT {TXN} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_timestamp DESC NULLS LAST, {_TIES}) AS rn
  FROM ({VALID_ROWS}) v) x WHERE rn = 1
"""

DEDUP_LATEST_IN_FILE = f"""
SELECT source_file, {TXN} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, transaction_id
                               ORDER BY transaction_timestamp DESC NULLS LAST, {_TIES}) AS rn
  FROM ({VALID_ROWS}) v) x WHERE rn = 1
"""

_OUTCOMES = f"""
SELECT source_file, transaction_id,
  CASE WHEN pc = 0 THEN 'insert' WHEN pm IS NULL THEN 'update'
       WHEN ts IS NOT NULL AND ts > pm THEN 'update' ELSE 'keep' END AS outcome
FROM (
  SELECT *, count(*) OVER w AS pc, max(ts) OVER w AS pm FROM (
    SELECT source_file, transaction_id, max(transaction_timestamp) AS ts FROM ({VALID_ROWS}) v GROUP BY 1, 2) p
  WINDOW w AS (PARTITION BY transaction_id ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) q
"""

LOAD_METRICS_PER_FILE = f"""
SELECT source_file AS file_path, count(*) AS rows_loaded, count_if(outcome <> 'keep') AS rows_upserted
FROM ({_OUTCOMES}) o GROUP BY 1
"""

SEQUENTIAL_UPSERT_REPLAY = f"""
SELECT file_path, CAST(row_number() OVER (ORDER BY file_path) AS INTEGER) AS batch_no, rows_loaded, rows_upserted,
       CAST(sum(ins) OVER (ORDER BY file_path ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS silver_rows
FROM (SELECT source_file AS file_path, count(*) AS rows_loaded, count_if(outcome <> 'keep') AS rows_upserted,
             count_if(outcome = 'insert') AS ins
      FROM ({_OUTCOMES}) o GROUP BY 1) m
"""

_LAST_FILE = "(SELECT max(source_file) FROM raw)"

UPSERT_OUTCOMES_LAST_FILE = f"""
WITH raw AS ({RAW_ROWS}),
earlier AS (SELECT {TXN} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_BATCH_ORDER}) AS rn
    FROM ({VALID_ROWS.replace(f'({RAW_ROWS}) r', '(SELECT * FROM raw WHERE source_file < ' + _LAST_FILE + ') r')}) v) x
  WHERE rn = 1),
batch AS (SELECT transaction_id, max(transaction_timestamp) AS ts FROM raw
          WHERE source_file = {_LAST_FILE} AND transaction_id IS NOT NULL AND transaction_id <> '' GROUP BY 1)
SELECT b.transaction_id,
  CASE WHEN e.transaction_id IS NULL THEN 'insert' WHEN e.transaction_timestamp IS NULL THEN 'update'
       WHEN b.ts IS NOT NULL AND b.ts > e.transaction_timestamp THEN 'update' ELSE 'keep' END AS outcome
FROM batch b LEFT JOIN earlier e ON b.transaction_id = e.transaction_id
"""

PARSE_TIMESTAMP_TEXT = f"""
SELECT timestamp_text, {_parse_ts('timestamp_text')} AS parsed
FROM (SELECT DISTINCT transaction_timestamp AS timestamp_text FROM txn_legacy) t
"""

VALID_KEY_ROWS = f"SELECT * FROM ({RAW_ROWS}) r WHERE transaction_id IS NOT NULL AND transaction_id <> ''"

NAN_AMOUNT_TO_NULL = """
SELECT transaction_id, account_id, transaction_timestamp, mcc_code, channel,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, txn_type, counterparty_id, source_file
FROM txn_landing
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'empty_key' END AS reason
FROM ({RAW_ROWS}) r WHERE transaction_id IS NULL OR transaction_id = ''
"""

EXACT_DUPLICATE_ROWS = f"""
SELECT {TXN}, count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM txn_landing GROUP BY ALL HAVING count(*) > 1
"""

SUPERSEDED_VERSIONS = f"""
SELECT {TXN.replace("amount", "raw_amount AS amount")}, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_BATCH_ORDER}, raw_amount NULLS LAST) AS rn
  FROM ({VALID_ROWS}) v) x WHERE rn > 1
"""

LATE_ROWS_BY_FILE = """
SELECT t.source_file AS file_path, any_value(f.modified_at) AS modified_at, count(*) AS total_rows,
       count_if(t.transaction_timestamp IS NULL) AS null_ts_rows,
       count_if(epoch_us(f.modified_at) - epoch_us(t.transaction_timestamp) > 604800000000) AS late_rows,
       max(epoch_us(f.modified_at) - epoch_us(t.transaction_timestamp)) / 3600000000.0 AS max_lag_hours
FROM txn_landing t LEFT JOIN file_listing f ON f.path = t.source_file GROUP BY 1
"""

CONFORM_FAILURES_BY_FILE = f"""
SELECT source_file AS file_path, count(*) AS total_rows,
       count_if(transaction_id IS NULL OR transaction_id = '') AS null_keys,
       count_if(transaction_timestamp IS NULL) AS null_timestamps,
       count_if(transaction_timestamp IS NOT NULL AND ({_parse_ts('transaction_timestamp')}) IS NULL) AS bad_timestamps,
       count_if(amount IS NOT NULL AND ({_parse_amount('amount')}) IS NULL) AS bad_amounts
FROM txn_legacy GROUP BY 1
"""

_SCHEMA_LIST = "['transaction_id','account_id','transaction_timestamp','mcc_code','channel','amount','txn_type','counterparty_id']"
SCHEMA_DRIFT_BY_FILE = f"""
SELECT path,
  list_filter({_SCHEMA_LIST}, lambda c: NOT list_contains(footer_columns, c)) AS missing_columns,
  list_filter(footer_columns, lambda c: NOT list_contains({_SCHEMA_LIST}, c)) AS extra_columns,
  list_filter(footer_columns, lambda c: list_contains({_SCHEMA_LIST}, c))
    <> list_filter({_SCHEMA_LIST}, lambda c: list_contains(footer_columns, c)) AS reordered
FROM file_listing WHERE path LIKE '%.parquet' AND footer_columns IS NOT NULL
"""

DATASET_PART_FILES = """
SELECT path, size_bytes FROM file_listing
WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'part_[0-9]{4}a?b?\\.parquet')
"""

UNREADABLE_FILES = """
SELECT path, CASE WHEN footer_rows IS NULL THEN 'unreadable' ELSE 'empty' END AS status
FROM file_listing WHERE path LIKE '%.parquet' AND (footer_rows IS NULL OR footer_rows = 0)
"""


def _over(silver_sql: str, body: str) -> str:
    return f"WITH silver AS ({silver_sql}) {body}"


GOLD_DAILY_BODY = """
SELECT CAST(transaction_timestamp AS DATE) AS day, count(*) AS txn_count, count(DISTINCT account_id) AS unique_accounts,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM silver GROUP BY 1 ORDER BY 1 NULLS LAST
"""
GOLD_BY_CHANNEL_BODY = """
SELECT channel, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM silver GROUP BY 1 ORDER BY txn_count DESC, channel NULLS LAST
"""
GOLD_BY_TYPE_BODY = """
SELECT txn_type, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount FROM silver GROUP BY 1
"""
GOLD_TOP_COUNTERPARTIES_BODY = """
SELECT counterparty_id, count(*) AS txn_count, sum(amount) AS total_volume FROM silver
WHERE counterparty_id IS NOT NULL AND counterparty_id <> ''
GROUP BY 1 ORDER BY total_volume DESC NULLS FIRST, counterparty_id LIMIT 20
"""
GOLD_BY_MCC_BODY = """
SELECT mcc_code, count(*) AS txn_count, sum(amount) AS total_amount FROM silver
GROUP BY 1 ORDER BY total_amount DESC NULLS FIRST, mcc_code NULLS LAST LIMIT 20
"""
GOLD_CHANNEL_SHARE_BODY = """
SELECT channel, txn_count, total_amount,
       CASE WHEN t.n = 0 THEN NULL ELSE txn_count / t.n END AS txn_share,
       CASE WHEN t.a = 0 THEN NULL ELSE total_amount / t.a END AS amount_share
FROM (SELECT channel, count(*) AS txn_count, sum(amount) AS total_amount FROM silver GROUP BY 1) c
CROSS JOIN (SELECT count(*) AS n, sum(amount) AS a FROM silver) t
ORDER BY txn_count DESC, channel NULLS LAST
"""

STANDALONE_DAILY_BODY = """
SELECT CAST(transaction_timestamp AS DATE) AS txn_date, count(*) AS txn_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""
STANDALONE_BY_TYPE_BODY = GOLD_BY_TYPE_BODY.strip() + " ORDER BY txn_count DESC, txn_type NULLS LAST"
STANDALONE_TOP_COUNTERPARTIES_BODY = """
SELECT counterparty_id, count(*) AS txn_count, sum(amount) AS total_amount FROM silver
WHERE counterparty_id IS NOT NULL GROUP BY 1 ORDER BY txn_count DESC, counterparty_id LIMIT 100
"""
STANDALONE_BY_MCC_BODY = """
SELECT mcc_code, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM silver GROUP BY 1 ORDER BY txn_count DESC, mcc_code NULLS LAST
"""
STANDALONE_CHANNEL_SHARE_BODY = """
SELECT channel, channel_total,
       CASE WHEN t.a = 0 THEN NULL ELSE round(100.0 * channel_total / t.a, 4) END AS pct_of_total
FROM (SELECT channel, sum(amount) AS channel_total FROM silver GROUP BY 1) c
CROSS JOIN (SELECT sum(amount) AS a FROM silver) t
ORDER BY channel_total DESC NULLS LAST, channel NULLS LAST
"""

GOLD_DAILY = _over(SILVER, GOLD_DAILY_BODY)
GOLD_BY_CHANNEL = _over(SILVER, GOLD_BY_CHANNEL_BODY)
GOLD_BY_TYPE = _over(SILVER, GOLD_BY_TYPE_BODY)
GOLD_TOP_COUNTERPARTIES = _over(SILVER, GOLD_TOP_COUNTERPARTIES_BODY)
GOLD_BY_MCC = _over(SILVER, GOLD_BY_MCC_BODY)
GOLD_CHANNEL_SHARE = _over(SILVER, GOLD_CHANNEL_SHARE_BODY)
PREVIEW_GOLD_DAILY = _over(SILVER, GOLD_DAILY_BODY.strip() + " LIMIT 5")

STANDALONE_DAILY = _over(STANDALONE_SILVER, STANDALONE_DAILY_BODY)
STANDALONE_BY_CHANNEL = _over(STANDALONE_SILVER, GOLD_BY_CHANNEL_BODY)
STANDALONE_BY_TYPE = _over(STANDALONE_SILVER, STANDALONE_BY_TYPE_BODY)
STANDALONE_TOP_COUNTERPARTIES = _over(STANDALONE_SILVER, STANDALONE_TOP_COUNTERPARTIES_BODY)
STANDALONE_BY_MCC = _over(STANDALONE_SILVER, STANDALONE_BY_MCC_BODY)
STANDALONE_CHANNEL_SHARE = _over(STANDALONE_SILVER, STANDALONE_CHANNEL_SHARE_BODY)

CHECK_UNIQUE_RAW_KEYS = """
SELECT transaction_id, count(*) AS occurrences FROM txn_landing
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_RAW = """
SELECT column_name, null_rows FROM (
  SELECT 1 AS o, 'transaction_id' AS column_name, count_if(transaction_id IS NULL) AS null_rows FROM txn_landing
  UNION ALL SELECT 2, 'account_id', count_if(account_id IS NULL) FROM txn_landing
  UNION ALL SELECT 3, 'transaction_timestamp', count_if(transaction_timestamp IS NULL) FROM txn_landing
  UNION ALL SELECT 4, 'mcc_code', count_if(mcc_code IS NULL) FROM txn_landing
  UNION ALL SELECT 5, 'channel', count_if(channel IS NULL) FROM txn_landing
  UNION ALL SELECT 6, 'amount', count_if(amount IS NULL) FROM txn_landing
  UNION ALL SELECT 7, 'txn_type', count_if(txn_type IS NULL) FROM txn_landing
  UNION ALL SELECT 8, 'counterparty_id', count_if(counterparty_id IS NULL) FROM txn_landing
  UNION ALL SELECT 9, 'source_file', count_if(source_file IS NULL) FROM txn_landing) p ORDER BY o
"""

_GOLD_CTES = (
    f"gold_daily AS ({GOLD_DAILY_BODY}), gold_by_channel AS ({GOLD_BY_CHANNEL_BODY}), "
    f"gold_by_type AS ({GOLD_BY_TYPE_BODY}), gold_top_counterparties AS ({GOLD_TOP_COUNTERPARTIES_BODY}), "
    f"gold_by_mcc AS ({GOLD_BY_MCC_BODY}), gold_channel_share AS ({GOLD_CHANNEL_SHARE_BODY})"
)


def _unique(t: str, c: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"


def _not_null(t: str, c: str) -> str:
    return f"(SELECT count_if({c} IS NULL) FROM {t})"


_CHECKS = [
    ("silver", "transaction_id", "unique"), ("silver", "transaction_id", "not_null"),
    ("silver", "account_id", "not_null"), ("silver", "amount", "not_null"),
    ("gold_daily", "day", "unique"), ("gold_daily", "day", "not_null"), ("gold_daily", "txn_count", "not_null"),
    ("gold_by_channel", "channel", "unique"), ("gold_by_channel", "channel", "not_null"),
    ("gold_by_type", "txn_type", "unique"), ("gold_by_type", "txn_type", "not_null"),
    ("gold_top_counterparties", "counterparty_id", "unique"), ("gold_top_counterparties", "counterparty_id", "not_null"),
    ("gold_by_mcc", "mcc_code", "unique"), ("gold_by_mcc", "mcc_code", "not_null"),
    ("gold_channel_share", "channel", "unique"), ("gold_channel_share", "channel", "not_null"),
]


def quality_report_over(silver_sql: str) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS o, '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, "
        f"CAST({_unique(t, c) if k == 'unique' else _not_null(t, c)} AS BIGINT) AS failures"
        for i, (t, c, k) in enumerate(_CHECKS)
    )
    return (
        f"WITH silver AS ({silver_sql}), {_GOLD_CTES} "
        f"SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM ({rows}) q ORDER BY o"
    )


QUALITY_REPORT = quality_report_over(SILVER)


def _counts(names: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS o, '{n}' AS table_name, (SELECT count(*) FROM {n}) AS row_count" for i, n in enumerate(names)
    )


_GOLD_NAMES = ["gold_daily", "gold_by_channel", "gold_by_type", "gold_top_counterparties", "gold_by_mcc",
               "gold_channel_share"]

LAYER_ROW_COUNTS = (
    f"WITH bronze AS ({RAW_ROWS}), silver AS ({SILVER}), {_GOLD_CTES} "
    f"SELECT table_name, row_count FROM ({_counts(['bronze', 'silver'] + _GOLD_NAMES)}) q ORDER BY o"
)
WAREHOUSE_BATCH_RUN = (
    f"WITH silver AS ({SILVER}), {_GOLD_CTES} "
    f"SELECT table_name, row_count FROM ({_counts(['silver'] + _GOLD_NAMES)}) q ORDER BY o"
)
WAREHOUSE_GOLD_REFRESH = (
    f"WITH silver AS ({SILVER}), {_GOLD_CTES} "
    f"SELECT table_name, row_count FROM ({_counts(_GOLD_NAMES)}) q ORDER BY o"
)
_STANDALONE_CTES = (
    f"gold_daily AS ({STANDALONE_DAILY_BODY}), gold_by_channel AS ({GOLD_BY_CHANNEL_BODY}), "
    f"gold_by_type AS ({STANDALONE_BY_TYPE_BODY}), gold_top_counterparties AS ({STANDALONE_TOP_COUNTERPARTIES_BODY}), "
    f"gold_by_mcc AS ({STANDALONE_BY_MCC_BODY}), gold_channel_share AS ({STANDALONE_CHANNEL_SHARE_BODY})"
)
STANDALONE_BATCH_RUN = (
    f"WITH bronze AS ({RAW_ROWS}), silver AS ({STANDALONE_SILVER}), {_STANDALONE_CTES} "
    f"SELECT table_name, row_count FROM ({_counts(['bronze', 'silver'] + _GOLD_NAMES)}) q ORDER BY o"
)
TABLE_STATS_ROW_COUNT = f"SELECT 'silver' AS table_name, (SELECT count(*) FROM ({SILVER}) s) AS row_count"

MATERIALIZE_LAYERS = SILVER.replace(
    f"FROM ({RAW_ROWS}) r",
    f"FROM (SELECT * FROM ({RAW_ROWS}) r0 WHERE source_file IN "
    "(SELECT path FROM file_listing WHERE modified_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00')) r",
)

_MESSAGE_OUTCOME = """
SELECT msg_id, enqueued_at,
  CASE WHEN NOT ok THEN 'bad_json'
       WHEN json_type(body) <> 'OBJECT' THEN 'other_error'
       WHEN coalesce(json_type(body, '$.type') = 'VARCHAR' AND body->>'$.type' = 'file', false) = false THEN 'unknown_type'
       WHEN coalesce(json_type(body, '$.path') = 'VARCHAR', false) = false THEN 'other_error'
       WHEN body->>'$.path' NOT IN (SELECT path FROM file_listing) THEN 'missing_file'
       ELSE 'file' END AS outcome,
  body
FROM (SELECT msg_id, enqueued_at, json_valid(body) AS ok, CASE WHEN json_valid(body) THEN body END AS body
      FROM file_messages) m0
"""

MESSAGE_VALIDATION = f"""
SELECT msg_id, outcome, CASE WHEN outcome IN ('file', 'missing_file') THEN body->>'$.path' END AS file_path
FROM ({_MESSAGE_OUTCOME}) m
"""

MESSAGE_DRIVEN_INGEST = f"""
WITH res AS (
  SELECT m.msg_id, m.enqueued_at, m.file_path,
         CASE WHEN outcome <> 'file' THEN outcome WHEN f.footer_rows IS NULL THEN 'unreadable_file' END AS error_kind
  FROM ({MESSAGE_VALIDATION.replace('SELECT msg_id, outcome,', 'SELECT msg_id, enqueued_at, outcome,')}) m
  LEFT JOIN file_listing f ON f.path = m.file_path),
app AS (SELECT r.msg_id, r.enqueued_at, v.transaction_id, v.transaction_timestamp
        FROM res r JOIN ({VALID_ROWS}) v ON v.source_file = r.file_path WHERE r.error_kind IS NULL),
per AS (SELECT msg_id, enqueued_at, transaction_id, max(transaction_timestamp) AS ts FROM app GROUP BY 1, 2, 3),
w AS (SELECT *, count(*) OVER win AS pc, max(ts) OVER win AS pm FROM per
      WINDOW win AS (PARTITION BY transaction_id ORDER BY enqueued_at, msg_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
met AS (SELECT msg_id, count(*) AS l,
               count_if(pc = 0 OR pm IS NULL OR (ts IS NOT NULL AND ts > pm)) AS u FROM w GROUP BY 1)
SELECT r.msg_id, CASE WHEN r.error_kind IS NULL THEN 'success' ELSE 'error' END AS status, r.error_kind,
       r.file_path,
       CASE WHEN r.error_kind IS NULL THEN coalesce(met.l, 0) END AS rows_loaded,
       CASE WHEN r.error_kind IS NULL THEN coalesce(met.u, 0) END AS rows_upserted
FROM res r LEFT JOIN met ON met.msg_id = r.msg_id
"""

SILVER_BEFORE_LAST_FILE = f"""
WITH raw AS ({RAW_ROWS})
SELECT {TXN} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_BATCH_ORDER}) AS rn
  FROM ({VALID_ROWS.replace(f'({RAW_ROWS}) r', '(SELECT * FROM raw WHERE source_file < ' + _LAST_FILE + ') r')}) v) x
WHERE rn = 1
"""

ACCOUNT_DAILY_ACTIVITY = _over(SILVER, """
SELECT account_id, CAST(transaction_timestamp AS DATE) AS day, count(*) AS txn_count, sum(amount) AS total_amount,
       max(amount) AS max_amount, count(DISTINCT counterparty_id) AS counterparties
FROM silver WHERE account_id IS NOT NULL GROUP BY 1, 2
""")

COUNTERPARTY_CONCENTRATION = _over(SILVER, """
SELECT account_id, sum(n) AS txn_count, count(*) AS counterparties, sum(volume) AS gross_volume,
       arg_min(counterparty_id, (-volume, counterparty_id)) AS top_counterparty,
       CASE WHEN sum(volume) = 0 THEN NULL ELSE max(volume) / sum(volume) END AS top_share
FROM (SELECT account_id, counterparty_id, sum(abs(amount)) AS volume, count(*) AS n FROM silver
      WHERE account_id IS NOT NULL AND counterparty_id IS NOT NULL AND counterparty_id <> '' AND amount IS NOT NULL
      GROUP BY 1, 2) p
GROUP BY 1
""")

ACCOUNT_VELOCITY_ALERTS = _over(SILVER, """
SELECT account_id, day, txn_count, total_amount, mean_count, mean_amount,
       txn_count > mean_count + 3 * coalesce(sd_count, 0) AS count_jump,
       coalesce(total_amount > mean_amount + 3 * coalesce(sd_amount, 0), false) AS amount_jump
FROM (
  SELECT *, count(*) OVER w AS prior_days, avg(txn_count) OVER w AS mean_count, stddev_samp(txn_count) OVER w AS sd_count,
         avg(total_amount) OVER w AS mean_amount, stddev_samp(total_amount) OVER w AS sd_amount
  FROM (SELECT account_id, CAST(transaction_timestamp AS DATE) AS day, count(*) AS txn_count, sum(amount) AS total_amount
        FROM silver WHERE account_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY 1, 2) d
  WINDOW w AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) x
WHERE prior_days >= 3 AND (txn_count > mean_count + 3 * coalesce(sd_count, 0)
                           OR coalesce(total_amount > mean_amount + 3 * coalesce(sd_amount, 0), false))
""")

FRAUD_LABEL_DRIFT = """
WITH d AS (SELECT DISTINCT account_id, fraud_flag, flag_source, labelled_at FROM account_flags),
latest AS (SELECT account_id, max(labelled_at) AS t FROM account_flags GROUP BY 1),
resolved AS (SELECT f.account_id, max(f.fraud_flag) AS label FROM account_flags f
             JOIN latest l ON f.account_id = l.account_id AND f.labelled_at = l.t GROUP BY 1)
SELECT flag_source, CAST(date_trunc('month', CAST(labelled_at AS DATE)) AS DATE) AS month, count(*) AS labels,
       sum(fraud_flag) AS positives, avg(fraud_flag) AS positive_rate,
       avg(CASE WHEN fraud_flag = label THEN 1.0 ELSE 0.0 END) AS agreement_rate
FROM d JOIN resolved USING (account_id) GROUP BY 1, 2
"""

WITHDRAW_FAULTY_DELIVERY = f"""
WITH faulty AS (
  SELECT path FROM file_listing
  WHERE modified_at >= '2025-02-01 00:00:00+00'::TIMESTAMPTZ AND modified_at < '2025-03-01 00:00:00+00'::TIMESTAMPTZ
), remaining AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_BATCH_ORDER}) AS place
  FROM ({VALID_ROWS}) v WHERE source_file NOT IN (SELECT path FROM faulty)
)
SELECT b.transaction_id, CASE WHEN a.transaction_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       a.source_file AS restored_from, a.transaction_timestamp AS restored_timestamp
FROM ({RANKED}) b LEFT JOIN remaining a ON a.transaction_id = b.transaction_id AND a.place = 1
WHERE b.rn = 1 AND b.source_file IN (SELECT path FROM faulty)
"""

ERASE_ACCOUNTS = f"""
WITH landed AS ({RAW_ROWS}),
asked AS (SELECT DISTINCT account_id FROM account_flags WHERE flag_source = 'customer_report'),
keys AS (SELECT DISTINCT transaction_id FROM landed SEMI JOIN asked USING (account_id) WHERE transaction_id <> ''),
silver AS (
  SELECT source_file, count(*) AS n FROM ({RANKED}) r SEMI JOIN keys USING (transaction_id) WHERE rn = 1 GROUP BY ALL
), files AS (
  SELECT source_file, count(*) AS landed_rows, count(*) FILTER (
    coalesce(account_id IN (SELECT account_id FROM asked), false)
    OR coalesce(transaction_id IN (SELECT transaction_id FROM keys), false)) AS erased_rows
  FROM landed GROUP BY ALL
)
SELECT source_file AS file_path, landed_rows, erased_rows, coalesce(n, 0) AS erased_silver_rows
FROM files LEFT JOIN silver USING (source_file)
"""

BY_QUERY = {
    "rebuild_silver": SILVER,
    "standalone_silver": STANDALONE_SILVER,
    "upsert_last_file": SILVER,
    "delimited_roundtrip": SILVER,
    "jdbc_publish_silver": SILVER,
    "dedup_latest_in_file": DEDUP_LATEST_IN_FILE,
    "load_metrics_per_file": LOAD_METRICS_PER_FILE,
    "sequential_upsert_replay": SEQUENTIAL_UPSERT_REPLAY,
    "upsert_outcomes_last_file": UPSERT_OUTCOMES_LAST_FILE,
    "conform_legacy_rows": LEGACY_CONFORMED,
    "parse_timestamp_text": PARSE_TIMESTAMP_TEXT,
    "valid_key_rows": VALID_KEY_ROWS,
    "nan_amount_to_null": NAN_AMOUNT_TO_NULL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
    "raw_union_by_name": RAW_ROWS,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "superseded_versions": SUPERSEDED_VERSIONS,
    "late_rows_by_file": LATE_ROWS_BY_FILE,
    "conform_failures_by_file": CONFORM_FAILURES_BY_FILE,
    "schema_drift_by_file": SCHEMA_DRIFT_BY_FILE,
    "dataset_part_files": DATASET_PART_FILES,
    "unreadable_files": UNREADABLE_FILES,
    "gold_daily": GOLD_DAILY,
    "gold_by_channel": GOLD_BY_CHANNEL,
    "gold_by_type": GOLD_BY_TYPE,
    "gold_top_counterparties": GOLD_TOP_COUNTERPARTIES,
    "gold_by_mcc": GOLD_BY_MCC,
    "gold_channel_share": GOLD_CHANNEL_SHARE,
    "preview_gold_daily": PREVIEW_GOLD_DAILY,
    "standalone_daily": STANDALONE_DAILY,
    "standalone_by_channel": STANDALONE_BY_CHANNEL,
    "standalone_by_type": STANDALONE_BY_TYPE,
    "standalone_top_counterparties": STANDALONE_TOP_COUNTERPARTIES,
    "standalone_by_mcc": STANDALONE_BY_MCC,
    "standalone_channel_share": STANDALONE_CHANNEL_SHARE,
    "check_unique_raw_keys": CHECK_UNIQUE_RAW_KEYS,
    "check_not_null_raw": CHECK_NOT_NULL_RAW,
    "quality_report": QUALITY_REPORT,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "warehouse_batch_run": WAREHOUSE_BATCH_RUN,
    "warehouse_gold_refresh": WAREHOUSE_GOLD_REFRESH,
    "standalone_batch_run": STANDALONE_BATCH_RUN,
    "table_stats_row_count": TABLE_STATS_ROW_COUNT,
    "materialize_layers": MATERIALIZE_LAYERS,
    "message_validation": MESSAGE_VALIDATION,
    "message_driven_ingest": MESSAGE_DRIVEN_INGEST,
    "silver_before_last_file": SILVER_BEFORE_LAST_FILE,
    "account_daily_activity": ACCOUNT_DAILY_ACTIVITY,
    "counterparty_concentration": COUNTERPARTY_CONCENTRATION,
    "account_velocity_alerts": ACCOUNT_VELOCITY_ALERTS,
    "fraud_label_drift": FRAUD_LABEL_DRIFT,
    "withdraw_faulty_delivery": WITHDRAW_FAULTY_DELIVERY,
    "erase_accounts": ERASE_ACCOUNTS,
}
