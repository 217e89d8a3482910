"""File-notification messages: validation outcomes and queue-ordered ingest."""

from ledgerlake.operators.ingest import ingest_log, ingested_silver, message_results
from ledgerlake.session import prepare
from ledgerlake.sources.messages import classify

# Made-up queue messages and file listing for the test.
MESSAGES = [
    (1, '{"type":"file","path":"/l/part_0001.parquet"}'),
    (2, '{ "path" : "/l/part_0001.parquet" , "size": 5, "type" : "file" }'),
    (3, '{"type":"file","path":"/l/part_9999.parquet"}'),
    (4, '{"type":"ping"}'),
    (5, "{}"),
    (6, "{oops"),
    (7, '{"type":"file"}'),
    (8, "[1]"),
    (9, '{"type":"FILE","path":"/l/part_0001.parquet"}'),
    (10, '{"type":"file","path":42}'),
    (11, '{"type": "file", "path": "/l/pa'),
    (12, "null"),
    (13, '{"type":"file","path":"/l/part_0002.parquet"}'),
    (14, '{"type":"file","path":"/l/part_0001.parquet"}]'),
    (15, '{"type":"file","path":"/l/part_0001.parquet"}}'),
    (16, '{"type":"ping","type":"file","path":"/l/part_0001.parquet"} '),
    (17, '{"type":"file"},{"path":"/l/part_0001.parquet"}'),
    (18, ""),
]
WANT = {1: "file", 2: "file", 3: "missing_file", 4: "unknown_type", 5: "unknown_type", 6: "bad_json",
        7: "other_error", 8: "other_error", 9: "unknown_type", 10: "other_error", 11: "bad_json",
        12: "other_error", 13: "file", 14: "bad_json", 15: "bad_json", 16: "file", 17: "bad_json", 18: "bad_json"}


def _inputs(spark):
    import datetime as dt

    msgs = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1, 0, 0, i), b) for i, b in MESSAGES], "msg_id long, enqueued_at timestamp, body string"
    )
    listing = spark.createDataFrame(
        [("/l/part_0001.parquet", 3), ("/l/part_0002.parquet", None)], "path string, footer_rows long"
    )
    return msgs, listing


def test_classify(spark):
    msgs, listing = _inputs(prepare(spark))
    got = {r.msg_id: (r.outcome, r.file_path) for r in classify(msgs, listing).collect()}
    assert {k: v[0] for k, v in got.items()} == WANT
    assert got[1][1] == "/l/part_0001.parquet" and got[3][1] == "/l/part_9999.parquet" and got[4][1] is None


def test_queue_ingest_reloads_repeated_announcements(spark):
    import datetime as dt

    msgs, listing = _inputs(spark)
    raw = spark.createDataFrame(
        [("k1", "a", dt.datetime(2025, 1, 1), "/l/part_0001.parquet"),
         ("k2", "a", None, "/l/part_0001.parquet"),
         ("", "a", None, "/l/part_0001.parquet")],
        "transaction_id string, account_id string, transaction_timestamp timestamp, source_file string",
    )
    for c, t in [("mcc_code", "long"), ("channel", "string"), ("amount", "double"), ("txn_type", "string"),
                 ("counterparty_id", "string")]:
        from pyspark.sql import functions as F

        raw = raw.withColumn(c, F.lit(None).cast(t))
    results = message_results(msgs, listing)
    log = {r.msg_id: r for r in ingest_log(results, raw).collect()}
    assert (log[1].status, log[1].rows_loaded, log[1].rows_upserted) == ("success", 2, 2)
    # The second announcement reloads both keys but only updates k2, whose stored time is NULL.
    assert (log[2].status, log[2].rows_loaded, log[2].rows_upserted) == ("success", 2, 1)
    assert (log[13].status, log[13].error_kind, log[13].rows_loaded) == ("error", "unreadable_file", None)
    assert (log[6].status, log[6].error_kind) == ("error", "bad_json")
    assert sorted(r.transaction_id for r in ingested_silver(results, raw).collect()) == ["k1", "k2"]
