"""Take a faulty delivery or a customer's accounts back out of stored tables, for good.

Both work on a store that ``load`` or the warehouse job has filled. What they remove is also noted in
the store (see ``withheld``), and every later load into it leaves the same rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import valid_key
from ledgerlake.operators.clean import clean, valid_key_rows
from ledgerlake.operators.silver import latest_per_key, rank_versions
from ledgerlake.plans.tables import LayerStore
from ledgerlake.plans.warehouse import build_silver_layer, refresh_gold
from ledgerlake.plans.withheld import ERASED, WITHDRAWN, admitted, id_digest, without_erased, without_files
from ledgerlake.schema import GOLD_TABLES, KEY, SOURCE, VERSION


def load(store: LayerStore, raw: DataFrame) -> None:
    """Store the landed rows themselves (``landed``), silver and the six gold tables."""
    store.write("landed", admitted(store, raw))
    build_silver_layer(store, store.read("landed"))
    refresh_gold(store)


def withdraw(store: LayerStore, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Make silver and gold as if ``files`` (column ``source_file``) had never landed, and list what changes.

    ``raw`` holds the rows of all landed files. Returns one row per transaction whose silver row came from
    one of the files: ``removed``, or ``restored`` with the file and time of the version that takes its
    place. The tables are replaced whole, so running readers finish on the old ones. Files that are
    already withdrawn change no table; the list is the same again. The files are noted last, so a
    withdrawal that broke off is simply run again.
    """
    files = files.select(SOURCE).distinct()
    noted = store.read(WITHDRAWN) if store.exists(WITHDRAWN) else files.limit(0)
    before = without_erased(store, without_files(raw, without_files(noted, files)))
    after = without_files(before, files)

    faulty = files.select(F.col(SOURCE).alias("_file"))
    changed = latest_per_key(clean(before)).join(faulty, F.col(SOURCE) == F.col("_file"), "left_semi").select(F.col(KEY).alias("_key"))
    again = latest_per_key(clean(after).join(changed, F.col(KEY) == F.col("_key"), "left_semi"))
    listed = changed.join(again, F.col(KEY) == F.col("_key"), "left").select(
        F.col("_key").alias(KEY),
        F.when(F.col(KEY).isNull(), "removed").otherwise("restored").alias("outcome"),
        F.col(SOURCE).alias("restored_from"),
        F.col(VERSION).alias("restored_timestamp"),
    )
    store.write("withdrawal", listed)
    if not store.exists("silver") or not without_files(files, noted).isEmpty():
        build_silver_layer(store, after)
        refresh_gold(store)
        store.write(WITHDRAWN, noted.union(files).distinct())
    return store.read("withdrawal")


def _erased_keys(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transaction of which some version belongs to one of ``accounts``."""
    return valid_key_rows(raw).join(accounts.select("account_id"), "account_id", "left_semi").select(KEY).distinct()


def erasure_report(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per landed file: its rows, those that erasing ``accounts`` removes, and the rows of silver among them."""
    asked = accounts.select(F.col("account_id").alias("_account")).distinct()
    rows = raw.select(KEY, SOURCE, VERSION, "account_id").join(asked, F.col("account_id") == F.col("_account"), "left")
    # Which file a row of silver came from depends on times and files alone, so a row per key and file decides all counts.
    per_file = rows.groupBy(KEY, SOURCE).agg(F.max(VERSION).alias(VERSION), F.count(F.lit(1)).alias("n"), F.count("_account").alias("asked"))
    gone = valid_key(KEY) & (F.sum("asked").over(Window.partitionBy(KEY)) > 0)
    in_silver = rank_versions(per_file.select(KEY, SOURCE, VERSION)) == 1
    judged = per_file.withColumns({"gone": gone, "in_silver": in_silver})
    return judged.groupBy(F.col(SOURCE).alias("file_path")).agg(
        F.sum("n").alias("landed_rows"),
        F.sum(F.when(F.col("gone"), F.col("n")).otherwise(F.col("asked"))).alias("erased_rows"),
        F.count_if(F.col("gone") & F.col("in_silver")).alias("erased_silver_rows"),
    )


def erase(store: LayerStore, accounts: DataFrame) -> None:
    """Erase ``accounts`` (column ``account_id``) from the landed rows, silver and gold of ``store``.

    All versions of their transactions go, also those that name no account. The store notes digests of
    the ids first, so an erasure that broke off is completed by running it again, and no load brings the
    rows back. Former versions of the tables are emptied, which ends readers that still use them.
    """
    accounts = accounts.where("account_id is not null").select("account_id").distinct()
    landed = store.read("landed")
    ids = accounts.select(id_digest("account_id").alias("digest")).union(_erased_keys(landed, accounts).select(id_digest(KEY)))
    if store.exists(ERASED):
        ids = ids.union(store.read(ERASED)).distinct()
    store.write(ERASED, ids)
    store.write("landed", without_erased(store, landed))
    build_silver_layer(store, store.read("landed"))
    refresh_gold(store)
    if store.exists("withdrawal"):
        store.write("withdrawal", without_erased(store, store.read("withdrawal")))
    for name, members in (("landed", ()), ("silver", ()), ("withdrawal", ()), ("gold", GOLD_TABLES)):
        store.empty_former(name, members)
