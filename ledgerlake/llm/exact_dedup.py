"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each load groups its own
documents by digest, looks them up with a sort-merge join that leaves the index where it
lies, and appends the digests that the index lacks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import shared_folder, stored
from ledgerlake.llm.words import lower_ascii


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of a catalog table over the digest index at ``path``, which may be new.

    ``buckets`` is fixed for the life of an index; by default it is the session's number of
    shuffle partitions, so that a load's grouped digests meet the index without moving it.
    """
    name = f"digest_index_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal if identical after lower-casing A-Z; null counts as empty. A text that the
    index at ``index_path`` knows keeps its earlier document; of new equal texts the largest
    ``doc_id`` stays. Without a path the documents are deduplicated among themselves.

    Returns ``doc_id, digest, keep_id, copies, kept``; ``copies`` counts the load that first
    brought the text. Rows repeated with the same ``doc_id`` are all kept or all dropped, rows
    with a null ``doc_id`` stay only if no numbered document has their text, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    index_path = index_path or shared_folder(spark)
    index = open_index(spark, index_path, buckets)
    # 40 bytes a document from here on: the texts are read once and never shuffled.
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")))
    # Stored, or the optimizer moves the join below the grouping and shuffles every copy.
    groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")))
    known = stored(known_texts(groups, spark.table(index)))
    new = groups.join(known.hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id", "copies").write.insertInto(index)
    spark.sql(f"DROP TABLE {index}")  # the catalog entry; the files of an external table stay
    # Only this load's digests meet its documents, and a text with very many copies can be split.
    return digests.join(known.unionByName(new), "digest").select(
        "doc_id", "digest", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def known_texts(groups: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of a bucketed ``index`` for the digests of ``groups``; the index is read in place, not shuffled."""
    return index.hint("merge").join(groups.select("digest"), "digest", "left_semi")


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str | None = None) -> DataFrame:
    """The documents without exact copies, columns unchanged.

    Of equal texts the row with the largest ``doc_id`` stays, and one of these if rows share it.
    """
    key = lambda doc_id: F.coalesce(F.col(doc_id), F.lit(-(2**63))).alias("key")
    kept = deduplicate(docs).where("kept").select(key("doc_id"), "digest")
    digest = F.unhex(F.sha2(lower_ascii(F.col("doc.text")), 256)).alias("digest")
    keyed = docs.select(F.struct("*").alias("doc")).select("doc", key("doc.doc_id"), digest)
    # The join leaves rows of one id together, so dropping repeated rows moves nothing.
    return keyed.join(kept, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("doc.*")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the document kept for its text and the number of its copies."""
    found = deduplicate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
