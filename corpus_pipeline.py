"""From raw documents to packed training sequences: the stages and how to run them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import exact_dedup, mixing, packing, simhash, toxicity
from ledgerlake.llm.scratch import stored

#: Each stage takes the session, the documents that the stage before kept, and the data folder. All
#: but the last return documents with the columns that they were given.
STAGES = [
    ("drop toxic documents", toxicity.keep_clean),
    ("drop exact copies", exact_dedup.keep_one_of_each_text),
    ("drop near-duplicates", simhash.keep_one_of_each_group),
    ("mix sources to target weights", mixing.mixed_documents),
    ("pack into training sequences", packing.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; every stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
