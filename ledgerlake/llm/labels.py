"""Labelled documents, split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, from the id's text; documents of fold 0 are held out and never learned from."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS).cast("int")


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``labelled_id, label, fold`` of the labelled rows that may be learned from."""
    rows = labels.select(F.col("doc_id").alias("labelled_id"), F.col(column).cast("int").alias("label"), fold().alias("fold"))
    return rows.where("fold <> 0 and label in (0, 1) and labelled_id is not null").dropDuplicates(["labelled_id"])
