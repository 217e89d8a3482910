"""Business-key rules.

A key is valid when it is neither NULL nor exactly ''. Keys are compared byte
for byte: no trimming or case folding, so ' ' and 'TX1 ' are keys of their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import KEY


def valid_key(key: Column | str = KEY) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return k.isNotNull() & (k.cast("string") != "")


def key_reject_reason(key: Column | str = KEY) -> Column:
    """'null_key' or 'empty_key' for rejected keys, NULL for valid ones."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNull(), F.lit("null_key")).when(k.cast("string") == "", F.lit("empty_key"))
