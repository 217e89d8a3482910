"""Column expressions: parsing raw text, cleaning values, key rules.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls into Python per row.
"""

from ledgerlake.functions.amounts import nan_to_null, parse_amount_text
from ledgerlake.functions.keys import key_reject_reason, valid_key
from ledgerlake.functions.timestamps import parse_timestamp_text

__all__ = [
    "key_reject_reason",
    "nan_to_null",
    "parse_amount_text",
    "parse_timestamp_text",
    "valid_key",
]
