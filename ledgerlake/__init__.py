"""ledgerlake: a Spark-native bronze -> silver -> gold pipeline for bank transactions.

Landed Parquet rows are conformed to one typed schema, cleaned, reduced to the
latest version of every transaction (silver), and summarised into reporting
tables (gold) with data-quality checks. Batch jobs and the streaming ingest
share the same DataFrame functions.
"""

__version__ = "0.1.0"
