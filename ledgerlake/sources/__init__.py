"""Reading landed data: the landed-row tables, Parquet trees, delimited text, JDBC."""
