"""I/O for workbooks, Parquet tables and the date-partitioned storage layout."""
