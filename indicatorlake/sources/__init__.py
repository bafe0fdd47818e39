"""Readers and writers: Parquet tables, decoded sheet cells, CSV, workbooks."""
