"""Readers and writers: Parquet inputs, workbooks, CSV exports and stored tables."""
