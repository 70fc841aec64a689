"""Readers and writers: Parquet tables, CSV files, the prediction log, runs."""
