"""Readers and writers: input tables, raw text logs, the Parquet store and interchange files."""
