"""Readers and writers at the edges of the jobs: Parquet, delimited text, JDBC."""
