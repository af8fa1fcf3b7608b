"""Readers and writers: typed CSV and Parquet inputs, the landing log, sinks."""
