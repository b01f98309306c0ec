"""Parquet and CSV tables on any Hadoop file system, and scratch space for intermediate results."""
