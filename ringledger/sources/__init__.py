"""Parquet, JDBC and streaming readers for the source tables."""
