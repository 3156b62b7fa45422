"""Batch jobs. Each has transforms over DataFrames or sources, and an entry point taking a session and data directory."""
