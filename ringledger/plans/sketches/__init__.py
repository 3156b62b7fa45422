"""Approximate queries that use compact sketches where an exact answer would shuffle every call."""
