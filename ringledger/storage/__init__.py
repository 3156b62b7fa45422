"""CSV exports, table storage and shared scratch space."""
