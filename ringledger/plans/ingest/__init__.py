"""Source data ingestion: extracts, snapshots, corrections and archives."""
