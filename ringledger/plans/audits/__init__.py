"""Data quality audits for missing, duplicate or incorrect records in the manifests and their sources."""
