"""Export jobs that publish recording manifests."""
