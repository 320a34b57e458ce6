"""Jobs that ingest data and refresh derived tables."""
