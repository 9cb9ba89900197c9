"""Extract ingestion and table storage."""
