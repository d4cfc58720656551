"""Input schemas, CSV ingestion and output storage."""
