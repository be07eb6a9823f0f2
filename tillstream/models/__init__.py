"""Models trained on stored events and ingestion metrics."""
