"""Models trained with Spark on the full run log and persisted as tables."""
