"""Monitor and run the daily refresh cycle."""
