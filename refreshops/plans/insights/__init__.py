"""Approximate statistics and models built from the run log."""
