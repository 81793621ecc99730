"""Analyze the job dependency graph."""
