"""Warehouse load jobs."""
