"""Harvest the item catalog and the data sources that each item reads."""
