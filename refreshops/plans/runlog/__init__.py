"""Maintain the run log, job states and attempt log."""
