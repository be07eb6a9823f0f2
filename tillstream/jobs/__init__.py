"""Batch jobs that modify stored tables."""
