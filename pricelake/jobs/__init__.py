"""Batch jobs that modify stored tables. Each write is atomic."""
