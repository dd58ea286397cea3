"""Batch jobs that read files or tables and write a result."""
