"""Batch jobs that write to stored tables. Each is safe to rerun after a failure."""
