"""Batch jobs that update the stored tables. Each is safe to rerun after an interruption."""
