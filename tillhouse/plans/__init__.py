"""Batch jobs that combine operators and tables. Every job is safe to retry after a failure."""
