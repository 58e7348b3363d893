"""Batch jobs that write to a store. All of them are safe to retry after a failure."""
