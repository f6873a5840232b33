"""Batch jobs that read and write a store: the attribution run, its tasks and the feed merges."""
