"""Structured Streaming jobs that update tables incrementally as messages arrive.

Each job takes streaming DataFrames and a store and returns a configured writer, to which the caller
adds a trigger. Checkpoints are kept in the store alongside their tables. Results are unaffected by
arrival order, duplicate deliveries and restarts.
"""
