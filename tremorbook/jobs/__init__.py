"""Batch jobs that modify stored data: keyed table edits and port index loads."""
