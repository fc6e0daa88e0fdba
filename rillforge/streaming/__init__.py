"""Restartable Structured Streaming jobs and the persistent tables they maintain."""
