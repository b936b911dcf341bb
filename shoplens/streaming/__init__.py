"""Structured Streaming forms of the jobs, restartable from a checkpoint."""
