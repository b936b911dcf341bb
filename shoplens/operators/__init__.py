"""Reusable DataFrame building blocks for the jobs."""
