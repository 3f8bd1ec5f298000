"""Reusable DataFrame transforms for the jobs."""
