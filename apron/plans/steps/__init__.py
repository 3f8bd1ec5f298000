"""Individual job steps, each run in isolation on a full table.

Use these to inspect intermediate results when debugging a job's published output.
"""
