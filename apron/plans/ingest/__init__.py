"""Ingestion jobs that fetch response pages, land them as CSV and load the raw tables."""
