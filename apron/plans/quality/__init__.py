"""Data quality checks for feeds, raw tables and lookups, plus raw table maintenance."""
