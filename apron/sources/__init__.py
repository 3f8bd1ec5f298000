"""Readers for tables, landing zone files and feed response pages."""
