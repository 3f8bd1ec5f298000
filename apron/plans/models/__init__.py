"""Statistical models for flight delays and weather."""
