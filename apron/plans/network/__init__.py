"""Route metrics and flight network analysis."""
