"""Analyses of weather station time series and of how weather relates to flight delays."""
