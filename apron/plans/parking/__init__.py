"""Parking occupancy analysis and forecasting."""
