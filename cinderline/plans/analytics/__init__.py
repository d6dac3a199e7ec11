"""Exact and approximate statistics relating fire occurrence to weather."""
