"""Reports over the warehouse fact and weather tables."""
