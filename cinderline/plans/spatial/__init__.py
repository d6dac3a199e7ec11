"""Spatial analysis of fires: grid maps, proximity searches and clustering."""
