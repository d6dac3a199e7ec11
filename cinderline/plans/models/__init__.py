"""Machine learning models trained on the observations."""
