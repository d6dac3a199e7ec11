"""DataFrame transformations, parameterized by column names and thresholds and independent of storage paths."""
