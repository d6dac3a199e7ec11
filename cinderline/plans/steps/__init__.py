"""Individual refresh steps, each run in isolation over a full input table to inspect its effect on the data."""
