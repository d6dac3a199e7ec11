"""Time series processing of the weather lookup log."""
