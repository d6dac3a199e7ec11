"""The full refresh: extract both sources, curate them, load the two warehouse tables and report."""
