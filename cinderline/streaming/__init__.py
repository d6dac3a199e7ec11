"""Structured Streaming jobs that incrementally update warehouse tables.

The jobs use no watermark because late data is always accepted and duplicates can arrive at any time. Results are
independent of batch size, arrival order and restarts.
"""
