"""Structured Streaming jobs that incrementally update stored results.

The reservation and booking jobs use a watermark, keep only recent rows in state and store late rows
separately. The other jobs accept arbitrarily late data. Results are independent of micro-batch
boundaries and restarts.
"""
