"""Spark ML models trained on carts, quotes and invoices."""

from datetime import date

# Default train/test split: train on earlier days and evaluate on this day and later.
DEFAULT_CUTOFF = date(2025, 7, 1)
