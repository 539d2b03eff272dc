"""Operator composition and partitioning strategies."""
