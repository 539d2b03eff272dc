"""Reprice the same carts under alternative scenarios.

Joins with the large tables run once. Only the selection among each cart's offers is rerun.
"""
