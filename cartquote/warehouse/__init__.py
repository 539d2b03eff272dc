"""Persistent catalog tables for the inputs, and a table-valued pricing function for SQL callers."""
