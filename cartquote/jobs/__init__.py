"""Batch jobs that write quotes and keep stored results up to date."""
