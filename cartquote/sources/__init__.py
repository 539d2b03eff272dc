"""Read input tables and persist results to files."""
