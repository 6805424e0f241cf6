"""Data sources and sinks: input folders, stored tables, CSV files and databases."""
