"""Readers and writers for tables, CSV files, the message log and the shared working directory."""
