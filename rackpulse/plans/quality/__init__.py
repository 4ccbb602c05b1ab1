"""Data quality checks and cleaning for the readings."""
