"""Column expressions: times of day, numbers, CSV fields and JSON payloads."""
