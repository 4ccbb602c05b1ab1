"""Load CSV exports into topics, and parse messages and landed lines into typed rows."""
