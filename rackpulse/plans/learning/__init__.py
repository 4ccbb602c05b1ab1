"""Baselines, anomaly scores and models learned from the readings."""
