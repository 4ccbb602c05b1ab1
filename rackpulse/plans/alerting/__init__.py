"""The threshold alert jobs and the reports built on their windows."""
