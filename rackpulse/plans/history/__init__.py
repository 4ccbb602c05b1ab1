"""Historical load summaries: window statistics, rollups, percentiles and the archive."""
