"""Array helpers that run inside Spark tasks on already partitioned data."""
