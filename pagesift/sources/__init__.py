"""Readers for manifests, text archives, JSON Lines and Parquet."""
