"""Readers and writers for Parquet stores, text exports, saved reports and merge tables."""
