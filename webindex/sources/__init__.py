"""Parquet table readers, snapshot publishing and shared scratch storage."""
