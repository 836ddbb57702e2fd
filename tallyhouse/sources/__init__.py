"""Readers that normalize Parquet tables, CSV exports and uploaded files to standard schemas."""
