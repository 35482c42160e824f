"""Readers for directories of files, and readers and writers for Parquet tables."""
