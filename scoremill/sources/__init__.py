"""Readers and writers for Parquet tables, CSV input files, saved models and incremental tables."""
