"""Readers and writers for Parquet tables, cohort CSV files and tables merged by key."""
