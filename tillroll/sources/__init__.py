"""Readers: staged Parquet tables, dBase exports, mapping sheets, CSV files."""
