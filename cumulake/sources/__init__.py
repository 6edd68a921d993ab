"""Readers: Parquet tables, the lake and landed CSV reports."""
