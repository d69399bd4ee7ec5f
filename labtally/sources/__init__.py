"""Readers for the Parquet source tables and delivered text files."""
