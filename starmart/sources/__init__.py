"""Readers for catalog tables, Parquet extracts and directories of text files."""
