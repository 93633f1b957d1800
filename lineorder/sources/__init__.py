"""Readers and writers: Parquet tables and CR LF text files."""
