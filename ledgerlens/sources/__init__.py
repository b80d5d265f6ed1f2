"""Readers and writers: stored tables, landing archives and CSV files."""
