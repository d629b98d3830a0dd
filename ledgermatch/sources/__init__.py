"""Readers and writers: landing tables, CSV files, JDBC and published snapshots."""
