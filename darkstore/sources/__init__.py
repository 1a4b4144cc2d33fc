"""Readers and writers: raw extracts, CSV files, catalog tables and JDBC."""
