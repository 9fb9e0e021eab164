"""Readers and writers: input tables, CSV and JSON files, JDBC, table snapshots."""
