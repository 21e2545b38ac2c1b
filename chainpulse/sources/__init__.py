"""Readers and writers: source tables, landed service files, CSV and snapshots."""
