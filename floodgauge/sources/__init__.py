"""Readers and writers: input tables, CSV files, message and alert streams, result tables."""
