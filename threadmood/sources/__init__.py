"""Readers and writers for input tables, CSV, individual files and manifest-based tables."""
