"""Readers and writers for input tables, file directories, run-partitioned outputs and keyed tables."""
