"""Readers and writers for input tables, broker records, gateway logs and job-managed tables."""
