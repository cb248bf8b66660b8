"""Scheduled batch jobs that load, repair and expire stored tables."""
