"""Profiling, auditing and cleaning the raw flights."""
