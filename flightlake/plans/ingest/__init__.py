"""Ingest raw source files into typed tables."""
