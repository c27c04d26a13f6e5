"""Samples and per-flight features for analysis."""
