"""Batch jobs that take input DataFrames and write tables to a target store."""
