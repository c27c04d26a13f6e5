"""Distributions, associations and estimates."""
