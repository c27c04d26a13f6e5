"""Seasonality and trends in traffic and delay."""
