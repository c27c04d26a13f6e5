"""Congestion and connections in the route network."""
