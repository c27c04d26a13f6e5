"""Punctuality by carrier, airport, route and category."""
