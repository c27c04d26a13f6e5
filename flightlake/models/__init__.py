"""Models trained on flight data.

Every model is trained on the full dataset through sufficient statistics: a single scan aggregates
the flights into weighted cells, and the solver iterates over those.
"""
