"""DataFrame-to-DataFrame transformations.

Two rules keep them robust when data is skewed towards one carrier, airport, day or duplicate row:

* Flights are aggregated before they are shuffled. Window functions only run on aggregates, whose
  size depends on the number of carriers, airports, days or minutes, not the number of flights.
* Lookups are files or materialized tables, so Spark checks their actual size before broadcasting
  them, and otherwise falls back to a shuffle join in which adaptive execution splits hot keys.
"""
