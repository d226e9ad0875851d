"""Mention-versus-metric analytics on Spark.

Given timestamped forum messages, an ordered dictionary of entity names
and daily cumulative metrics per entity, the library cleans and combines
the inputs, counts mentions per day, aligns them with the metrics, and
produces normalized series, per-entity correlations, totals and profiles.
Every function takes and returns Spark DataFrames; only sinks run jobs.
"""

__version__ = "0.1.0"
