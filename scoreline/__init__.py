"""scoreline: sports results loading and forecast settlement on Spark.

The library turns raw score feeds, uploaded game files and stored model
responses into a validated results table, links every game to the forecasts
that refer to it, settles and grades those forecasts, and reports accuracy,
coverage and data freshness.  Every operator is a function from DataFrames to
DataFrames; only the jobs in ``scoreline.plans`` and ``scoreline.streaming``
write anything.
"""

__all__ = ["schemas"]
