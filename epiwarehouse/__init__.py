"""A PySpark warehouse for public-health surveillance feeds.

Feeds of cases, deaths, hospital load, testing and age structure are conformed to a country
lookup and an ISO week calendar, pivoted from long indicator rows into wide measures, and
loaded into typed Parquet tables, in batch or as new files land.
"""

__version__ = "0.1.0"
