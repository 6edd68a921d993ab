"""cumulake: Spark jobs for daily reports of cumulative counts.

The library reads CSV reports whose header layout changed over time, conforms
them to one typed schema, keeps them in a date-partitioned Parquet lake, turns
running totals into increments and publishes the tables a dashboard reads.

Everything is a ``DataFrame -> DataFrame`` function or a job that composes
them; importing the package starts no Spark session.
"""

__version__ = "0.1.0"
