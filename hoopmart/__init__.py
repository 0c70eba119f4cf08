"""A basketball statistics warehouse on Apache Spark.

Transforms raw game logs, box scores and season pages into a validated star schema, season reports
and analytics tables. Every step is a function from DataFrames to DataFrames, and the ``queries``
module of each subpackage runs those steps on a directory of Parquet tables.
"""

__version__ = "0.1.0"
