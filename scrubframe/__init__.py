"""scrubframe: profile, diagnose and clean tables with Spark.

Every operator is a plain function that takes a DataFrame and returns a
DataFrame, so steps chain with ``DataFrame.transform``.  Statistics are
computed with distributed aggregates; nothing passes a whole table, column
or group through the driver or through a single task.

Subpackages:

* ``functions``  column-level building blocks (name quoting, value rules,
  NaN handling, ranks and quantiles).
* ``sources``    reading stored files from their raw lines, the table
  catalog, and writing versions and exports.
* ``operators``  the cleaning and profiling operators.
* ``plans``      rule-based cleaning plans, their application and audit.
* ``streaming``  incremental jobs over event streams.
* ``jobs``       ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
