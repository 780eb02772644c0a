"""audiencekit: audience selection, model scoring and table preparation on Spark.

The package is organised by what the code is:

- ``functions``  Column expressions (text, dates, parsing, scoring, random tags).
- ``operators``  DataFrame operators that need more than one Spark call
  (whole-table ranking, percentiles, key resolution, ID assignment).
- ``sources``    Reading and writing: stored tables, delimited landing files,
  CSV exports.
- ``plans``      The jobs a data team runs, each a function of
  ``(spark, tables_dir)`` that reads the input tables and returns a DataFrame.
- ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
