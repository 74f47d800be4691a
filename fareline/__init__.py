"""fareline: a Spark-native batch and streaming toolkit for metered taxi trip records.

It loads monthly trip files into a lake partitioned by source month, removes invalid trips,
replaces zone ids by zone names, adds payment, calendar and season labels, appends the
result to an analysis table, and builds the dashboards, data-quality reports, load-run
bookkeeping and models that sit on top of it. Every operator is a DataFrame -> DataFrame
function built from native Spark expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and keeps the work in whole-stage generated code.
"""

__version__ = "0.1.0"
