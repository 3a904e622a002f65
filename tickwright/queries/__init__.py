"""Predefined reports on a directory of recorded data, each a function of ``(spark, data_dir)``.

Reports use the latest timestamp in the data as "now". A report on a job that writes data runs the
job against a new scratch store and returns its output; the data directory is never modified.
Each module has a matching ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""

# Default symbols for the single-symbol reports.
FEATURED_SYMBOL = "KORVADLR"
SECOND_SYMBOL = "MIRELDLR"
