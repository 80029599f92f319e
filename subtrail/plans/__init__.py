"""Predefined queries over a dataset directory, each a function of ``(spark, sf_dir)``.

Each query runs one job or analysis on the dataset's full tables and returns the result. All writes
go to a new scratch directory, so the dataset itself is never modified.

Where a query has a plain SQL equivalent, an adjacent ``*_SQL`` constant defines it in DuckDB's
dialect, over views named after the tables. The tests compare the two results.
"""
