"""Listing jobs.  Every public job is a function of ``(spark, tables_dir)`` returning a DataFrame."""
