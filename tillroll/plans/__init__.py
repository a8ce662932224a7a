"""Predefined queries that bind each report and job to the tables in a data directory.

A plan takes a SparkSession and the data directory and returns a DataFrame. Plans that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``, and
return what they wrote. ``sql/`` holds independent reference implementations in DuckDB SQL.
"""
