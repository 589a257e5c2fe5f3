"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job directly
to set the output path. Each ``*_sql`` module holds DuckDB SQL reference implementations of the
corresponding module's queries, which the tests compare against the Spark results.
"""
