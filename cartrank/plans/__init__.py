"""Runnable queries and jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the session's
shared scratch space. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
