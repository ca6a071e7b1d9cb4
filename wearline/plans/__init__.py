"""Predefined queries and jobs.

Each public function takes a SparkSession and the input table directory, and returns a DataFrame.
Functions that also write files accept an ``output_dir``, which defaults to a new directory under
the cluster's shared directory. Each ``*_sql`` module reimplements the matching module's queries
in plain DuckDB SQL, which the tests use as an independent reference implementation.
"""
