"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new subdirectory of the
session's checkpoint directory. Each ``*_sql`` module reimplements the jobs of its sibling module
in DuckDB SQL, as an independent check.
"""
