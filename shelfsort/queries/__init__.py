"""Predefined jobs over a directory of the standard tables, each taking ``(spark, data_dir)``.

Jobs with output write to a new directory under the session's checkpoint directory and return the
written data. Each ``*_sql`` module provides equivalent DuckDB SQL for its sibling module.
"""
