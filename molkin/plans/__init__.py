"""Batch jobs.

Each module defines DataFrame transformations and ``@job`` entry points that run them on a directory
of Parquet tables. A companion ``*_sql`` module computes the same results in DuckDB SQL.
"""
