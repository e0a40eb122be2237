"""Batch jobs for the movie-rental business, built from the operators.

Each function taking ``(spark, data_dir)`` runs one job on the Parquet tables in ``data_dir`` and
returns its result. Inputs are never modified: writes go to a new warehouse in the shared directory.
Each ``*_sql`` module provides equivalent DuckDB SQL queries for the tests.
"""
