"""Predefined queries for the retail model, each taking a Spark session and a source directory.

Each writes its working data under ``spark.checkpoint.dir`` and returns a DataFrame. Every module
has a companion ``_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
