"""Predefined queries. Each is a function that takes a SparkSession and the directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir`. Each module has a `*_sql`
counterpart with equivalent DuckDB SQL, which the tests use as an independent reference.
"""
