"""Predefined queries, each a function that takes a SparkSession and a directory of input tables.

Each module has a companion `*_sql` module with equivalent DuckDB SQL for the queries that can be
expressed in SQL. The tests compare the two implementations.
"""
