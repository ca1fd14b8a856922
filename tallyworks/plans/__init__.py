"""Batch jobs, organised as one module per domain.

Each module has up to three layers: DataFrame transformations, jobs that take input and output
paths, and reports that take ``(spark, data_dir)`` and run on a directory of the standard tables.
A companion ``<module>_sql`` defines the expected report output in DuckDB SQL; tests compare the two.
"""
