"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the named Parquet tables (see :class:`docktide.sources.tables.Tables`) and is never modified.
Queries that run a job use a working copy in scratch space and return the output written there.

Each module has a companion ``<module>_sql.py`` with DuckDB reference SQL that computes exact results for the tests.
"""
