"""Batch jobs and reports, each a function of ``(spark, data_dir)``.

Each ``topic.py`` module has a companion ``topic_sql.py`` with equivalent DuckDB reference queries.
The tests compare their results.
"""
