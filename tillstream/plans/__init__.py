"""Predefined plans that run the reports and jobs against a dataset directory.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans never modify the dataset:
any writes go to new tables in the shared scratch directory.

The ``*_SQL`` constant next to a plan is its DuckDB reference query, which omits non-deterministic columns
such as generated IDs and timings. The tests compare each plan's output against this query.
"""
