"""Pipelines that combine operators with sources and sinks, one package per subject area.

In each package, ``jobs`` contains jobs that write their results and take every path as an argument.
``queries`` contains functions that take ``(spark, data_dir)``, where ``data_dir`` holds the five standard tables.
The ``.sql`` files are DuckDB reference implementations of the same results, used by the tests.
"""
