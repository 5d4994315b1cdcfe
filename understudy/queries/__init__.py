"""Predefined queries over a folder of Parquet tables, each a function taking ``(spark, folder)``.

The queries demonstrate every job and operator on a shared set of datasets: a bank ledger and synthetic
versions of it, incident reports, a census extract, case records and text service output. Each
``<topic>_sql`` module provides DuckDB SQL equivalents of the ``<topic>`` queries, where possible.
"""
