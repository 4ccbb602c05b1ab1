"""Batch jobs and reports.

Each module defines DataFrame transformations and, for each report, a ``(spark, data_dir)`` entry
point that runs it on a directory of Parquet tables. The ``.sql`` file of the same name is a
reference implementation in DuckDB SQL; the tests compare the two results.
"""
