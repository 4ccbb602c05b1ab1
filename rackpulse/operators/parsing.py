"""Evaluate expensive parsing expressions only once per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream selects and filters.

    Predicate pushdown copies a projected expression into the filter. Spark cannot do that through
    a generator, so the columns are produced by a single-row generator.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(columns_struct)))
