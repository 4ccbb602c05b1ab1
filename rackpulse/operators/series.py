"""Apply a NumPy function to each server's time series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
)


def map_series(
    slots: DataFrame,
    column: str,
    func: Callable[[np.ndarray], np.ndarray],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` by applying ``func`` to each server's time-ordered ``column`` values.

    Use this for recurrences that a window frame cannot express. The input must have ``server_id``,
    ``start_us`` on a time grid, and ``column``, so that the time range bounds the series length.
    Multiple servers' series are sent to Python in one Arrow batch.
    """

    @pandas_udf("array<double>")
    def transform_series(series: pd.Series) -> pd.Series:
        return series.map(func)

    sorted_series = sort_array(collect_list(struct("start_us", column))).alias("series")
    return (
        slots.groupBy("server_id")
        .agg(sorted_series)
        .select("server_id", "series.start_us", f"series.{column}")
        .withColumn(output_column, transform_series(column))
        .select("server_id", inline(arrays_zip("start_us", column, output_column)))
    )
