"""Convert recorded incidents to sliding-window labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, least, lit

from rackpulse.functions.times import (
    DAY,
    SECOND,
    as_micros,
    ceil_to,
    epoch_us,
    grid_between,
)
from rackpulse.model import WindowShape


def get_incident_windows(
    incidents: DataFrame,
    window_spec: WindowShape,
    day: date,
    keep: Sequence[str] = (),
    origin_us: int = 0,
) -> DataFrame:
    """Return the day's windows whose midpoint falls within an incident on the same server.

    Returns the distinct ``server_id``, ``start_us`` and ``keep`` columns, with ``in_incident`` set,
    so that labelling is an equi-join. Incidents with no start or end time are ignored. Window
    starts are aligned to ``origin_us`` and are clock-aligned by default.
    """
    length_us = window_spec.seconds * SECOND
    slide_us = window_spec.slide_seconds * SECOND
    min_start_us = greatest(
        as_micros("began_at") - length_us // 2, lit(epoch_us(day) - length_us)
    )
    max_start_us = least(
        as_micros("ended_at") - length_us // 2, lit(epoch_us(day) + DAY)
    )
    window_starts = grid_between(
        ceil_to(min_start_us - origin_us, slide_us) + origin_us, max_start_us, slide_us
    )
    return (
        incidents.dropna(subset=["server_id", "began_at", "ended_at"])
        .select("server_id", *keep, explode(window_starts).alias("start_us"))
        .distinct()
        .withColumn("in_incident", lit(True))
    )
