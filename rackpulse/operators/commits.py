"""Build consumer group offset commits and look up committed offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from rackpulse.functions.times import utc_now

PARTITION_KEYS = ("topic", "partition_id")
GROUP_PARTITION_KEYS = ("group_id", *PARTITION_KEYS)


def latest_committed_offset() -> Column:
    """Aggregate to the latest commit's offset, even after a rewind; ties use the highest offset."""
    return F.max(struct("commit_time", "committed_offset"))["committed_offset"]


def build_offset_commits(messages: DataFrame, group_id: str) -> DataFrame:
    """Build ``offset_commits`` rows that mark the messages as consumed, with message counts."""
    return messages.groupBy(lit(group_id).alias("group_id"), *PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("committed_offset"),
        utc_now().alias("commit_time"),
        count("*").alias("messages"),
    )
