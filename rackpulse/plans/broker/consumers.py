"""Consumer group reports: current lag, per-minute lag, commit latency and offset rewinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    last,
    lead,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from rackpulse.functions.times import (
    MILLISECOND,
    MINUTE,
    as_micros,
    as_timestamp,
    floor_to,
    grid_between,
)
from rackpulse.operators.commits import (
    GROUP_PARTITION_KEYS,
    PARTITION_KEYS,
    latest_committed_offset,
)
from rackpulse.operators.joins import checkpoint_with_size
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS
from rackpulse.operators.quantiles import histogram_percentiles
from rackpulse.operators.readings import union_all
from rackpulse.operators.skew import fold_preceding
from rackpulse.sources.tables import read_table
from rackpulse.sources.workspace import materialize

_SUBSCRIPTION_KEYS = ["group_id", "topic"]

# Scan offsets in blocks of 2^16 so that block size stays bounded regardless of partition skew.
_OFFSET_BLOCK_BITS = 16


def current_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each group's current offset, log end offset and lag per partition of its topics."""
    committed_offsets = commits.groupBy(*GROUP_PARTITION_KEYS).agg(
        latest_committed_offset().alias("current_offset")
    )
    end_offsets = messages.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("log_end_offset")
    )
    return (
        commits.select(*_SUBSCRIPTION_KEYS)
        .distinct()
        .join(end_offsets, "topic")
        .join(committed_offsets, list(GROUP_PARTITION_KEYS), "full")
        .select(*GROUP_PARTITION_KEYS, "current_offset", "log_end_offset")
        .withColumn("offset_lag", col("log_end_offset") - col("current_offset"))
    )


def lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return lag per group and topic at the end of each minute the broker received a message.

    Both tables are pre-aggregated by partition and minute. Lag is computed whenever either offset
    changes, then forward-filled until the next change.
    """

    def minute_end(time_column: str) -> Column:
        return (floor_to(as_micros(time_column), MINUTE) + MINUTE).alias("tick_us")

    end_offsets = materialize(
        messages.groupBy(*PARTITION_KEYS, minute_end("broker_time")).agg(
            (F.max("msg_offset") + 1).alias("log_end")
        )
    )
    committed_offsets = materialize(
        commits.groupBy(*GROUP_PARTITION_KEYS, minute_end("commit_time")).agg(
            latest_committed_offset().alias("position")
        )
    )
    # Index only the minutes with activity so that the forward fill skips idle gaps of any length.
    active_minutes = (
        union_all([end_offsets, committed_offsets])
        .groupBy("tick_us")
        .agg((count("log_end") > 0).alias("is_tick"))
        .agg(sort_array(collect_list(struct("tick_us", "is_tick"))).alias("minutes"))
        .select(
            size("minutes").alias("steps"),
            posexplode("minutes").alias("step", "minute"),
        )
        .select("steps", col("step").cast("long"), "minute.*")
    )

    group_end_offsets = (
        committed_offsets.select(*GROUP_PARTITION_KEYS)
        .distinct()
        .join(end_offsets, list(PARTITION_KEYS))
    )
    step_window = Window.partitionBy(*GROUP_PARTITION_KEYS).orderBy("step")
    offset_lag = F.max("log_end").over(step_window) - last(
        "position", ignorenulls=True
    ).over(step_window)
    next_change = coalesce(lead("step").over(step_window), col("steps"))
    lags = (
        union_all([group_end_offsets, committed_offsets])
        .join(active_minutes, "tick_us")
        .withColumns({"behind": offset_lag, "last_step": next_change - 1})
        .dropna(subset="behind")
        .select(
            *_SUBSCRIPTION_KEYS,
            greatest("behind", lit(0)).alias("lag"),
            explode(grid_between(col("step"), col("last_step"), 1)).alias("step"),
        )
    )
    agg_exprs = {
        "partitions_seen": count("*"),
        "total_lag": F.sum("lag"),
        "max_lag": F.max("lag"),
    }
    return (
        lags.groupBy(*_SUBSCRIPTION_KEYS, "step")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(active_minutes.filter("is_tick"), "step")
        .select(*_SUBSCRIPTION_KEYS, as_timestamp("tick_us").alias("tick"), *agg_exprs)
    )


def commit_latencies(
    commits: DataFrame, messages: DataFrame, target_ms: int = 100
) -> DataFrame:
    """Compute commit latency statistics per consumer group and topic.

    A message's latency is the time until the first commit past its offset. That commit time is a
    running minimum over the union of messages and commits in descending offset order, which avoids
    joining each message to every commit with a higher offset.
    """
    subscriptions = checkpoint_with_size(commits.select(*_SUBSCRIPTION_KEYS).distinct())
    subscribed_messages = (
        messages.select(
            *MESSAGE_ID_COLUMNS, as_micros("broker_time").alias("broker_us")
        )
        .distinct()
        .join(subscriptions.for_join(), "topic")
        .select(
            *GROUP_PARTITION_KEYS, (-col("msg_offset")).alias("from_end"), "broker_us"
        )
    )
    earliest_commits = (
        commits.withColumn("from_end", -col("committed_offset"))
        .groupBy(*GROUP_PARTITION_KEYS, "from_end")
        .agg(as_micros(F.min("commit_time")).alias("commit_us"))
    )
    latency_us = col("first_commit_us") - col("broker_us")
    latencies = materialize(
        fold_preceding(
            union_all([subscribed_messages, earliest_commits]),
            keys=GROUP_PARTITION_KEYS,
            order="from_end",
            block=shiftright("from_end", _OFFSET_BLOCK_BITS),
            folds={"first_commit_us": (F.min, "commit_us")},
        )
        .dropna(subset="broker_us")
        .select(*_SUBSCRIPTION_KEYS, (latency_us / MILLISECOND).alias("value"))
    )

    count_exprs = {
        "committed_messages": count("value"),
        "pending_messages": count_if(isnull("value")),
        f"under_{target_ms}ms": count_if(col("value") < target_ms),
    }
    message_counts = latencies.groupBy(*_SUBSCRIPTION_KEYS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    percentiles = histogram_percentiles(
        latencies.dropna().withColumn("copies", lit(1)),
        _SUBSCRIPTION_KEYS,
        {"p50_ms": 50, "p99_ms": 99, "max_ms": 100},
    )
    return (
        subscriptions.rows.join(message_counts, _SUBSCRIPTION_KEYS, "left")
        .fillna(0, list(count_exprs))
        .join(percentiles.drop("n"), _SUBSCRIPTION_KEYS, "left")
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that rewound a group's offset, with the size of each rewind.

    If several commits share a timestamp, the highest offset is used.
    """
    committed_offsets = (
        commits.groupBy(
            *GROUP_PARTITION_KEYS, as_micros("commit_time").alias("commit_us")
        )
        .agg(F.max("committed_offset").alias("to_offset"))
        .withColumn("commit", struct("commit_us", "to_offset"))
    )
    commits_with_previous = fold_preceding(
        committed_offsets,
        keys=GROUP_PARTITION_KEYS,
        order="commit_us",
        block=floor_to("commit_us", MINUTE),
        folds={"previous": (F.max, "commit")},
    )
    from_offset = col("previous.to_offset")
    return commits_with_previous.filter(col("to_offset") < from_offset).select(
        *GROUP_PARTITION_KEYS,
        as_timestamp("commit_us").alias("commit_time"),
        from_offset.alias("from_offset"),
        "to_offset",
        (from_offset - col("to_offset")).alias("offsets_back"),
    )


def _read_commits_and_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    commits = read_table(spark, data_dir, "offset_commits")
    return commits, read_table(spark, data_dir, "topic_messages")


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's committed offset and lag per topic partition."""
    return current_lag(*_read_commits_and_messages(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per minute to help identify stalls."""
    return lag_history(*_read_commits_and_messages(spark, data_dir))


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's commit latency against a 100 ms target."""
    return commit_latencies(*_read_commits_and_messages(spark, data_dir))


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group offset rewinds, which explain duplicate rows in the landed data."""
    return find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))
