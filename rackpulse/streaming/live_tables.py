"""Dashboard tables upserted on every batch: latest metric values and busiest servers.

Both use max aggregations, so arrival order and duplicates do not matter and no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.times import MINUTE, as_timestamp, floor_to
from rackpulse.model import METRIC_THRESHOLDS, METRICS, NET, TOPIC_NAMES, TOPICS
from rackpulse.operators.messages import decode_readings
from rackpulse.operators.skew import top_k_per_group
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.versioned import VersionedTable
from rackpulse.streaming.replay import ANY_ORDER, replay_table
from rackpulse.streaming.runner import DRAIN, Pace, start_foreach_batch


def _latest_table(output: str) -> VersionedTable:
    schema = "server_id string, metric string, event_us bigint, broker_us bigint, value double"
    return VersionedTable(f"{output}/latest", schema)


def _get_latest_values(values: DataFrame) -> DataFrame:
    latest = F.max(struct("event_us", "broker_us", "value")).alias("newest")
    series_keys = ("server_id", "metric")
    return values.groupBy(*series_keys).agg(latest).select(*series_keys, "newest.*")


def start_latest_state(
    spark: SparkSession, log: MessageLog, output: str, pace: Pace = DRAIN
) -> StreamingQuery:
    """Upsert the latest value per server and metric into ``<output>/latest``.

    Ties in event time are broken by the later broker time, then by the greater value.
    """
    table = _latest_table(output)
    values = (
        decode_readings(log.stream(spark, TOPIC_NAMES), metrics=METRICS)
        .unpivot(
            ["server_id", "event_us", "broker_us"], list(METRICS), "metric", "value"
        )
        .dropna(subset="value")
    )

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        table.upsert(batch, batch_no, _get_latest_values)

    return start_foreach_batch(values, output, upsert_batch, pace)


def read_latest_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_latest_state`."""
    event_time = as_timestamp("event_us").alias("event_time")
    latest = _latest_table(output).read(spark)
    return latest.select(
        "server_id", "metric", event_time, col("value").alias("latest_value")
    )


def _ranking_table(output: str) -> VersionedTable:
    schema = "minute_us bigint, server_id string, peak_net_in double, place int"
    return VersionedTable(f"{output}/ranking", schema, hour_of="minute_us")


def start_busiest_servers(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    places: int = 10,
) -> StreamingQuery:
    """Upsert each minute's top servers by peak inbound traffic into ``<output>/ranking``.

    The ranking is the only state needed: an unranked server can enter it only with a new peak,
    which must be in the current batch.
    """
    table = _ranking_table(output)

    def rank_servers(peaks: DataFrame) -> DataFrame:
        peak = F.max("peak_net_in").alias("peak_net_in")
        server_peaks = peaks.groupBy("minute_us", "server_id").agg(peak)
        return top_k_per_group(
            server_peaks, ["minute_us"], [desc("peak_net_in"), asc("server_id")], places
        )

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        table.upsert(rank_servers(batch), batch_no, rank_servers)

    traffic = decode_readings(log.stream(spark, [NET.name]), [NET], ["net_in"]).select(
        floor_to("event_us", MINUTE).alias("minute_us"),
        "server_id",
        col("net_in").alias("peak_net_in"),
    )
    return start_foreach_batch(
        traffic.dropna(subset="peak_net_in"), output, upsert_batch, pace
    )


def read_busiest_servers(
    spark: SparkSession, output: str, limit: float = METRIC_THRESHOLDS["net_in"]
) -> DataFrame:
    """Read the ranking from :func:`start_busiest_servers`, flagging peaks above ``limit``."""
    ranking = _ranking_table(output).read(spark)
    return ranking.select(
        as_timestamp("minute_us").alias("minute_start"),
        "place",
        "server_id",
        "peak_net_in",
        (col("peak_net_in") > limit).alias("over_limit"),
    )


def stream_latest_server_state(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Return the latest value per server and metric; late messages never overwrite newer ones."""
    replay = replay_table(spark, data_dir, TOPICS, batch_messages, ANY_ORDER)
    replay.finish(start_latest_state(replay.spark, replay.log, replay.output))
    return read_latest_state(spark, replay.output)


def stream_busiest_servers(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Return the ten servers with the highest inbound traffic in each minute."""
    replay = replay_table(spark, data_dir, [NET], batch_messages, ANY_ORDER)
    replay.finish(start_busiest_servers(replay.spark, replay.log, replay.output))
    return read_busiest_servers(spark, replay.output)
