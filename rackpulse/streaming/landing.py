"""Consumers that ingest each topic into its own CSV directory with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    format_string,
    hour,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import all_of
from rackpulse.model import DISK, NET, TEXT_FIELDS, TOPICS, Topic
from rackpulse.operators.commits import build_offset_commits
from rackpulse.operators.messages import (
    MESSAGE_ID_COLUMNS,
    all_topic_metrics_match,
    decode_messages,
    has_key,
    is_well_typed,
)
from rackpulse.operators.readings import union_all
from rackpulse.session import cached, run_concurrently
from rackpulse.sources import files
from rackpulse.sources.csv_files import WRITE_OPTIONS, read_written_csv
from rackpulse.sources.message_log import MessageLog
from rackpulse.streaming.replay import ANY_ORDER, replay_table
from rackpulse.streaming.runner import DRAIN, Pace, append_batch, start_foreach_batch


def decode_landing_records(
    messages: DataFrame, topics: Sequence[Topic], absent_is_zero: bool = False
) -> DataFrame:
    """Decode the topics' messages into columns and flag valid records as ``accepted``.

    A valid message is a JSON object whose ``ts`` and ``server_id`` are strings or null and that
    contains all of its topic's metrics. With ``absent_is_zero``, missing metrics default to 0
    instead. Rejected messages retain their ``payload``.
    """
    metrics = [metric for topic in topics for metric in topic.metrics]
    is_valid = col("is_object") & all_of(map(is_well_typed, TEXT_FIELDS))
    if not absent_is_zero:
        is_valid &= all_topic_metrics_match(topics, has_key)
    return decode_messages(messages, metrics, absent_is_zero).select(
        *MESSAGE_ID_COLUMNS,
        "broker_time",
        *TEXT_FIELDS,
        *metrics,
        is_valid.alias("accepted"),
        when(~is_valid, col("payload")).alias("payload"),
    )


def _claim_folders(
    spark: SparkSession, output: str, topic_names: Sequence[str], reader_id: str
) -> None:
    """Register the reader as sole owner of each topic directory, failing if another owns one.

    Batch IDs are per reader, so a second reader would overwrite and duplicate landed rows.
    """
    for name in topic_names:
        for marker in files.find(spark, f"{output}/_readers/{name}", "*"):
            if (owner := marker.rpartition("/")[2]) != reader_id:
                raise FileExistsError(
                    f"{output}/{name} is landed by another reader, of {owner}"
                )
    for name in topic_names:
        files.make_folder(spark, f"{output}/_readers/{name}/{reader_id}")
        files.make_folder(spark, f"{output}/{name}")


def _hour_partition_path(ts: Column) -> Column:
    return format_string("day=%s/hour=%02d", ts.cast("date").cast("string"), hour(ts))


def start_landing(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    topics: Sequence[Topic] = TOPICS,
    absent_is_zero: bool = False,
    strict: bool = False,
    group_id: str | None = None,
) -> StreamingQuery:
    """Read topics as one stream and append them to ``<output>/<topic>``.

    ``log`` sets the batch size and ``pace`` the trigger interval. Rejected messages go to
    ``<output>/rejected``; with ``strict``, they fail the query before their batch is written.
    If ``group_id`` is set, offset commits are appended to ``<output>/commits`` for lag monitoring.
    Readers of different topics can share an output directory, but each topic has only one reader.

    Each batch is written to the ``day=<date>/hour=<hour>`` partition of its latest broker time, so
    a job can read one day or hour without listing the other partitions.
    """
    topic_names = [topic.name for topic in topics]
    reader_id = "_".join(sorted(topic_names))
    _claim_folders(spark, output, topic_names, reader_id)

    def write_batch(records: DataFrame, batch_id: int) -> None:
        def make_writer(
            df: DataFrame, table: str, *file_format: str, **options: str
        ) -> Callable:
            path = f"{output}/{table}"
            return partial(append_batch, df, path, batch_id, *file_format, **options)

        is_valid = col("accepted")
        topic_col = col("topic")
        with cached(records):
            batch_topics, has_rejected, partition_path = records.agg(
                collect_set(when(is_valid, topic_col)),
                bool_or(~is_valid),
                _hour_partition_path(F.max("broker_time")),
            ).first()
            rejected = records.filter(~is_valid).select(*MESSAGE_ID_COLUMNS, "payload")
            if strict and has_rejected:
                bad_record = rejected.first()
                raise ValueError(
                    f"Unusable message in {bad_record.topic}, partition {bad_record.partition_id}, "
                    f"offset {bad_record.msg_offset}"
                )
            writes = (
                [make_writer(rejected, f"rejected/reader={reader_id}")]
                if has_rejected
                else []
            )
            for topic in topics:
                if topic.name in batch_topics:
                    topic_df = records.filter(
                        is_valid & (topic_col == topic.name)
                    ).select(*topic.fields)
                    writes.append(
                        make_writer(
                            topic_df,
                            f"{topic.name}/{partition_path}",
                            "csv",
                            **WRITE_OPTIONS,
                        )
                    )
            run_concurrently(records.sparkSession, writes)
            if group_id and writes:
                commits = build_offset_commits(records, group_id)
                append_batch(commits, f"{output}/commits/reader={reader_id}", batch_id)

    records = decode_landing_records(
        log.stream(spark, topic_names), topics, absent_is_zero
    )
    return start_foreach_batch(
        records, output, write_batch, pace, checkpoint=f"_checkpoint/{reader_id}"
    )


def start_independent_landings(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    topics: Sequence[Topic] = (NET, DISK),
    absent_is_zero: bool = True,
    strict: bool = False,
    group_id: str | None = None,
) -> list[StreamingQuery]:
    """Start a separate landing query per topic so that topics do not block each other.

    Each query is its own consumer group, named ``<group_id>-<topic>``.
    """

    def start_query(topic: Topic) -> StreamingQuery:
        topic_group = group_id and f"{group_id}-{topic.name}"
        return start_landing(
            spark, log, output, pace, [topic], absent_is_zero, strict, topic_group
        )

    return list(map(start_query, topics))


def read_landing(
    spark: SparkSession, output: str, topics: Sequence[Topic] = TOPICS
) -> DataFrame:
    """Read all landed records with a ``topic`` column; metrics of other topics are null."""
    return union_all(
        read_written_csv(
            spark, f"{output}/{topic.name}", topic.schema("double")
        ).select(lit(topic.name).alias("topic"), *topic.fields)
        for topic in topics
    )


def land_all_topics(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay all four topics through one consumer and return the landed records.

    All metric fields are required.
    """
    replay = replay_table(spark, data_dir, TOPICS, batch_messages, ANY_ORDER)
    replay.finish(start_landing(replay.spark, replay.log, replay.output))
    return read_landing(spark, replay.output)


def land_net_disk_topics(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay the network and disk topics through separate consumers and return the landed records.

    Missing metrics default to 0.
    """
    replay = replay_table(spark, data_dir, (NET, DISK), batch_messages, ANY_ORDER)
    replay.finish(*start_independent_landings(replay.spark, replay.log, replay.output))
    return read_landing(spark, replay.output, (NET, DISK))
