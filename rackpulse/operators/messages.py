"""Encode samples as topic messages and decode them. All operators support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from rackpulse.functions.logic import all_of, case_by_value, is_true
from rackpulse.functions.payloads import (
    is_json_object,
    is_simple_payload,
    json_number,
    json_text,
    json_type,
    parse_payload,
    extract_simple_number,
    extract_simple_string,
)
from rackpulse.functions.times import as_micros, nearest_instant_us
from rackpulse.model import (
    SAMPLE_FIELDS,
    TEXT_FIELDS,
    TOPIC_OF_METRIC,
    TOPICS,
    AlertSpec,
    Topic,
)
from rackpulse.operators.parsing import with_columns_once
from rackpulse.operators.readings import is_valid_reading

# Deduplication key: rows that match on these columns are the same message.
MESSAGE_ID_COLUMNS = ("topic", "partition_id", "msg_offset")


def encode_messages(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each wide sample into one message per topic: ``topic``, ``msg_key`` and ``payload``.

    Messages are keyed by server ID, so the broker preserves per-server ordering.
    """
    messages = (
        struct(
            lit(topic.name).alias("topic"),
            col("server_id").alias("msg_key"),
            to_json(struct(*topic.fields), {"ignoreNullFields": "false"}).alias(
                "payload"
            ),
        )
        for topic in TOPICS
    )
    return samples.select(inline(array(*messages)), *keep)


def filter_by_topics(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Keep messages whose topic name exactly matches one of ``topics``."""
    return messages.filter(col("topic").isin([topic.name for topic in topics]))


def decode_messages(
    messages: DataFrame, metrics: Sequence[str] = (), absent_is_zero: bool = False
) -> DataFrame:
    """Flag JSON object payloads in ``is_object`` and extract their fields into columns.

    ``ts`` and ``server_id`` are null unless they are strings. Each of ``metrics`` is null unless
    it belongs to the message's topic and is either numeric or missing with ``absent_is_zero`` set.
    """
    payload = col("payload")
    is_simple = col("is_plain")
    parsed = col("parsed")
    fields = {
        name: when(is_simple, extract_simple_string(payload, position)).otherwise(
            json_text(parsed, name)
        )
        for position, name in enumerate(TEXT_FIELDS, 1)
    }
    for metric in metrics:
        value = json_number(parsed, metric)
        if absent_is_zero:
            value = coalesce(value, when(json_type(parsed, metric).isNull(), 0.0))
        value = when(is_simple, extract_simple_number(payload, metric)).otherwise(value)
        fields[metric] = when(col("topic") == TOPIC_OF_METRIC[metric].name, value)
    is_object = is_simple | is_json_object(parsed, payload)
    is_simple_by_topic = {
        topic.name: is_simple_payload(payload, TEXT_FIELDS, topic.metrics)
        for topic in TOPICS
    }
    return (
        messages.withColumn(
            "is_plain", is_true(case_by_value("topic", is_simple_by_topic))
        )
        .withColumn("parsed", when(~is_simple, parse_payload(payload, SAMPLE_FIELDS)))
        .transform(with_columns_once, {"is_object": is_object, **fields})
        .withColumns({name: when(col("is_object"), col(name)) for name in fields})
    )


def has_key(name: str) -> Column:
    """Check whether a decoded object has the top-level key, regardless of its value."""
    return isnotnull(name) | json_type(col("parsed"), name).isNotNull()


def is_well_typed(name: str) -> Column:
    """Check whether a decoded field has the expected type or is an explicit JSON null."""
    return isnotnull(name) | is_true(json_type(col("parsed"), name) == "VOID")


def all_topic_metrics_match(
    topics: Sequence[Topic], predicate: Callable[[str], Column]
) -> Column:
    """Check whether every metric of the message's topic satisfies ``predicate``."""
    return case_by_value(
        "topic", {topic.name: all_of(map(predicate, topic.metrics)) for topic in topics}
    )


def decode_readings(
    messages: DataFrame,
    topics: Sequence[Topic] = TOPICS,
    metrics: Sequence[str] = (),
    absent_is_zero: bool = False,
) -> DataFrame:
    """Decode messages from ``topics``, keeping those with a server ID and a valid time of day.

    Adds ``broker_us`` and ``event_us``. The event time is the timestamp closest to the broker time
    whose time of day is ``ts``, which keeps messages in order across midnight.
    """
    return (
        decode_messages(filter_by_topics(messages, topics), metrics, absent_is_zero)
        .filter(is_valid_reading())
        .withColumn("broker_us", as_micros("broker_time"))
        .transform(
            with_columns_once, {"event_us": nearest_instant_us("ts", col("broker_us"))}
        )
    )


def decode_alert_sides(messages: DataFrame, spec: AlertSpec) -> DataFrame:
    """Decode an alert's two topics for pairing: the ``union_sides`` columns plus ``broker_us``."""
    if spec.first.topic == spec.second.topic:
        raise ValueError(
            f"The alert {spec.name} must watch metrics of two different topics"
        )
    metrics = [threshold.metric for threshold in spec.watches]
    readings = decode_readings(messages, spec.topics, metrics, spec.absent_is_zero)
    if not spec.absent_is_zero:
        has_metric = {
            threshold.topic.name: has_key(threshold.metric)
            for threshold in spec.watches
        }
        readings = readings.filter(case_by_value("topic", has_metric))
    return readings.select(
        "server_id",
        "event_us",
        "broker_us",
        (col("topic") == spec.first.topic.name).alias("is_first"),
        coalesce(*metrics).alias("value"),
    )
