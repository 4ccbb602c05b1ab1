"""Publish, land and judge server telemetry, and run reports on it."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rackpulse.catalog import REPORTS
from rackpulse.model import (
    ALERTS,
    CPU_MEM,
    DEFAULT_DAY,
    DISK,
    NET_DISK,
    TOPIC_NAMES,
    TOPICS,
    AlertSpec,
    Topic,
    WindowShape,
)
from rackpulse.plans.alerting.jobs import read_alert_table, run_alert_job
from rackpulse.plans.alerting.validation import check_alert_table
from rackpulse.plans.broker.consumers import current_lag
from rackpulse.plans.ingest.chain import IngestPipeline
from rackpulse.plans.ingest.exports import check_exports, publish_exports
from rackpulse.plans.learning.forecast import predict_with_saved_model
from rackpulse.plans.learning.incidents import score_with_saved_model
from rackpulse.session import build_session
from rackpulse.sources import files
from rackpulse.sources.csv_files import read_landed, read_lines
from rackpulse.sources.message_log import FolderLog, KafkaLog, MessageLog
from rackpulse.sources.outputs import write_result
from rackpulse.sources.tables import SCHEMAS, read_samples, table_path
from rackpulse.streaming import (
    alerts,
    consumer_groups,
    dedup,
    landing,
    late_data,
    live_tables,
    progress,
    sessions,
    subscriptions,
    unpaired,
)
from rackpulse.streaming.event_time import DEFAULT_TOLERANCE, Tolerance
from rackpulse.streaming.in_step import start_in_step
from rackpulse.streaming.runner import DRAIN, Pace, await_all

_ALERT_SPECS = {spec.name: spec for spec in ALERTS}
_MODEL_SCORERS = {
    "incidents": score_with_saved_model,
    "forecast": predict_with_saved_model,
}
# The jobs that need their topics in the broker's order, and those for which any order will do.
_EVENT_TIME_STREAMS = {
    "cpu-mem-alerts": (partial(alerts.start_alerts, spec=CPU_MEM), CPU_MEM.topics),
    "net-disk-alerts": (partial(alerts.start_alerts, spec=NET_DISK), NET_DISK.topics),
    "transitions": (alerts.start_transitions, CPU_MEM.topics),
    "dedup": (dedup.start_dedup, TOPICS),
    "late-data": (late_data.start_late_data, [DISK]),
    "sessions": (sessions.start_sessions, TOPICS),
    "unpaired": (unpaired.start_unpaired, CPU_MEM.topics),
}
_ORDER_INDEPENDENT_STREAMS = {
    "latest-state": live_tables.start_latest_state,
    "busiest-servers": live_tables.start_busiest_servers,
    "progress": progress.start_progress,
}


def _log(args: Namespace) -> MessageLog:
    size = [args.batch_size] if args.batch_size else []
    if args.log:
        if args.kafka_option or args.kafka_start != "earliest":
            raise ValueError("--kafka-option and --kafka-start need --kafka")
        return FolderLog(args.log, *size, batch_bytes=args.batch_bytes)
    if args.batch_bytes:
        raise ValueError("--batch-bytes needs --log")
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaLog(args.kafka, *size, start=args.kafka_start, client_options=options)


def _get_trigger_config(args: Namespace) -> Pace:
    return Pace(args.follow, args.interval)


def _get_selected_topics(args: Namespace) -> list[Topic]:
    return [topic for topic in TOPICS if topic.name in args.topics]


def _read_commits(spark: SparkSession, args: Namespace) -> DataFrame:
    files.require_path(spark, args.commits, "table of commits")
    return spark.read.schema(SCHEMAS["offset_commits"]).parquet(args.commits)


def _build_alert_spec(args: Namespace) -> AlertSpec:
    spec = _ALERT_SPECS[args.alert]
    if args.limits:
        first, second = (
            replace(w, limit=limit) for w, limit in zip(spec.watches, args.limits)
        )
        spec = replace(spec, first=first, second=second)
    if args.window:
        spec = replace(spec, window=WindowShape(*args.window))
    if args.ranks:
        spec = replace(spec, first_rank=args.ranks[0], last_rank=args.ranks[1] or None)
    return spec


def _call_with_options(job: Callable, *args: object, **options: object):
    """Call a job with the options that were given, refusing those it does not have."""
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"This job takes no {' or '.join(sorted(unknown))}")
    return job(*args, **given)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        write_result(result, args.save)
    else:
        result.show(args.rows, truncate=False)


def _check_exports(spark: SparkSession, args: Namespace) -> None:
    """Count the good and bad lines of wide CSV exports."""
    _save_or_show(check_exports(read_lines(spark, args.exports)), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish wide CSV exports to the four metric topics."""
    lines = read_lines(spark, args.exports)
    publish_exports(lines, _log(args), args.rejected, args.strict, args.name)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land topics as one folder of CSV files each."""
    source = (
        spark,
        _log(args),
        args.output,
        _get_trigger_config(args),
        _get_selected_topics(args),
    )
    options = (args.absent_is_zero, args.strict, args.group)
    if args.independent:
        await_all(*landing.start_independent_landings(*source, *options))
    else:
        await_all(landing.start_landing(*source, *options))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run the three consumer groups side by side, each landing in a folder of its own."""
    groups = consumer_groups.GROUPS
    if args.batch_messages:
        groups = [
            replace(group, batch_messages=args.batch_messages) for group in groups
        ]
    source = (spark, _log(args), args.output, _get_trigger_config(args))
    await_all(*consumer_groups.start_consumer_groups(*source, groups, args.start))


def _lag(spark: SparkSession, args: Namespace) -> None:
    """Show how far consumer groups are behind the end of the log."""
    _save_or_show(
        current_lag(_read_commits(spark, args), _log(args).last_offsets(spark)), args
    )


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Write an alert table from the landed CSV of its two topics."""
    paths = (args.first, args.second, args.output)
    run_alert_job(
        spark,
        _build_alert_spec(args),
        *paths,
        args.single_file,
        args.strict,
        args.split_lines,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Count each server's windows in a written alert table."""
    spec = _build_alert_spec(args)
    files.require_path(spark, args.table, "alert table")
    _save_or_show(
        check_alert_table(read_alert_table(spark, args.table, spec), spec), args
    )


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run a wide data set through topics and landed files to both alert tables."""
    chain = IngestPipeline(spark, args.output, args.single_file)
    files.require_path(spark, args.dataset, "data set")
    if args.parquet:
        chain.run_samples(
            spark.read.schema(SCHEMAS["server_metrics"]).parquet(args.dataset)
        )
    else:
        chain.run_exports(read_lines(spark, args.dataset))
    _save_or_show(chain.summary(), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the live jobs."""
    tolerance = Tolerance(*args.tolerance) if args.tolerance else None
    settings = (spark, _log(args), args.output, _get_trigger_config(args))
    if job := _EVENT_TIME_STREAMS.get(args.job):
        await_all(
            *_call_with_options(start_in_step, *job, *settings, tolerance=tolerance)
        )
    else:
        await_all(
            _call_with_options(
                _ORDER_INDEPENDENT_STREAMS[args.job], *settings, tolerance=tolerance
            )
        )


def _subscribe(spark: SparkSession, args: Namespace) -> None:
    """Deliver messages to a new consumer group, from the earliest or the latest position."""
    log = _log(args)
    start = subscriptions.initial_positions_from_log(
        spark, log, args.group, args.topics, args.start
    )
    await_all(
        subscriptions.start_delivery(
            spark, log, args.output, start, _get_trigger_config(args)
        )
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Deliver to stopped consumer groups the messages beyond their committed offsets."""
    log = _log(args)
    commits = _read_commits(spark, args)
    stopped_at = args.stopped_at or datetime.now(timezone.utc)
    start = subscriptions.committed_positions(
        commits, log.last_offsets(spark), stopped_at
    )
    await_all(
        subscriptions.start_delivery(
            spark, log, args.output, start, _get_trigger_config(args)
        )
    )


def _close_log(spark: SparkSession, args: Namespace) -> None:
    """Announce the end of the input, so that live jobs deliver their last windows."""
    _log(args).close(spark)


def _load_landed(spark: SparkSession, args: Namespace) -> None:
    """Turn landed CSV folders into the readings tables that reports read."""
    for topic in _get_selected_topics(args):
        folder = f"{args.landed}/{topic.name}"
        readings = read_landed(spark, folder, topic, args.strict, args.split_lines)
        write_result(readings, table_path(args.data_dir, topic.table))


def _load_log(spark: SparkSession, args: Namespace) -> None:
    """Copy the messages now in the log to the table that reports read."""
    messages = _log(args).snapshot(spark, args.topics)
    write_result(messages, table_path(args.data_dir, "topic_messages"))


def _apply_model(spark: SparkSession, args: Namespace) -> None:
    """Apply a trained model to the samples in a folder of Parquet tables."""
    _save_or_show(
        _MODEL_SCORERS[args.kind](
            read_samples(spark, args.data_dir, args.day), args.model
        ),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a folder of Parquet tables."""
    options = {
        "day": args.day,
        "output": args.output,
        "batch_messages": args.batch_messages,
    }
    _save_or_show(
        _call_with_options(REPORTS[args.name], spark, args.data_dir, **options), args
    )


def _log_options(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    where.add_argument(
        "--log", metavar="FOLDER", help="a folder that stands in for the broker"
    )
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--kafka-start", choices=("earliest", "latest"), default="earliest"
    )
    batch = parser.add_mutually_exclusive_group()
    batch.add_argument(
        "--batch-size", type=int, help="Kafka messages or log files per batch"
    )
    batch.add_argument("--batch-bytes", type=int, help="bytes of log files per batch")


def _stream_options(parser: ArgumentParser) -> None:
    _log_options(parser)
    parser.add_argument(
        "--follow", action="store_true", help="keep running once caught up"
    )
    parser.add_argument(
        "--interval", type=float, default=DRAIN.interval_seconds, metavar="SECONDS"
    )


def _alert_options(parser: ArgumentParser) -> None:
    parser.add_argument("alert", choices=_ALERT_SPECS)
    parser.add_argument("--limits", nargs=2, type=float, metavar=("FIRST", "SECOND"))
    parser.add_argument("--window", nargs=2, type=int, metavar=("SECONDS", "SLIDE"))
    parser.add_argument(
        "--ranks",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="a LAST of 0 keeps all",
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--save", metavar="FOLDER", help="write the result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to show when not saving"
    )


def _topic_options(parser: ArgumentParser) -> None:
    parser.add_argument("--topics", nargs="+", choices=TOPIC_NAMES, default=TOPIC_NAMES)


def _batch_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-messages", type=int, help="the most messages in one batch"
    )


def _split_option(parser: ArgumentParser) -> None:
    meaning = "take every line as a record, so that huge files can be split"
    parser.add_argument("--split-lines", action="store_true", help=meaning)


def _strict_option(parser: ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="fail on unusable input")


def build_parser() -> ArgumentParser:
    """The parser of all commands; ``run`` in its result is the chosen command."""
    parser = ArgumentParser("rackpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    check = command(_check_exports, _result_options)
    check.add_argument("exports", help="a CSV file, folder or pattern")

    publish = command(_publish, _log_options, _strict_option)
    publish.add_argument("exports", help="a CSV file, folder or pattern")
    publish.add_argument(
        "rejected", help="the folder for lines that cannot be published"
    )
    publish.add_argument(
        "--name", help="a log folder takes each named publication only once"
    )

    land = command(_land, _stream_options, _topic_options, _strict_option)
    land.add_argument("output")
    land.add_argument("--independent", action="store_true", help="one stream per topic")
    land.add_argument(
        "--absent-is-zero", action="store_true", help="land absent metrics as 0"
    )
    land.add_argument(
        "--group", help="record positions under this name in OUTPUT/commits"
    )

    consume = command(_consume, _stream_options, _batch_option)
    consume.add_argument("output")
    consume.add_argument("--start", choices=("earliest", "latest"), default="latest")

    lag = command(_lag, _log_options, _result_options)
    lag.add_argument("commits", help="a Parquet table of offset commits")

    judge = command(_alerts, _alert_options, _strict_option, _split_option)
    judge.add_argument("first", help="landed CPU or network CSV")
    judge.add_argument("second", help="landed memory or disk CSV")
    judge.add_argument("output")
    judge.add_argument("--single-file", action="store_true")

    command(_validate, _alert_options, _result_options).add_argument("table")

    chain = command(_chain, _result_options)
    chain.add_argument("dataset")
    chain.add_argument("output")
    chain.add_argument(
        "--parquet", action="store_true", help="the data set is typed Parquet"
    )
    chain.add_argument("--single-file", action="store_true")

    stream = command(_stream, _stream_options)
    stream.add_argument(
        "job", choices=[*_EVENT_TIME_STREAMS, *_ORDER_INDEPENDENT_STREAMS]
    )
    stream.add_argument("output")
    stream.add_argument(
        "--tolerance",
        nargs=2,
        type=int,
        metavar=("DRIFT", "DISORDER"),
        help=f"seconds that messages may stray; default: {DEFAULT_TOLERANCE}",
    )

    subscribe = command(_subscribe, _stream_options, _topic_options)
    subscribe.add_argument("group")
    subscribe.add_argument("output")
    subscribe.add_argument(
        "--start", choices=("earliest", "latest"), default="earliest"
    )

    resume = command(_resume, _stream_options)
    resume.add_argument("commits", help="a Parquet table of offset commits")
    resume.add_argument("output")
    resume.add_argument(
        "--stopped-at", type=datetime.fromisoformat, help="ignore later commits"
    )

    command(_close_log, _log_options)

    load_landed = command(_load_landed, _topic_options, _strict_option, _split_option)
    load_landed.add_argument("landed", help="the output folder of land")
    load_landed.add_argument("data_dir")

    command(_load_log, _log_options, _topic_options).add_argument("data_dir")

    apply_model = command(_apply_model, _result_options)
    apply_model.add_argument("kind", choices=_MODEL_SCORERS)
    apply_model.add_argument("model", help="the --output of the report that trained it")
    apply_model.add_argument("data_dir")
    apply_model.add_argument("--day", type=date.fromisoformat, default=DEFAULT_DAY)

    report = command(_report, _result_options, _batch_option)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument("data_dir")
    report.add_argument(
        "--day", type=date.fromisoformat, help="the day of the readings"
    )
    report.add_argument(
        "--output", help="where a report that keeps tables or a model puts them"
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in REPORTS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rackpulse").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"rackpulse: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
