"""Small, seeded edge-case tables. All names and malformed strings are synthetic test data.

Timestamps use coarse intervals and values come from short lists, so that ties, duplicates and
values exactly on a threshold or window boundary are common.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rackpulse.model import (
    METRIC_THRESHOLDS,
    METRICS,
    SAMPLE_FIELDS,
    TOPIC_NAMES,
    TOPICS,
)
from rackpulse.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SERVERS = [
    "a",
    "A",
    " a ",
    'b,"c"\\',
    "größe",
    "～",
    "\U0001f600",
    "two\r\nlines",
    "#1",
    "null",
]
BAD_TIMES = [None, "", "1:2:3", "24:00:00", " 23:00:00", "23:00:00\n", "23:00:00."]
BAD_TIMES += ["23:00:00.1234567"]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.0,
    0.125,
    2.675,
    -2.675,
    65535.0,
]
NUMERIC_STRINGS = [" 1.5 ", "+2", "-.5", "3.", "1e2"]
NUMERIC_STRINGS += ["", " ", "nan", "inf", "1e999", "1d", "0x10", "1,5"]
BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "{}",
    "[]",
    "plain text",
    '{"ts": "23:59:00", "ser',
]
EVENING = datetime(2025, 3, 11, 23, 0)
NIGHT = datetime(2025, 3, 12, 23, 50)


def arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``name string, amount double``."""
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[table], rows), path)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a table's rows as tuples."""
    records = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(output_dir)


def _format_time(timestamp: datetime, rng: random.Random) -> str:
    text = timestamp.strftime("%H:%M:%S.%f")
    return rng.choice([text, text.rstrip("0").rstrip(".")])


def _random_value(metric: str, level: float, rng: random.Random) -> float:
    return round(
        METRIC_THRESHOLDS.get(metric, 3000) * level
        + rng.choice([0, 0, 0.005, -0.25, 1.125]),
        3,
    )


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for server_index, server in enumerate(SERVERS):
        start = EVENING + timedelta(seconds=rng.choice([7.5, 20, 300, 3300]))
        intervals = rng.choice(
            [[5], [5] * 20 + [30, 35, 60, 125], [0.25, 0.5, 10], [30, 60]]
        )
        event_time, levels, stuck_value = start, dict.fromkeys(METRICS, 0.5), None
        for _ in range(2 if server_index == 1 else 160):
            for metric in METRICS:
                if rng.random() < 0.1:
                    levels[metric] = rng.choice([0.2, 0.5, 0.93, 1.0, 1.15])
            values = {
                metric: _random_value(metric, levels[metric], rng) for metric in METRICS
            }
            if server_index % 2 == 0:
                values["net_in"] = (
                    9000.0
                    if event_time.minute % 3 == 0 and event_time.second < 10
                    else 10.0
                )
            if rng.random() < 0.08:
                stuck_value = None if stuck_value else 700.0
            values["net_out"] = stuck_value or values["net_out"]
            rows.append((_format_time(event_time, rng), server, *values.values()))
            event_time += timedelta(seconds=rng.choice(intervals))
    rows.append(("23:59:59.999999", "a", 99.0, 99.0, 5000.0, 1.0, 2000.0))
    return rows


def _corrupt_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Randomly drop, duplicate and corrupt rows, then shuffle the result."""
    corrupted_rows = []
    for ts, server, *values in rows:
        for _ in range(rng.choice([0, 2, 3] + [1] * 27)):
            corrupted_rows.append(
                (
                    rng.choice(BAD_TIMES) if rng.random() < 0.02 else ts,
                    rng.choice([None, ""]) if rng.random() < 0.02 else server,
                    *(
                        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.03 else v
                        for v in values
                    ),
                )
            )
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _generate_payload(
    topic, server: str, event_time: datetime, rng: random.Random
) -> str | None:
    body = {"ts": _format_time(event_time, rng), "server_id": server}
    body |= {
        metric: _random_value(metric, rng.choice([0.5, 1.0, 1.2]), rng)
        for metric in topic.metrics
    }
    target_field = rng.choice(list(body))
    corruption_type = rng.randrange(40)
    if corruption_type == 0:
        return rng.choice([*BAD_PAYLOADS, json.dumps([body]), json.dumps(body) + " x"])
    if corruption_type == 1:
        body[target_field.upper()] = body.pop(target_field)
    elif corruption_type in (2, 3):
        body[target_field] = rng.choice([None, "", "12", 12, True, [1], {"ts": 1}])
    elif corruption_type == 4:
        body["agent"] = {target_field: body.pop(target_field)}
    elif corruption_type == 5:
        body["ts"] = rng.choice(
            [*BAD_TIMES, "2025-03-10 01:02:03.5", "2025-02-30 01:02:03"]
        )
    return json.dumps(body, ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate messages spanning midnight, with offset gaps and out-of-order broker timestamps."""
    delays = [0] * 30 + [
        0.1,
        5,
        60,
        60.000001,
        65,
        120,
        600,
        600.000001,
        -600,
        -605,
        1500,
    ]
    next_offsets, rows = Counter(), []
    for server in SERVERS:
        event_time = NIGHT + timedelta(seconds=rng.choice([0, 5, 500]))
        for _ in range(50):
            event_time += timedelta(seconds=rng.choice([5, 5, 5, 10, 60, 90, 95, 200]))
            for topic in TOPICS:
                for _ in range(rng.choice([0, 2] + [1] * 10)):
                    topic_name = (
                        topic.name.upper() if rng.random() < 0.01 else topic.name
                    )
                    partition = rng.randrange(3)
                    next_offsets[topic_name, partition] += rng.choice(
                        [1] * 40 + [2, 64, 70_000, 2**33]
                    )
                    broker_time = event_time + timedelta(seconds=rng.choice(delays))
                    key = rng.choice([server] * 9 + [None, ""])
                    payload = _generate_payload(topic, server, event_time, rng)
                    row = (
                        topic_name,
                        partition,
                        next_offsets[topic_name, partition],
                        broker_time,
                        key,
                        payload,
                    )
                    rows += [row] * rng.choice([1] * 15 + [2, 3])
    early_payload = '{"ts": "11:00:00", "server_id": "a", "cpu_pct": 1}'
    rows.append(("topic-cpu", 0, 0, datetime(2025, 3, 12, 23), "a", early_payload))
    rng.shuffle(rows)
    return rows


def _generate_commits(messages: list[tuple], rng: random.Random) -> list[tuple]:
    morning = NIGHT + timedelta(hours=9)
    rows = [("all", "retired", 0, 5, NIGHT), ("late", "topic-cpu", 0, 5, morning)]
    for topic, partition, offset, broker_time, *_ in rng.sample(messages, 200):
        group = rng.choice(["all", "net"]) if topic == "topic-net" else "all"
        commit_time = broker_time + timedelta(
            seconds=rng.choice([-5, 0, 0.05, 0.1, 30, 400])
        )
        if (group, partition) != ("net", 2):
            offset_deltas = rng.choices([0, 1], k=2)
            rows += [
                (group, topic, partition, offset + delta, commit_time)
                for delta in offset_deltas
            ]
    return rows


def _generate_csv_lines(
    columns: list[str], count: int, rng: random.Random
) -> list[str]:
    """Generate a CSV header and rows, including blanks, wrong field counts and repeated headers."""
    servers = [server for server in SERVERS if "\n" not in server]
    values_by_column = {"ts": ["23:00:00", "", " x "], "server_id": ["", *servers]}
    lines = [",".join(columns)]
    for _ in range(count):
        fields = [
            rng.choice(values_by_column.get(name, ["41.5"] * 40 + NUMERIC_STRINGS))
            for name in columns
        ]
        fields = rng.choice([fields] * 8 + [fields[:-1], [*fields, ""]])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append(rng.choice([buffer.getvalue()] * 20 + ["", "  ", "\t", lines[0]]))
    return lines


def _generate_dataset_lines(rng: random.Random) -> list[tuple]:
    columns = list(SAMPLE_FIELDS)
    headers = [
        columns,
        columns[::-1],
        ["cpu_pct", *columns, "extra"],
        columns[:-1],
        ["TS", *columns[1:]],
    ]
    contents = [_generate_csv_lines(header, 60, rng) for header in headers] + [
        [",".join(columns)],
        ["", "x"],
    ]
    return [
        (f"export {file_index}.csv", 2 * line_index + 3, line)
        for file_index, lines in enumerate(contents)
        for line_index, line in enumerate(lines)
    ]


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    return [
        (f"{name}.csv", line_index + 1, name, line)
        for name, topic in zip([*TOPIC_NAMES, "other"], [*TOPICS, TOPICS[0]])
        for line_index, line in enumerate(
            ["", " ", *_generate_csv_lines(list(topic.fields), 80, rng)]
        )
    ]


def _generate_incidents(rng: random.Random) -> list[tuple]:
    incident_types = [
        "cpu",
        "memory",
        "cpu_memory",
        "network",
        "disk",
        "network_disk",
        "CPU",
        None,
    ]
    rows = [(0, "A", datetime(1900, 1, 1), datetime(2200, 1, 1), "network_disk")]
    for incident_id in range(1, 80):
        start = EVENING + timedelta(
            seconds=rng.randrange(0, 1200, 5) + rng.choice([0, 2])
        )
        end = start + timedelta(seconds=rng.choice([-5, 0, 30, 95]))
        time_range = rng.choice([(start, end)] * 10 + [(None, end), (start, None)])
        rows.append(
            (
                incident_id,
                rng.choice([*SERVERS, None, ""]),
                *time_range,
                rng.choice(incident_types),
            )
        )
    return rows


RULES = [
    (1, "cpu_pct", "mem_pct", "avg", 45, 20, 70.0, 70.0, "both", None, "second"),
    (2, "net_in", "net_in", "max", 7, 7, 5.0, 4149.79, "both", "first", "second"),
    (3, "disk_io", "net_out", "max", 120, 60, 1925.47, 3000.0, None, "first", "second"),
    (4, "CPU_PCT", "mem_pct", "avg", 30, 10, 1.0, 1.0, "x", "x", "x"),
    (5, "cpu_pct", "mem_pct", None, 30, 10, 1.0, 1.0, "x", "x", "x"),
    (6, "cpu_pct", "mem_pct", "avg", 10, 30, 1.0, 1.0, "x", "x", "x"),
    (7, "cpu_pct", "mem_pct", "avg", 30, 0, 1.0, 1.0, "x", "x", "x"),
    (8, "cpu_pct", "mem_pct", "avg", 30, 10, math.nan, 1.0, "x", "x", "x"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all edge-case tables and return the output directory."""
    rng = random.Random(seed)
    samples = _generate_samples(rng)
    messages = _generate_messages(rng)
    landed_tables = {
        topic.table: _corrupt_rows(
            [
                tuple(row[SAMPLE_FIELDS.index(name)] for name in topic.fields)
                for row in samples
            ],
            rng,
        )
        for topic in TOPICS
    }
    return write_tables(
        output_dir,
        server_metrics=_corrupt_rows(samples, rng),
        topic_messages=messages,
        offset_commits=_generate_commits(messages, rng),
        dataset_lines=_generate_dataset_lines(rng),
        landed_lines=_generate_landed_lines(rng),
        incident_labels=_generate_incidents(rng),
        alert_rules=RULES,
        **landed_tables,
    )
