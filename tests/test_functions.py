"""Test column expressions against Python's standard library. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from rackpulse.functions import times
from rackpulse.functions.csv_fields import split_fields
from rackpulse.functions.numbers import (
    magnitude_bin,
    parse_number,
    round_binary,
    round_decimal,
)
from rackpulse.model import METRICS, NET, SAMPLE_FIELDS
from rackpulse.operators.messages import decode_messages, encode_messages
from rackpulse.sources.tables import SCHEMAS
from tests.awkward_tables import BAD_TIMES, SERVERS
from tests.comparing import assert_rows, make_df, collect_rows

X = "x"


def evaluate(spark, dtype: str, values: list, expression) -> list:
    df = make_df(spark, f"{X} {dtype}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(expression))]


def round_half_up(value: Decimal, digits: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def values_near_rounding_ties(digits: int) -> list[float]:
    rng = random.Random(digits)
    ties = [
        (rng.randrange(10 ** rng.randrange(1, 13)) + 0.5) / 10**digits
        for _ in range(1500)
    ]
    ties += [step / 64 for step in range(200)]
    near_ties = [
        math.nextafter(tie, towards) for tie in ties for towards in (0, tie, math.inf)
    ]
    return [sign * value for value in near_ties for sign in (1, -1)]


@pytest.mark.parametrize("digits", [0, 2, 3])
def test_binary_rounding_is_half_up_on_exact_value(spark, digits):
    values = values_near_rounding_ties(digits)
    expected = [round_half_up(Decimal(value), digits) for value in values]
    assert evaluate(spark, "double", values, round_binary(col(X), digits)) == expected


def test_decimal_rounding_is_half_up_on_shortest_repr(spark):
    values = values_near_rounding_ties(2)
    expected = [round_half_up(Decimal(repr(value)), 2) for value in values]
    assert evaluate(spark, "double", values, round_decimal(col(X))) == expected


@pytest.mark.parametrize("rule", [round_binary, round_decimal])
def test_rounding_preserves_null_non_finite_and_large_values(spark, rule):
    values = [None, math.nan, math.inf, -math.inf, 1e300, 2.0**60]
    assert repr(evaluate(spark, "double", values, rule(col(X)))) == repr(values)


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid = {" 1.5 ": 1.5, "+2": 2.0, "-.5": -0.5, "3.": 3.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "41.7%",
        "1 2",
        "１",
        None,
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], parse_number(col(X)))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_magnitude_bins_are_monotonic(spark):
    values = sorted([*values_near_rounding_ties(2), 1e308, -1e308, 5e-324])
    bins = evaluate(spark, "double", values, magnitude_bin(col(X)))
    assert bins == sorted(bins)


def test_split_fields_round_trips_csv_records(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['x",' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, "string", lines, split_fields(col(X))) == records


def test_time_of_day_is_strictly_validated_and_parsed_to_microseconds(spark):
    valid = {
        "00:00:00": 0,
        "00:01:05.000": 65_000_000,
        "23:59:59.999999": times.DAY - 1,
    }
    invalid = [*BAD_TIMES, "12:60:00", "12:00:60", "1٢:00:00"]
    parsed = when(times.is_time_of_day(X), times.time_of_day_us(X))
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, "string", [*valid, *invalid], parsed) == expected


def test_time_of_day_resolves_to_nearest_timestamp_preferring_earlier_on_ties(spark):
    reference_us = lit(times.epoch_us(datetime(2025, 3, 13, 0, 5)))
    nearest = times.as_timestamp(times.nearest_instant_us(X, reference_us))
    assert evaluate(spark, "string", ["23:59:00", "12:04:59", "12:05:00"], nearest) == [
        datetime(2025, 3, 12, 23, 59),
        datetime(2025, 3, 13, 12, 4, 59),
        datetime(2025, 3, 12, 12, 5),
    ]


def test_timestamp_conversion_ignores_session_time_zone_dst(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30)
    dst_overlap = datetime(2025, 11, 2, 1, 30, 0, 1)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    micros = evaluate(spark, "timestamp_ntz", timestamps, times.as_micros(X))
    assert micros == [times.epoch_us(timestamp) for timestamp in timestamps]
    assert evaluate(spark, "bigint", micros, times.as_timestamp(X)) == timestamps


def test_payloads_are_decoded_by_json_type(spark):
    non_object = (False, None, None)
    cases = {
        '{"server_id": "a", "disk_io": 1.5}': (True, "a", 1.5),
        ' \n{"disk_io": 2e3, "server_id": "\\u00e9"} ': (True, "é", 2000.0),
        '{"server_id": "12", "disk_io": "12"}': (True, "12", None),
        '{"server_id": 12, "disk_io": true}': (True, None, None),
        '{"server_id": "a", "disk_io": null}': (True, "a", None),
        '{"server_id": "a", "DISK_IO": 1, "agent": {"disk_io": 1}}': (True, "a", 0.0),
        '{"server_id": "a", "disk_io": 1, "disk_io": 2}': (True, "a", 2.0),
        '{"server_id": "a", "server_id": "b", "disk_io": null}': (True, "b", None),
        '{"server_id": "}{", "disk_io": {"k": {"j": 1, "j": "}"}, "k": 2}}': (
            True,
            "}{",
            None,
        ),
        '{"server_id": "a", "disk_io": {"k": 1, "k"}}': non_object,
        '{"server_id": "a", "disk_io": 1},{"_end_of_payload":1}': non_object,
        '{"server_id": "a", "disk_io": 1},{"_end_of_payload":1}]': non_object,
        '{"server_id": "a", "disk_io": 1} and more': non_object,
        '{"server_id": "a", "disk_io": 1}]': non_object,
        '{"server_id": "a"}, {"disk_io": 1}': non_object,
        '{"server_id": "a", "disk_io": NaN}': non_object,
        '{"server_id": "a", "disk_io": 1': non_object,
        "{'server_id': 'a'}": non_object,
        '[{"server_id": "a"}]': non_object,
        "null": non_object,
        "": non_object,
        None: non_object,
    }
    messages = make_df(
        spark, "topic string, payload string", [("topic-disk", p) for p in cases]
    )
    result = decode_messages(messages, ["disk_io"], absent_is_zero=True)
    expected = [(payload, *fields) for payload, fields in cases.items()]
    assert_rows(result.select("payload", "is_object", "server_id", "disk_io"), expected)


def decode_with_python(payload: str) -> tuple:
    try:
        body = json.loads(payload, parse_int=float)
    except ValueError:
        body = None
    schema = {"ts": str, "server_id": str, "net_in": float, "net_out": float}
    if not isinstance(body, dict):
        return (False, *[None] * len(schema))
    return (
        True,
        *(
            body[k] if type(body.get(k)) is dtype else None
            for k, dtype in schema.items()
        ),
    )


def test_decoding_valid_and_fuzzed_payloads_matches_python(spark):
    rng = random.Random(1)
    payloads = set()
    for _ in range(6000):
        server = rng.choice([*SERVERS, "net_in", ':}, {"net_out":1'])
        body = {
            "ts": "23:00:00",
            "server_id": server,
            "net_in": 10.25,
            "net_out": -1e-7,
        }
        separators = rng.choice([(",", ":"), (", ", ": ")])
        chars = list(json.dumps(body, ensure_ascii=False, separators=separators))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", *'{}[]",:\\ \t\n.-+e01é']
            )
        payloads.add("".join(chars))
    messages = make_df(
        spark, "topic string, payload string", [("topic-net", p) for p in payloads]
    )
    result = decode_messages(messages, NET.metrics).select(
        "payload", "is_object", *NET.fields
    )
    assert set(collect_rows(result)) == {
        (payload, *decode_with_python(payload)) for payload in payloads
    }


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(1)
    samples = [
        (
            f"00:00:{second:02}",
            server,
            *(rng.random() * 10 ** rng.randint(-9, 25) for _ in METRICS),
        )
        for server in SERVERS
        for second in range(20)
    ]
    messages = encode_messages(make_df(spark, SCHEMAS["server_metrics"], samples))
    wide_df = (
        decode_messages(messages, METRICS).groupBy(*SAMPLE_FIELDS[:2]).max(*METRICS)
    )
    assert sorted(collect_rows(wide_df)) == sorted(samples)
