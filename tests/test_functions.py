"""Tests that compare rounding, timestamp parsing and strict JSON handling with Python's behavior."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import times
from panewise.functions.rounding import round_hundredths
from panewise.operators import decoding
from tests.odd_data import (
    INVALID_UTF8_PAYLOADS,
    EDGE_CASE_TEXTS,
    TIMESTAMP_STRINGS,
    generate_edge_case_events,
)
from tests.support import (
    assert_same_rows,
    event_json,
    make_df,
    make_metrics_json,
    collect_rows,
)


def test_rounding_matches_python_exactly(spark):
    rng = random.Random(0)
    ties = [n / 200 for n in range(1, 4000, 2)]
    values = [words / seconds for words in range(251) for seconds in range(1, 81)]
    values += [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (0, tie, math.inf)
    ]
    values += [
        rng.randrange(10**exponent) / 200
        for exponent in range(1, 20)
        for _ in range(500)
    ]
    values += [-value for value in values]
    df = spark.createDataFrame(pa.table({"value": values}))
    rounded = collect_rows(df.select("value", round_hundredths(F.col("value"))))
    assert [
        (value, result) for value, result in rounded if result != round(value, 2)
    ] == []


def reference_parse_time(text):
    if not re.fullmatch(r"\d{4}-\d+-\d+ \d+:\d+:\d+\.\d+", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)
    except ValueError:
        return None


def test_event_time_parsing_matches_python(spark):
    rng = random.Random(0)
    texts = list(TIMESTAMP_STRINGS)
    for _ in range(3000):
        parts = [
            f"{rng.randrange(upper_bound):0{rng.choice([1, 2, 2])}}"
            for upper_bound in (14, 33, 26, 62, 62)
        ]
        fraction = "".join(rng.choices("0159", k=rng.randrange(8)))
        year = rng.choice([1900, 2000, 2025])
        texts.append("{}-{}-{} {}:{}:{}.{}".format(year, *parts, fraction))
    df = spark.createDataFrame(pa.table({"text": texts}))
    parsed_df = df.select("text", times.parse_event_time(F.col("text")))
    assert_same_rows(parsed_df, [(text, reference_parse_time(text)) for text in texts])


def test_events_are_encoded_with_all_keys_in_order(spark):
    events = generate_edge_case_events()
    records_df = decoding.to_event_records(make_df(spark, events))
    assert records_df.columns == schemas.EVENT_SCHEMA.names
    assert_same_rows(
        records_df, [tuple(json.loads(event_json(row)).values()) for row in events]
    )


def reference_decode(payload, schema):
    def reject_constant(constant):
        raise ValueError(constant)

    def coerce_value(value, data_type):
        if data_type == schemas.STRING:
            return (
                value.encode(errors="replace").decode() if type(value) is str else None
            )
        if data_type == schemas.BIGINT:
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return float(value) if type(value) in (int, float) else None

    try:
        document = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        document = None
    fields = document if isinstance(document, dict) else {}
    values = [coerce_value(fields.get(field.name), field.dataType) for field in schema]
    return payload, isinstance(document, dict), *values


def corrupt_texts(texts, count):
    """Yield fuzzed texts with JSON syntax fragments inserted or substituted at random positions."""
    rng = random.Random(0)
    fragments = [
        *'{}[]",:\\ \t\n\x00\x0c-+.e09',
        "",
        "null",
        "NaN",
        "/**/",
        "\\u00e9",
        "﻿",
    ]
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2])):
            boundaries = [
                0,
                len(text),
                *(match.end() for match in re.finditer(r'[":,\d]', text)),
            ]
            position = rng.choice(boundaries)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        yield text


@pytest.mark.parametrize(
    "schema",
    [schemas.EVENT_SCHEMA, schemas.CLIENT_METRICS_SCHEMA],
    ids=["event", "result"],
)
def test_json_decoding_matches_strict_python_parser(spark, schema):
    numbers = [
        0.1,
        1e-320,
        1.7e308,
        10**30,
        10**50,
        -(2**63),
        2**63 - 1,
        2**63,
        "NaN",
        "Infinity",
    ]
    texts = [*EDGE_CASE_TEXTS, *map(event_json, generate_edge_case_events(100))]
    texts += [
        make_metrics_json("10:00:00", **{name: value}, **extra)
        for name in schemas.CLIENT_METRICS_SCHEMA.names
        for value in numbers
        for extra in ({}, {"nested": {}})
    ]
    payloads = [
        *INVALID_UTF8_PAYLOADS,
        *(text.encode() for text in [*texts, *corrupt_texts(texts, 20_000)]),
    ]
    df = spark.createDataFrame(pa.table({"payload": payloads}))
    decoded_df = decoding.decode(df, "payload", schema)
    assert_same_rows(
        decoded_df, [reference_decode(payload, schema) for payload in payloads]
    )
