"""Test data builders, pure-Python reference implementations of the metrics, and assertions."""

import json
import math
import os
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from panewise import schemas
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources.tables import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)


def parse_utc(value: str | datetime) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2025-03-30 for time-only strings."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(
        value if "-" in value else f"2025-03-30 {value}"
    ).replace(tzinfo=UTC)


def format_date(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def make_event(
    occurred_at: str | datetime,
    published: str | datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a synthetic delivery event whose publish time defaults to its event time."""
    return {
        "translation_id": f"t-{occurred_at}",
        "source_language": "en",
        "target_language": "fr",
        "client_name": "A",
        "event_name": schemas.DELIVERED,
        "nr_words": 30,
        "duration": 20,
        "event_time": parse_utc(occurred_at),
        "publish_time": parse_utc(published or occurred_at),
    } | overrides


def event_json(row: dict) -> str:
    event_time = row["event_time"]
    timestamp = event_time and event_time.replace(tzinfo=None).isoformat(
        " ", "microseconds"
    )
    return json.dumps(
        {"timestamp": timestamp}
        | {n: row[n] for n in schemas.EVENT_DETAILS_SCHEMA.names}
    )


def make_message(
    message_id: int, published: str | datetime, payload: str | bytes
) -> dict:
    payload_bytes = payload if isinstance(payload, bytes) else payload.encode()
    return {
        "message_id": message_id,
        "publish_time": parse_utc(published),
        "payload": payload_bytes,
    }


def event_messages(events: Iterable[dict], first_id: int = 1) -> list[dict]:
    indexed_events = enumerate(events, first_id)
    return [
        make_message(message_id, row["publish_time"], event_json(row))
        for message_id, row in indexed_events
    ]


def make_metrics_json(end: str, **overrides: object) -> str:
    defaults = dict(
        zip(
            schemas.CLIENT_METRICS_SCHEMA.names,
            ("A", 1, 30, 1.5, 20.0, format_date(parse_utc(end))),
        )
    )
    return json.dumps(defaults | overrides)


def to_arrow_table(rows: Sequence[dict], table: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "translation_events"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, table))


def append_parquet_file(
    directory: Path | str, rows: Sequence[dict], table: str = "event_messages"
) -> None:
    """Add a Parquet file with a later mtime so a file stream reads it after all existing files."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index}.parquet"
    pq.write_table(to_arrow_table(rows, table), path)
    os.utime(path, (time.time() + file_index,) * 2)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def get_window_ends(
    timestamp: datetime, grid: WindowGrid = DEFAULT_GRID
) -> list[datetime]:
    epoch_seconds = (timestamp - EPOCH) // SECOND
    starts = range(
        epoch_seconds - epoch_seconds % grid.period,
        epoch_seconds - grid.size,
        -grid.period,
    )
    return [EPOCH + (start + grid.size) * SECOND for start in starts]


def in_time(row: dict, end: datetime) -> bool:
    return row["publish_time"] < end


def reference_totals(
    events: Iterable[dict], grid: WindowGrid = DEFAULT_GRID
) -> list[tuple]:
    """Compute (date, count, total duration, mean duration) for each window in pure Python."""
    windows = defaultdict(list)
    for row in events:
        if row["event_time"] is not None and row["duration"] is not None:
            for end in get_window_ends(row["event_time"], grid):
                windows[format_date(end)].append(row["duration"])
    return [(date, len(d), sum(d), sum(d) / len(d)) for date, d in windows.items()]


def reference_averages(
    events: Iterable[dict], grid: WindowGrid = DEFAULT_GRID
) -> list[tuple]:
    return [(date, mean) for date, _, _, mean in reference_totals(events, grid)]


def reference_metrics(
    events: Iterable[dict],
    grid: WindowGrid = DEFAULT_GRID,
    counted: Callable[[dict, datetime], bool] = lambda row, end: True,
) -> list[tuple]:
    """Compute the metrics for each client and window in pure Python."""
    windows = defaultdict(list)
    for row in events:
        is_valid = None not in (row["event_time"], row["nr_words"]) and row["duration"]
        if row["event_name"] == schemas.DELIVERED and is_valid:
            for end in get_window_ends(row["event_time"], grid):
                if counted(row, end):
                    windows[row["client_name"], format_date(end)].append(row)
    return [
        (
            client,
            len(rows),
            sum(row["nr_words"] for row in rows),
            round(min(row["nr_words"] / row["duration"] for row in rows), 2),
            round(sum(row["duration"] for row in rows) / len(rows), 2),
            date,
        )
        for (client, date), rows in windows.items()
    ]


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamp columns to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        utc_type = pa.timestamp("us", "UTC")
        columns = [
            c.cast(utc_type) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        ]
        result = zip(*[column.to_pylist() for column in columns])
    return list(result)


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [(v is None, str(v)) for v in row if not isinstance(v, float)]
        return non_float_keys, [v for v in row if isinstance(v, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if len(row) != len(expected_row) or not all(
            map(values_match, row, expected_row)
        ):
            assert row == expected_row
    assert len(actual_rows) == len(expected_rows)
