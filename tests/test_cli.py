"""End-to-end CLI tests, from argument parsing to written output."""

import pytest

from panewise import cli, schemas
from panewise.operators.windows import WindowGrid
from panewise.plans.catalog import get_reference_sql
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_event,
    event_json,
    event_messages,
    make_message,
    make_metrics_json,
    reference_averages,
    reference_metrics,
    run_sql,
    write_lines,
)

EVENTS = [make_event("10:00:30"), make_event("10:03:00", client_name=None, duration=31)]
RUN_ONCE_ARGS = "--checkpoint ~/checkpoint --until caught-up"


@pytest.fixture
def call(spark, tmp_path):
    """Return a function that runs a CLI command with ``~`` expanded to ``tmp_path``."""
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


def test_moving_average_and_sort(spark, tmp_path, call, capsys):
    write_lines(tmp_path / "events.jsonl", map(event_json, EVENTS))
    call(
        "moving-average ~/events.jsonl ~/results --window-size 300 --window-period 100"
    )
    expected = reference_averages(EVENTS, WindowGrid(300, 100))
    assert_same_rows(
        spark.read.json(f"{tmp_path}/results", schemas.MOVING_AVERAGE_SCHEMA), expected
    )
    call("sort ~/results ~/report")
    stdout = capsys.readouterr().out
    positions = [stdout.index(date) for date, _ in sorted(expected)]
    assert positions == sorted(positions)


def test_publish_stream_and_subscribe(spark, tmp_path, call):
    append_parquet_file(tmp_path / "stored", EVENTS, "translation_events")
    call("publish ~/stored ~/events")
    call(
        "client-metrics ~/events ~/metrics --checkpoint ~/a --until drained --clock standing"
    )
    call("subscribe ~/metrics --checkpoint ~/b --until caught-up --table ~/received")
    received_df = spark.read.parquet(f"{tmp_path}/received").drop("message_id")
    assert_same_rows(received_df, reference_metrics(EVENTS))


@pytest.mark.parametrize(
    ("command", "nr_rows"),
    [
        ("profile ~/events.jsonl --output ~/out", 9),
        ("backfill ~/events.jsonl ~/out --days 2025-03-30 2025-03-30", 20),
        ("load-new-files ~/*.jsonl ~/out", 13),
        ("store-on-time ~/stored ~/out --allowed-lateness 60", 6),
        ("merge-late ~/stored ~/out", 5),
        (f"archive ~/events ~/out {RUN_ONCE_ARGS} --quarantine ~/bad", 2),
        (f"dead-letters ~/events ~/out {RUN_ONCE_ARGS}", 1),
        (f"revise-metrics ~/events ~/out {RUN_ONCE_ARGS} --quarantine ~/bad", 20),
        (f"revise-average ~/events ~/out {RUN_ONCE_ARGS} --quarantine ~/bad", 13),
        (f"late-events ~/stored ~/out {RUN_ONCE_ARGS}", 1),
        (f"silences ~/stored ~/out {RUN_ONCE_ARGS}", 1),
        (f"current-metrics ~/metrics ~/out {RUN_ONCE_ARGS}", 2),
        (f"status-board ~/metrics ~/out {RUN_ONCE_ARGS}", 1),
        (f"alerts ~/metrics ~/out {RUN_ONCE_ARGS} --threshold 19.5", 2),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_job_writes_expected_row_count(spark, tmp_path, call, command, nr_rows):
    write_lines(tmp_path / "events.jsonl", map(event_json, EVENTS))
    append_parquet_file(
        tmp_path / "stored", [make_event("10:00:30", "10:05:00")], "translation_events"
    )
    append_parquet_file(
        tmp_path / "events", [*event_messages(EVENTS), make_message(9, "10:04:00", "")]
    )
    metric_messages = [
        make_message(n, "10:05:00", make_metrics_json(f"10:0{n}:00")) for n in (1, 2)
    ]
    append_parquet_file(tmp_path / "metrics", metric_messages)
    call(command)
    assert spark.read.parquet(f"{tmp_path}/out").count() == nr_rows


def test_validate_reports_line_numbers_across_file_splits(spark, tmp_path, call):
    valid_line = event_json(EVENTS[0])
    write_lines(tmp_path / "in/a", [valid_line, ""] * 200 + ["{}", valid_line] * 50)
    write_lines(tmp_path / "in/b", [valid_line] * 3)
    try:
        call(
            "validate ~/in --output ~/out --conf spark.sql.files.maxPartitionBytes=10000"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    report_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        report_df.select("nr_lines", "nr_blank", "nr_bad", "first_bad_line", "passes"),
        [(500, 200, 50, 401, False), (3, 0, 0, None, True)],
    )


def test_subscriber_prints_message_ids(tmp_path, call, capsys):
    append_parquet_file(
        tmp_path / "metrics",
        [make_message(4711, "10:00:01", make_metrics_json("10:00:00"))],
    )
    call(f"subscribe ~/metrics {RUN_ONCE_ARGS}")
    assert "|4711" in capsys.readouterr().out


def test_subscriber_stores_all_messages_regardless_of_print_limit(
    spark, tmp_path, call
):
    payload = make_metrics_json("10:00:00")
    append_parquet_file(
        tmp_path / "metrics", [make_message(i, "10:00:01", payload) for i in range(700)]
    )
    call(f"subscribe ~/metrics {RUN_ONCE_ARGS}")
    delivered = spark.read.parquet(f"{tmp_path}/checkpoint/delivered").collect()
    assert sorted(row.message_id for row in delivered) == list(range(700))


def test_backfill_of_existing_table_requires_days_option(tmp_path, call, capsys):
    write_lines(tmp_path / "events.jsonl", map(event_json, EVENTS))
    call("backfill ~/events.jsonl ~/out")
    with pytest.raises(SystemExit, match="1"):
        call("backfill ~/events.jsonl ~/out")
    assert "--days" in capsys.readouterr().err


def test_failed_job_exits_with_error_message(tmp_path, call, capsys):
    write_lines(tmp_path / "events.jsonl", ["{}"])
    with pytest.raises(SystemExit, match="1"):
        call("moving-average ~/events.jsonl ~/results")
    assert "bad record: bad_timestamp" in capsys.readouterr().err


def test_replay_prints_received_messages(tmp_path, call, capsys):
    append_parquet_file(tmp_path / "stored", EVENTS, "translation_events")
    call("replay ~/stored ~/work --window-size 600 --window-period 600")
    assert capsys.readouterr().out.count("2025-03-30 10:10:00") == 2


def test_merge_runs_matches_reference_sql(spark, samples, tmp_path, call):
    call(
        f"merge-runs {samples}/sf0.001/result_lines.parquet ~/table --quarantine ~/bad"
    )
    merged_df = spark.read.parquet(f"{tmp_path}/table/current").drop("window_day")
    assert_same_rows(
        merged_df, run_sql(samples / "sf0.001", get_reference_sql("merge_result_runs"))
    )


def test_query_writes_result_to_output_path(spark, samples, tmp_path, call):
    call(f"query lateness_loss_by_delay {samples}/sf0.001 --output ~/losses")
    assert spark.read.parquet(f"{tmp_path}/losses").count() == 7


@pytest.mark.parametrize(
    "option", ["--window-size 1.5", "--window-period 0", "--conf novalue"]
)
def test_rejects_invalid_options(call, capsys, option):
    with pytest.raises(SystemExit):
        call(f"moving-average ~/in ~/out {option}")
    assert option.split()[0] in capsys.readouterr().err
