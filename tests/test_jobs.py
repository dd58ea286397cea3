"""Tests for batch jobs: strict validation, reruns and failure recovery."""

import gzip
import json
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from panewise import schemas
from panewise.jobs import backfill, corrections, incremental, result_runs, sorter
from panewise.jobs.moving_average import write_moving_average
from panewise.jobs.publisher import publish_events
from panewise.jobs.repairs import RepairableAverage
from panewise.operators.windows import WindowGrid
from panewise.plans.staging import restore_text_files
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.topics import FolderTopic
from panewise.sources.window_table import WindowAggregateTable, moving_average_table
from tests.odd_data import generate_edge_case_events
from tests.support import (
    SECOND,
    assert_same_rows,
    parse_utc,
    make_event,
    event_json,
    make_df,
    reference_averages,
    reference_metrics,
    reference_totals,
    collect_rows,
    write_lines,
)

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
EVENTS = [
    make_event("10:00:30"),
    make_event("10:04:00", event_name=schemas.FAILED, duration=0),
]
# A deliberately truncated JSON line, used as malformed input.
TRUNCATED_JSON = '{"timestamp": "2025-03-'


def test_moving_average_reads_glob_patterns_and_writes_json_lines(spark, tmp_path):
    write_lines(
        tmp_path / "in/day-1.jsonl", [event_json(EVENTS[0]) + "\r", "\r", " \t"]
    )
    (tmp_path / "in/day-2.jsonl.gz").write_bytes(
        gzip.compress(event_json(EVENTS[1]).encode())
    )
    write_lines(tmp_path / "in/notes.txt", ["not an event"])
    write_moving_average(spark, f"{tmp_path}/in/day-*", f"{tmp_path}/out")
    part_files = (tmp_path / "out").glob("part-*")
    output_rows = [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert {tuple(row) for row in output_rows} == {("date", "average_delivery_time")}
    assert_same_rows(
        [tuple(row.values()) for row in output_rows], reference_averages(EVENTS)
    )


def test_strict_run_fails_on_malformed_line_and_preserves_previous_output(
    spark, tmp_path
):
    output_path = f"{tmp_path}/out"
    write_moving_average(
        spark, write_lines(tmp_path / "good", map(event_json, EVENTS)), output_path
    )
    with pytest.raises(JOB_EXCEPTIONS, match="bad record: not_json_object.*broken"):
        write_moving_average(
            spark, write_lines(tmp_path / "broken", [TRUNCATED_JSON]), output_path
        )
    assert_same_rows(
        spark.read.json(output_path, schemas.MOVING_AVERAGE_SCHEMA),
        reference_averages(EVENTS),
    )


def test_rerun_overwrites_output_and_appends_to_quarantine(spark, tmp_path):
    output_path = f"{tmp_path}/out"
    quarantine = f"{tmp_path}/quarantine"
    input_path = write_lines(
        tmp_path / "in", [*map(event_json, EVENTS), TRUNCATED_JSON, ""]
    )
    for grid in (WindowGrid(), WindowGrid(120, 120)):
        result_df = write_moving_average(
            spark, input_path, output_path, grid, quarantine
        )
        assert_same_rows(result_df, reference_averages(EVENTS, grid))
    quarantined_df = spark.read.parquet(quarantine)
    assert (
        collect_rows(quarantined_df.select("raw_line", "reason"))
        == [(TRUNCATED_JSON, "not_json_object")] * 2
    )
    assert quarantined_df.select("run").distinct().count() == 2


@pytest.mark.parametrize("target", ["in", "in/events.jsonl"])
def test_output_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    input_path = write_lines(tmp_path / "in/events.jsonl", map(event_json, EVENTS))
    with pytest.raises(FileExistsError):
        write_moving_average(spark, input_path, f"{tmp_path}/{target}")
    assert (tmp_path / "in/events.jsonl").is_file()


def test_report_is_globally_sorted_across_part_files(spark, many_tasks, tmp_path):
    rng = random.Random(0)
    dates = [
        rng.choice([None, "hot", f"{rng.randrange(3000):04}"]) for _ in range(6000)
    ]
    for file_index in range(6):
        lines = [json.dumps({"date": value}) for value in dates[file_index::6]]
        write_lines(tmp_path / f"in/{file_index}", lines)
    sorter.sort_results(spark, f"{tmp_path}/in", f"{tmp_path}/report")

    sorted_dates = sorted(dates, key=lambda value: (value is None, value or ""))
    ranks = {value: rank for rank, value in reversed(list(enumerate(sorted_dates, 1)))}
    expected = [(value, ranks[value]) for value in sorted_dates]
    part_files = sorted((tmp_path / "report").glob("part-*"))
    output_rows = [
        row for file in part_files for row in pq.read_table(file).to_pylist()
    ]
    assert len(part_files) > 1
    assert [(row["date"], row["sort_position"]) for row in output_rows] == expected
    assert collect_rows(sorter.read_report(spark, f"{tmp_path}/report")) == expected


def test_sorter_infers_schema_and_is_strict_by_default(spark, tmp_path):
    lines = [
        '{"date": "b", "a.b": 1, "document": "x"}',
        '{"date": "a", "a.b": 2.5, "Date": "y"}',
    ]
    report_path = f"{tmp_path}/report"
    sorter.sort_results(spark, write_lines(tmp_path / "good", lines), report_path)
    assert sorter.read_report(spark, report_path).toArrow().to_pylist() == [
        {"Date": "y", "a.b": 2.5, "date": "a", "document": None, "sort_position": 1},
        {"Date": None, "a.b": 1.0, "date": "b", "document": "x", "sort_position": 2},
    ]
    with pytest.raises(JOB_EXCEPTIONS, match="bad record"):
        sorter.sort_results(
            spark, write_lines(tmp_path / "broken", [TRUNCATED_JSON]), report_path
        )


@pytest.mark.parametrize("most_columns", [1000, 2])
def test_sorter_preserves_value_types(spark, tmp_path, most_columns):
    texts = [
        '{"date": "b", "ok": true, "n": 9007199254740993, "x": "7", "deep": {"a": [1, null]}}',
        '{"date": "a", "ok": false, "n": 0.5, "x": 1, "x": 7, "": [], "sort_position": null}',
        '{"date": 5, "Line_Id": 18446744073709551616}',
    ]
    rows = [
        {"line_id": n, "file_name": "f", "raw_line": text}
        for n, text in enumerate(texts)
    ]
    report_path = f"{tmp_path}/report"
    sorter.sort_lines(
        make_df(spark, rows, "event_lines"), report_path, most_columns=most_columns
    )
    values = collect_rows(sorter.SortedReport(spark, report_path).values("line_id"))
    type_names = ("text", "integer", "number", "boolean", "nested")
    non_null_values = [
        (*row[:4], *(p for p in zip(type_names, row[4:]) if p[1] is not None))
        for row in values
    ]
    assert sorted(non_null_values) == [
        (0, 2, "date", "mixed", ("text", "b")),
        (0, 2, "deep", "nested", ("nested", '{"a":[1,null]}')),
        (0, 2, "n", "mixed", ("integer", 9007199254740993)),
        (0, 2, "ok", "boolean", ("boolean", True)),
        (0, 2, "x", "mixed", ("text", "7")),
        (1, 1, "", "nested", ("nested", "[]")),
        (1, 1, "date", "mixed", ("text", "a")),
        (1, 1, "n", "mixed", ("number", 0.5)),
        (1, 1, "ok", "boolean", ("boolean", False)),
        (1, 1, "x", "mixed", ("integer", 7)),
        (2, 3, "Line_Id", "number", ("number", 2.0**64)),
        (2, 3, "date", "mixed", ("integer", 5)),
    ]


def test_sorter_limits_codegen_method_size_when_casting_fields(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits_by_path = {}
    write_parquet = DataFrameWriter.parquet

    def record_limit_and_write(writer, path):
        limits_by_path[path] = int(spark.conf.get(conf_key))
        write_parquet(writer, path)

    keys = [f"field {index}" for index in range(20)]
    texts = [json.dumps(dict.fromkeys(keys, value)) for value in (7, 7, "", None)]
    rows = [
        {"line_id": 1, "file_name": "f", "raw_line": text}
        for text in (*texts, "{}", "", None)
    ]
    report_path = f"{tmp_path}/report"
    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    sorter.sort_lines(make_df(spark, rows, "event_lines"), report_path)
    values_df = (
        sorter.SortedReport(spark, report_path)
        .values()
        .select("field_name", "text", "integer")
    )
    expected_values = [(None, 7), (None, 7), ("", None)]
    assert_same_rows(
        values_df, [(key, *value) for key in keys for value in expected_values]
    )
    assert (
        limits_by_path[report_path] <= 8000 and spark.conf.get(conf_key, None) is None
    )


def test_repaired_lines_are_merged_once_and_unrepairable_lines_stay_quarantined(
    spark, tmp_path
):
    # Every line except the first is deliberately malformed.
    fields = [
        ("2025-03-30 10:00:00.5", 10),
        ("2025-03-30T10:00:59.999999999Z", "-04"),
        ("2025-3-30 10:1:0", 30),
        ("2025-03-30 10:00:00.5", "+4"),
        ("2025-03-30T10:00:00ZZ", 1),
    ]
    texts = [
        json.dumps({"timestamp": timestamp, "duration": duration})
        for timestamp, duration in fields
    ]
    texts.append(TRUNCATED_JSON)
    rows = [
        {"line_id": n, "file_name": "f", "raw_line": text}
        for n, text in enumerate(texts)
    ]
    average = RepairableAverage(spark, str(tmp_path), WindowGrid(60, 60))
    for _ in range(2):
        average.load(make_df(spark, rows, "event_lines"))
        average.reload()
    assert_same_rows(
        average.read(),
        [("2025-03-30 10:01:00", 2, 1, 3.0), ("2025-03-30 10:02:00", 1, 1, 30.0)],
    )
    assert sorted(collect_rows(average.still_bad())) == [
        ("f", 3, texts[3], "bad_duration"),
        ("f", 4, texts[4], "bad_timestamp"),
        ("f", 5, TRUNCATED_JSON, "not_json_object"),
    ]


def test_small_load_writes_only_delta_rows_and_is_idempotent(spark, tmp_path):
    def count_rows_per_file():
        return {
            file: pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")
        }

    table = moving_average_table(spark, str(tmp_path))
    loads = [
        [make_event(parse_utc("00:00:00") + n * 60 * SECOND) for n in range(1400)],
        EVENTS[:1],
    ]
    table.add(make_df(spark, loads[0]), 0)
    counts_before = count_rows_per_file()
    table.add(make_df(spark, loads[1]), 1)
    assert (
        sum(
            count
            for file, count in count_rows_per_file().items()
            if file not in counts_before
        )
        == 10
    )
    table.add(make_df(spark, loads[1]), 1)
    assert_same_rows(table.read(), reference_totals(loads[0] + loads[1]))

    table.add(make_df(spark, loads[0]), 2)
    compacted_df = spark.read.parquet(str(tmp_path)).select(table.published.names)
    assert_same_rows(compacted_df, reference_totals(loads[0] * 2 + loads[1]))
    assert_same_rows(table.read(), compacted_df)


def test_quarantine_records_source_file_of_restored_line(spark, tmp_path):
    lines_df = make_df(
        spark, [{"file_name": "day-1.jsonl", "raw_line": TRUNCATED_JSON}], "event_lines"
    )
    input_path = restore_text_files(lines_df, f"{tmp_path}/in")
    write_moving_average(
        spark, input_path, f"{tmp_path}/out", quarantine=f"{tmp_path}/bad"
    )
    assert "day-1.jsonl" in spark.read.parquet(f"{tmp_path}/bad").first().file_name


def test_backfill_overwrites_only_recomputed_partitions(spark, tmp_path):
    table_path = f"{tmp_path}/history"
    first = make_event("2025-03-28 10:00:00")
    second = make_event("2025-03-29 10:00:00")
    revised = make_event("2025-03-29 12:00:00", client_name=None)
    out_of_range = make_event("2025-03-28 20:00:00")
    unvalidated_line = '{"event_name": "translation_failed", "timestamp": "soon"}'

    def run_backfill(file_name, events, **options):
        input_path = write_lines(
            tmp_path / file_name, [*map(event_json, events), unvalidated_line]
        )
        backfill.backfill_client_metrics(spark, input_path, table_path, **options)
        return backfill.get_history_table(spark, table_path).read().drop("window_day")

    assert_same_rows(
        run_backfill("a", [first, second]), reference_metrics([first, second])
    )
    assert_same_rows(run_backfill("b", [revised]), reference_metrics([first, revised]))
    one_day = (date(2025, 3, 29),) * 2
    assert_same_rows(
        run_backfill("c", [second, out_of_range], days=one_day),
        reference_metrics([first, second]),
    )


def test_incremental_loads_accumulate_and_skip_processed_files(spark, tmp_path):
    events = generate_edge_case_events(90)
    table_path = f"{tmp_path}/table"
    for file_index in range(3):
        input_path = tmp_path / f"in/{file_index}.jsonl"
        write_lines(input_path, map(event_json, events[file_index::3]))
        incremental.load_new_files(
            spark, f"{tmp_path}/in", table_path, quarantine=f"{tmp_path}/bad"
        )
        write_lines(input_path, [TRUNCATED_JSON])
    incremental.load_new_files(spark, f"{tmp_path}/in", table_path)
    assert_same_rows(
        moving_average_table(spark, table_path).read(), reference_totals(events)
    )
    invalid_count = sum(None in (row["event_time"], row["duration"]) for row in events)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == invalid_count
    with pytest.raises(ValueError, match="was started with windows of 600 s"):
        incremental.load_new_files(
            spark, f"{tmp_path}/in", table_path, WindowGrid(60, 60)
        )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(WindowAggregateTable, "add"), (PartitionedTable, "_overwrite")],
    ids=["end", "swap"],
)
def test_load_that_fails_after_write_is_not_double_counted(
    spark, tmp_path, monkeypatch, owner, step
):
    table_path = f"{tmp_path}/table"
    original = getattr(owner, step)

    def call_then_fail(*args):
        original(*args)
        raise OSError("stopped for the test")

    for file_index, event in enumerate(EVENTS):
        write_lines(
            tmp_path / f"in/{file_index}.jsonl", [event_json(event), TRUNCATED_JSON]
        )
        with monkeypatch.context() as patch, pytest.raises(
            JOB_EXCEPTIONS, match="stopped for"
        ):
            patch.setattr(owner, step, call_then_fail)
            incremental.load_new_files(
                spark, f"{tmp_path}/in", table_path, quarantine=f"{tmp_path}/bad"
            )
        incremental.load_new_files(
            spark, f"{tmp_path}/in", table_path, quarantine=f"{tmp_path}/bad"
        )
    assert_same_rows(
        moving_average_table(spark, table_path).read(), reference_totals(EVENTS)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bad").select("load"), [(0,), (1,)])


def test_partially_written_partition_is_restored_after_failure(
    spark, tmp_path, monkeypatch
):
    table_path = f"{tmp_path}/table"
    overwrite = PartitionedTable._overwrite

    def fail_after_partial_write(self, df):
        overwrite(self, df.limit(1))
        raise OSError("stopped for the test")

    write_lines(tmp_path / "in/0.jsonl", [event_json(EVENTS[0])])
    incremental.load_new_files(spark, f"{tmp_path}/in", table_path)
    write_lines(tmp_path / "in/1.jsonl", [event_json(EVENTS[1])])
    with monkeypatch.context() as patch, pytest.raises(
        JOB_EXCEPTIONS, match="stopped for"
    ):
        patch.setattr(PartitionedTable, "_overwrite", fail_after_partial_write)
        incremental.load_new_files(spark, f"{tmp_path}/in", table_path)
    incremental.load_new_files(spark, f"{tmp_path}/in", table_path)
    assert_same_rows(
        moving_average_table(spark, table_path).read(), reference_totals(EVENTS)
    )


@pytest.mark.parametrize(
    "broadcast_keys", [1000, 0], ids=["few changes", "too many to broadcast"]
)
def test_corrections_rewrite_only_partitions_with_late_events_and_are_idempotent(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "panewise.sources.partitioned_table.BROADCAST_KEYS", broadcast_keys
    )
    monkeypatch.setattr("panewise.sources.partitioned_table.COPY_ROWS", 2)
    table_path = f"{tmp_path}/table"
    events = [
        make_event("2025-03-28 10:00:00"),
        make_event("10:02:00", client_name=None),
        make_event("10:00:30", "10:04:00", client_name=None, duration=33),
    ]
    corrections.store_on_time_metrics(make_df(spark, events), table_path)
    unaffected_partition = tmp_path / "table/window_day=2025-03-28"
    files_before = sorted(unaffected_partition.iterdir())
    for _ in range(2):
        corrections.merge_late_events(make_df(spark, events), table_path)
        corrected_df = corrections.get_corrected_table(spark, table_path).read()
        assert_same_rows(
            corrected_df.select(schemas.CLIENT_METRICS_SCHEMA.names),
            reference_metrics(events),
        )
        action_counts = dict(corrected_df.groupBy("merge_action").count().collect())
        assert action_counts == {"inserted": 2, "updated": 2, "unchanged": 18}
    assert sorted(unaffected_partition.iterdir()) == files_before


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 2)])
def test_merged_table_is_independent_of_run_order(spark, tmp_path, order):
    early = "2025-03-13 10:00:00"
    late = "2025-03-14 10:00:00"
    runs = {
        1: [(early, 1.0), (late, 2.0)],
        2: [(early, 9.0), (early, 3.0), (late, None)],
    }
    for run_id in order:
        texts = [
            json.dumps(dict(zip(schemas.MOVING_AVERAGE_SCHEMA.names, row)))
            for row in runs[run_id]
        ]
        metadata = {"run_id": run_id, "feed_name": "web", "file_name": "part"}
        lines = [
            metadata | {"line_id": n, "raw_line": text} for n, text in enumerate(texts)
        ]
        lines_df = make_df(spark, lines, "result_lines")
        result_runs.merge_runs(lines_df, f"{tmp_path}/table", f"{tmp_path}/bad")
    merged_df = (
        result_runs.get_current_results_table(spark, f"{tmp_path}/table")
        .read()
        .drop("window_day")
    )
    assert_same_rows(merged_df, [("web", early, 3.0, 2, 2), ("web", late, 2.0, 1, 1)])


def test_publish_fails_when_topic_is_not_writable(spark, tmp_path):
    regular_file = write_lines(tmp_path / "file", [])
    with pytest.raises(JOB_EXCEPTIONS):
        publish_events(make_df(spark, EVENTS), FolderTopic(f"{regular_file}/topic"))
