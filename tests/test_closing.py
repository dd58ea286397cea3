"""Tests for streaming client metrics across micro-batches and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from panewise import schemas
from panewise.operators.windows import WindowGrid
from panewise.sources import filesystem
from panewise.sources.sinks import TableSink
from panewise.sources.tables import EventFeed
from panewise.sources.topics import FolderTopic, PartitionedTopic
from panewise.streaming import relay, replay
from panewise.streaming.client_metrics import (
    get_result_schema,
    send_feed_metrics,
    send_topic_metrics,
    stragglers,
)
from panewise.streaming.closing import (
    ON_TIME_POLICY,
    WatermarkSource,
    WindowClosePolicy,
)
from panewise.streaming.dead_letters import read_dead_letters
from panewise.streaming.pacing import (
    LaneProgress,
    OutlierTolerantStrategy,
    select_watermark_strategy,
)
from panewise.streaming.runner import RunConfig, StopCondition
from tests.odd_data import generate_edge_case_events
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    parse_utc,
    format_date,
    make_event,
    event_messages,
    make_df,
    in_time,
    make_message,
    reference_metrics,
    collect_rows,
)


@dataclass
class StreamingJobHarness:
    """Runs the streaming job between two folder topics. Each ``run`` call restarts the job."""

    spark: SparkSession
    folder: Path
    closing: WindowClosePolicy = ON_TIME_POLICY

    @property
    def target(self):
        return FolderTopic(f"{self.folder}/out")

    def receive(self, *events):
        self.receive_messages(event_messages(events))

    def receive_messages(self, messages):
        append_parquet_file(self.folder / "in", messages)

    def run(self, until=StopCondition.CAUGHT_UP, read_limit=None, **options):
        source = FolderTopic(f"{self.folder}/in", read_limit)
        run_config = RunConfig(
            f"{self.folder}/checkpoint", until, trigger_seconds=1, quiet_seconds=1
        )
        send_topic_metrics(
            self.spark, source, self.target, run_config, closing=self.closing, **options
        )
        return self.sent()

    def sent(self):
        return collect_rows(
            self.target.records(self.spark, get_result_schema(self.closing))
        )

    def nr_open_windows(self):
        return self.spark.read.load(
            f"{self.folder}/checkpoint/metrics", "statestore"
        ).count()


@pytest.fixture
def job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def make_failed_event(event_time):
    return make_event(event_time, event_name=schemas.FAILED)


def filter_results_up_to(watermark, results):
    return [row for row in results if row[5] <= format_date(parse_utc(watermark))]


def test_failed_events_close_windows_and_evict_state(job):
    delivery = make_event("10:00:30", client_name=None)
    job.receive(delivery, make_failed_event("10:03:59.999999"))
    assert_same_rows(
        job.run(), filter_results_up_to("10:03:00", reference_metrics([delivery]))
    )
    assert job.nr_open_windows() == 7
    job.receive(make_failed_event("10:10:00"))
    assert_same_rows(job.run(), reference_metrics([delivery]))
    assert job.nr_open_windows() == 0
    payload = json.loads(job.target.read(job.spark).first().payload)
    assert (
        list(payload) == schemas.CLIENT_METRICS_SCHEMA.names
        and payload["client_name"] is None
    )


@pytest.mark.parametrize(
    "grid", [WindowGrid(), WindowGrid(100, 60), WindowGrid(60, 120)], ids=str
)
def test_multiple_micro_batches_match_single_batch_output(job, grid):
    events = sorted(generate_edge_case_events(), key=lambda row: row["publish_time"])
    for start in range(0, len(events), 150):
        job.receive(*events[start : start + 150])
    results = job.run(
        StopCondition.DRAINED, read_limit=1, grid=grid, quarantine=f"{job.folder}/bad"
    )
    assert_same_rows(results, reference_metrics(events, grid, in_time))


def test_producer_clock_skew_does_not_close_windows(job):
    events = [
        make_event("10:00:10"),
        make_event("2031-01-01 00:00:00", "10:00:20"),
        make_event("10:00:30"),
    ]
    job.receive(*events[:2])
    assert job.run() == []
    job.receive(events[2])
    assert_same_rows(job.run(StopCondition.DRAINED), reference_metrics(events))


def test_allowed_lateness_keeps_windows_open(job):
    job.closing = WindowClosePolicy(allowed_lateness=300)
    events = [
        make_event("10:00:10"),
        make_event("10:00:20", "10:05:59.9"),
        make_event("10:00:30", "10:06:00"),
    ]
    job.receive(events[0], make_failed_event("10:05:59"))
    assert job.run() == []
    job.receive(*events[1:])
    assert_same_rows(
        job.run(), filter_results_up_to("10:01:00", reference_metrics(events[:2]))
    )


def test_watermark_delay_allows_out_of_order_messages(job):
    job.closing = WindowClosePolicy(delay=120)
    events = [make_event("10:02:00"), make_event("10:02:10"), make_event("10:00:30")]
    for event in events:
        job.receive(event)
    assert_same_rows(
        job.run(StopCondition.DRAINED, read_limit=1), reference_metrics(events)
    )


def test_late_event_for_emitted_window_is_quarantined_with_reason(job, caplog):
    events = [
        make_event("10:02:10"),
        make_event("10:00:30"),
        make_event("09:00:00", "10:02:11"),
    ]
    for batch in (events[:1], events[1:]):
        job.receive(*batch)
        job.run()
    late_df = job.spark.read.parquet(stragglers(RunConfig(f"{job.folder}/checkpoint")))
    late_df = late_df.select(
        "event_time", "first_missed_date", "last_missed_date", "reason"
    )
    assert collect_rows(late_df) == [
        (
            parse_utc("10:00:30"),
            "2025-03-30 10:01:00",
            "2025-03-30 10:02:00",
            "window_already_sent",
        )
    ]
    assert "1 records were set aside" in caplog.text
    open_window_metrics = reference_metrics(
        events, counted=lambda row, end: end > parse_utc("10:02:10")
    )
    assert_same_rows(job.run(StopCondition.DRAINED), open_window_metrics)


@pytest.mark.parametrize(
    "files",
    [
        [slice(0, 311), slice(311, 724), slice(724, 725), slice(725, None)],
        [slice(0, 600, 2), slice(600, None, 2), slice(1, 600, 2), slice(601, None, 2)],
    ],
    ids=["cuts in stored order", "two writers"],
)
def test_watermark_waits_for_unread_files_across_restarts(
    spark, samples, tmp_path, files
):
    events = pq.read_table(samples / "sf0.001/translation_events.parquet").to_pylist()
    feed = EventFeed(f"{tmp_path}/in", read_limit=1)
    target = TableSink(f"{tmp_path}/out")
    for row_slice in files:
        append_parquet_file(feed.path, events[row_slice], "translation_events")
    emitted_counts = []
    for until in (StopCondition.ONE_BATCH, StopCondition.CAUGHT_UP):
        send_feed_metrics(
            spark,
            feed,
            target,
            RunConfig(f"{tmp_path}/state", until),
            closing=ON_TIME_POLICY,
        )
        emitted_counts.append(target.records(spark, get_result_schema()).count())
    watermark = max(row["publish_time"] for row in events)
    expected = filter_results_up_to(
        watermark, reference_metrics(events, counted=in_time)
    )
    assert_same_rows(target.records(spark, get_result_schema()), expected)
    assert emitted_counts[0] < emitted_counts[1] / 2


def test_draining_backlog_loads_window_state_once_and_skips_empty_batches(
    job, monkeypatch
):
    events = [make_event("10:00:30", client_name=name) for name in (None, None, "")]
    job.receive(*events)
    job.receive(make_failed_event("10:02:00"))
    monkeypatch.setattr(
        relay, "following", following_spy := Mock(wraps=relay.following)
    )
    assert_same_rows(
        job.run(StopCondition.DRAINED, read_limit=1), reference_metrics(events)
    )
    assert following_spy.call_count == 1
    pane_batches = list(job.folder.glob("checkpoint/metrics/sources/0/[0-9]*"))
    assert len(pane_batches) == 1


def test_watermark_skips_known_files_but_detects_new_file_with_same_mtime(
    spark, tmp_path
):
    def write_event_file(event_time):
        append_parquet_file(tmp_path, [make_event(event_time)], "translation_events")
        for path in tmp_path.iterdir():
            os.utime(path, (1000, 1000))

    strategy = select_watermark_strategy(
        spark, EventFeed(str(tmp_path), read_limit=1), ON_TIME_POLICY
    )
    state = {}
    write_event_file("10:30:00")
    consumed_lane = spark.read.parquet(str(tmp_path)).select(strategy.lane()).first()[0]
    write_event_file("10:20:00")
    lane_progress = {
        consumed_lane: LaneProgress(1, int(parse_utc("10:30:00").timestamp()))
    }
    assert strategy.advance(lane_progress, state) == parse_utc("10:20:00").timestamp()
    for path in tmp_path.iterdir():
        # Overwrite the file with synthetic invalid bytes so that reopening it fails.
        path.write_bytes(b"not a Parquet file")
    write_event_file("10:10:00")
    assert strategy.advance({}, state) == parse_utc("10:10:00").timestamp()


def test_windows_wait_for_slowest_partition_across_restarts(spark, tmp_path):
    topic = PartitionedTopic(f"{tmp_path}/in", tasks=2)
    target = TableSink(f"{tmp_path}/out")
    topic.create(spark, [0, 1])
    events = [
        make_event("10:00:30"),
        make_event("10:30:00"),
        make_event("10:02:30"),
        make_event("10:40:00"),
    ]
    steps = [
        (0, events[:2], "10:00"),
        (1, events[2:3], "10:02"),
        (1, events[3:], "10:30"),
    ]
    for partition, rows, watermark in steps:
        append_parquet_file(f"{topic.path}/partition={partition}", event_messages(rows))
        run_config = RunConfig(f"{tmp_path}/state", StopCondition.CAUGHT_UP)
        send_topic_metrics(spark, topic, target, run_config, closing=ON_TIME_POLICY)
        results_df = target.records(spark, get_result_schema())
        assert_same_rows(
            results_df, filter_results_up_to(watermark, reference_metrics(events))
        )


@pytest.mark.parametrize("step", ["write_text", "move_parts", "discard"])
def test_failure_between_decoding_and_windowing_does_not_double_count(
    job, monkeypatch, step
):
    events = [make_event("10:00:30"), make_event("10:03:30"), make_event("10:04:00")]
    original = getattr(filesystem, step)

    def call_then_fail(*args):
        original(*args)
        raise OSError("stopped for the test")

    job.receive(events[0])
    job.run()
    job.receive(*events[1:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(filesystem, step, call_then_fail)
        job.run()
    assert_same_rows(job.run(StopCondition.DRAINED), reference_metrics(events))


def test_watermark_ignores_outlier_timestamps_but_advances_across_real_gaps():
    strategy = OutlierTolerantStrategy(gap=100)
    state = {}
    assert (
        strategy.advance({"0": LaneProgress(1, 5), "10": LaneProgress(9, 1050)}, state)
        == 1050
    )
    assert strategy.advance({"400": LaneProgress(1, 40_000)}, state) == 1050
    assert strategy.advance({"11": LaneProgress(1, 1101)}, state) == 1101
    assert strategy.advance({"20": LaneProgress(30, 2010)}, state) == 2010


def test_preview_is_skipped_once_final_result_is_due(job):
    job.closing = WindowClosePolicy(previews=(300, 120))
    job.receive(
        make_event("10:01:00", client_name=None),
        make_event("10:11:00"),
        make_failed_event("10:19:00"),
    )
    results = job.run(grid=WindowGrid(600, 600))
    assert_same_rows(
        [(row[0], *row[6:]) for row in results],
        [(None, "2025-03-30 10:10:00", True), ("A", "2025-03-30 10:18:00", False)],
    )
    with pytest.raises(ValueError, match="redeliveries counted again"):
        job.run(grid=WindowGrid(600, 600), deduplicate=True)


def test_event_time_watermark_closes_windows_without_publish_time(job):
    job.closing = WindowClosePolicy(WatermarkSource.EVENT_TIME, delay=60)
    first_batch = [
        make_event("10:00:30"),
        make_event("10:05:10"),
        make_event("2131-01-01 00:00:00"),
    ]
    late_event = make_event("10:01:30", duration=99)
    job.receive_messages(
        [row | {"publish_time": None} for row in event_messages(first_batch)]
    )
    assert_same_rows(
        job.run(), filter_results_up_to("10:04:00", reference_metrics(first_batch))
    )
    job.receive_messages(
        [row | {"publish_time": None} for row in event_messages([late_event])]
    )
    assert_same_rows(
        job.run(StopCondition.DRAINED),
        reference_metrics(
            [*first_batch, late_event],
            counted=lambda row, end: row != late_event or end > parse_utc("10:04:00"),
        ),
    )


def test_preview_is_emitted_while_window_is_open(job):
    job.closing, grid = WindowClosePolicy(previews=(300,)), WindowGrid(600, 600)
    preview = (
        "A",
        1,
        30,
        1.5,
        20.0,
        "2025-03-30 10:10:00",
        "2025-03-30 10:05:00",
        False,
    )
    final = ("A", 2, 60, 0.75, 30.0, "2025-03-30 10:10:00", "2025-03-30 10:10:00", True)
    job.receive(make_event("10:01:00"), make_event("10:06:00", duration=40))
    assert job.run(grid=grid) == [preview]
    job.receive(make_failed_event("10:10:00"))
    assert_same_rows(job.run(grid=grid), [preview, final])


def test_deduplicates_redeliveries_across_restart(job):
    delivery = make_event("10:00:30")
    original, same_payload = event_messages([delivery, delivery])
    job.receive_messages(
        [original, original, *event_messages([make_failed_event("10:05:00")], 9)]
    )
    job.run(deduplicate=True)
    job.receive_messages(
        [original, same_payload | {"publish_time": parse_utc("10:05:00")}]
    )
    expected = reference_metrics(
        [delivery, make_event("10:00:30", "10:05:00")], counted=in_time
    )
    assert_same_rows(job.run(StopCondition.DRAINED, deduplicate=True), expected)


def test_strict_job_fails_on_malformed_message_and_resumes_with_quarantine(job):
    delivery = make_event("10:00:30")
    quarantine = f"{job.folder}/bad"
    # The synthetic payload is deliberately invalid UTF-8.
    job.receive_messages(
        [*event_messages([delivery]), make_message(7, "10:10:00", b"\xff{}")]
    )
    with pytest.raises(StreamingQueryException, match="bad record: bad_utf8"):
        job.run()
    assert_same_rows(job.run(quarantine=quarantine), reference_metrics([delivery]))
    quarantined_rows = collect_rows(read_dead_letters(job.spark, quarantine))
    assert quarantined_rows == [(7, parse_utc("10:10:00"), b"\xff{}", "bad_utf8")]


def test_checkpoint_is_rejected_after_drain_or_window_config_change(job):
    job.receive(make_event("10:00:30"))
    results = job.run(StopCondition.DRAINED)
    assert_same_rows(job.run(StopCondition.DRAINED), results)
    with pytest.raises(ValueError, match="was drained"):
        job.run()
    with pytest.raises(ValueError, match="was started with windows of 600 s"):
        job.run(StopCondition.DRAINED, grid=WindowGrid(60, 60))


def test_windows_close_when_topic_is_idle(spark, job):
    grid = WindowGrid(4, 2)
    delivery = make_event(datetime.now(UTC))
    job.receive(delivery)
    assert job.run(grid=grid) == []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, StopCondition.STOPPED, grid=grid)
        deadline = time.monotonic() + 90
        try:
            while (
                len(job.sent()) < 2
                and time.monotonic() < deadline
                and not future.done()
            ):
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(future.result(), reference_metrics([delivery], grid))


def test_replay_resumes_without_duplicating_events_or_results(
    spark, tmp_path, monkeypatch
):
    def raise_error(*args, **kwargs):
        raise OSError("stopped for the test")

    events = generate_edge_case_events(100)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped for"):
        patch.setattr(replay, "deliver_metrics", raise_error)
        replay.replay_events(make_df(spark, events), str(tmp_path))
    for _ in range(2):
        results_df = replay.replay_events(make_df(spark, events), str(tmp_path))
        assert_same_rows(results_df, reference_metrics(events))


def test_replay_delivers_results_without_staging(spark, tmp_path):
    events = [
        make_event("10:00:30", client_name=name) for name in (None, None, "", "A")
    ]
    results_df = replay.replay_events(make_df(spark, events), str(tmp_path))
    assert_same_rows(results_df, reference_metrics(events))
    assert len(list(tmp_path.glob("subscription/*/offsets"))) == 1
    assert not (tmp_path / "subscription/relay").exists()
