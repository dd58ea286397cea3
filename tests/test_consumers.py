"""Tests for streams that maintain tables or forward messages, restarted after each input batch."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panewise import schemas
from panewise.plans import sql_parts
from panewise.plans.catalog import get_reference_sql
from panewise.sources import window_table
from panewise.sources.sinks import TableSink
from panewise.sources.tables import EventFeed
from panewise.sources.topics import FolderTopic, KafkaTopic, topic_at
from panewise.streaming import archive, dead_letters, revisions, subscriber
from panewise.streaming.runner import RunConfig, StopCondition
from panewise.streaming.silences import InactivityLog
from tests.odd_data import write_odd_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    parse_utc,
    make_event,
    event_json,
    make_df,
    make_message,
    make_metrics_json,
    collect_rows,
    run_sql,
)

# Each entry: (reference query for the final table, source topic, job function, table factory).
TABLE_JOBS = [
    (
        "stream_archive_events",
        "event_messages",
        archive.archive_events,
        archive.archive_table,
    ),
    (
        "stream_client_metrics_upsert",
        "event_messages",
        revisions.revise_client_metrics,
        window_table.client_metrics_table,
    ),
    (
        "stream_global_moving_average",
        "event_messages",
        revisions.revise_moving_average,
        window_table.moving_average_table,
    ),
    (
        "stream_metrics_table_upsert",
        "metric_messages",
        subscriber.keep_current_metrics,
        subscriber.current_metrics_table,
    ),
    (
        "stream_client_status_board",
        "metric_messages",
        subscriber.keep_status_board,
        subscriber.status_board_table,
    ),
]


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_odd_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def run(tmp_path):
    return RunConfig(f"{tmp_path}/checkpoint", StopCondition.CAUGHT_UP)


@pytest.fixture
def source(tmp_path):
    return FolderTopic(f"{tmp_path}/in")


def append_in_random_batches(data_dir, table_name, path, num_batches=3):
    """Append a table's shuffled rows to ``path`` in batches, yielding the batch index after each."""
    rows = pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    for batch_index in range(num_batches):
        append_parquet_file(path, rows[batch_index::num_batches], table_name)
        yield batch_index


@pytest.mark.parametrize(
    ("query", "topic", "keep", "table_at"),
    TABLE_JOBS,
    ids=[job[0] for job in TABLE_JOBS],
)
def test_final_table_is_independent_of_arrival_order(
    spark, odd, source, run, tmp_path, monkeypatch, query, topic, keep, table_at
):
    path = f"{tmp_path}/table"
    quarantine = f"{tmp_path}/bad"
    for batch_index in append_in_random_batches(odd, topic, source.path):
        if batch_index == 2:
            # Force the large-table merge path for the last batch.
            monkeypatch.setattr("panewise.sources.partitioned_table.COPY_ROWS", 2)
        keep(spark, source, path, run, quarantine=quarantine)
    expected = run_sql(odd, get_reference_sql(query))
    assert_same_rows(
        table_at(spark, path).read().select(expected.column_names), expected
    )

    invalid_utf8_sql = f"SELECT message_id, payload FROM {sql_parts.select_messages(topic)} WHERE text IS NULL"
    quarantined_df = dead_letters.read_dead_letters(spark, quarantine).filter(
        "reason = 'bad_utf8'"
    )
    assert_same_rows(
        quarantined_df.select("message_id", "payload"), run_sql(odd, invalid_utf8_sql)
    )


@pytest.mark.parametrize(
    ("keep", "table_at"),
    [job[2:] for job in TABLE_JOBS],
    ids=[job[0] for job in TABLE_JOBS],
)
def test_micro_batch_without_valid_messages_leaves_table_unchanged(
    spark, source, run, tmp_path, keep, table_at
):
    path, snapshots = f"{tmp_path}/table", []
    for payloads in (
        [event_json(make_event("10:00:00")), make_metrics_json("10:00:00")],
        [""],
    ):
        append_parquet_file(
            source.path,
            [make_message(len(text), "10:00:01", text) for text in payloads],
        )
        keep(spark, source, path, run, quarantine=f"{tmp_path}/bad")
        snapshots.append(collect_rows(table_at(spark, path).read()))
    assert snapshots[0]
    assert_same_rows(*snapshots)


def test_table_rejects_stream_with_lost_checkpoint(spark, source, run, tmp_path):
    path = f"{tmp_path}/table"
    append_parquet_file(
        source.path, [make_message(1, "10:00:01", event_json(make_event("10:00:00")))]
    )
    revisions.revise_moving_average(spark, source, path, run)
    moved_run = RunConfig(
        str((tmp_path / "checkpoint").rename(tmp_path / "moved")),
        StopCondition.CAUGHT_UP,
    )
    with pytest.raises(ValueError, match="loaded by checkpoint"):
        revisions.revise_moving_average(spark, source, path, run)
    revisions.revise_moving_average(spark, source, path, moved_run)
    counts_df = (
        window_table.moving_average_table(spark, path).read().select("nr_events")
    )
    assert collect_rows(counts_df) == [(1,)] * 10


def test_archives_file_with_month_old_mtime(spark, source, run, tmp_path):
    for index, age_seconds in enumerate((0, 30 * 86400)):
        append_parquet_file(
            source.path,
            [make_message(index, "10:00:01", event_json(make_event("10:00:00")))],
        )
        os.utime(f"{source.path}/{index}.parquet", (time.time() - age_seconds,) * 2)
        archive.archive_events(spark, source, f"{tmp_path}/archive", run)
    assert archive.archive_table(spark, f"{tmp_path}/archive").read().count() == 2


def test_dead_letters_are_routed_exactly_once(spark, odd, source, run, tmp_path):
    target = FolderTopic(f"{tmp_path}/dead")
    for _ in append_in_random_batches(odd, "event_messages", source.path):
        dead_letters.route_dead_letters(spark, source, target, run)
    dead_letters_df = dead_letters.read_dead_letters(spark, target.path)
    assert_same_rows(
        dead_letters_df.select(
            "message_id", "publish_time", "reason", F.hex("payload")
        ),
        run_sql(odd, get_reference_sql("stream_dead_letters")),
    )


def test_each_slow_window_raises_one_alert(spark, odd, source, run, tmp_path):
    target = FolderTopic(f"{tmp_path}/alerts")
    for _ in append_in_random_batches(odd, "metric_messages", source.path):
        subscriber.send_slow_alerts(spark, source, target, run)
    slow_messages_sql = f"""
        SELECT {", ".join(subscriber.ALERT_SCHEMA.names)} FROM {sql_parts.PUBLISHED_METRICS}
        WHERE window_end IS NOT NULL AND average_delivery_time > 60"""
    slow_rows = set(collect_rows(run_sql(odd, slow_messages_sql)))
    alerts = collect_rows(target.records(spark, subscriber.ALERT_SCHEMA))
    assert set(alerts) < slow_rows
    assert_same_rows([alert[:2] for alert in alerts], {row[:2] for row in slow_rows})


def test_message_is_acknowledged_only_after_delivery(spark, source, run, tmp_path):
    class FailingSink(TableSink):
        def writer(self, df):
            assertion = F.assert_true(F.col("message_id") != 2, "refused for the test")
            return super().writer(df.filter(assertion.isNull()))

    path = f"{tmp_path}/delivered"
    for message_id in (1, 2, 3):
        append_parquet_file(
            source.path,
            [make_message(message_id, "10:00:01", make_metrics_json("10:00:00"))],
        )
    throttled_source = FolderTopic(source.path, read_limit=1)
    with pytest.raises(StreamingQueryException, match="refused for the test"):
        subscriber.deliver_metrics(spark, throttled_source, FailingSink(path), run)
    assert_same_rows(spark.read.parquet(path).select("message_id"), [(1,)])
    subscriber.deliver_metrics(spark, throttled_source, TableSink(path), run)
    assert_same_rows(spark.read.parquet(path).select("message_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("first", "then"), [(True, True), (True, False), (False, True)]
)
def test_subscription_resumes_in_original_delivery_mode(
    spark, source, run, tmp_path, first, then
):
    sink = TableSink(f"{tmp_path}/delivered")
    payload = make_metrics_json("10:00:00", client_name=None)
    append_parquet_file(source.path, [make_message(1, "10:00:01", payload)] * 2)
    subscriber.deliver_metrics(spark, source, sink, run, direct=first)
    append_parquet_file(source.path, [make_message(2, "10:00:02", "{}")])
    subscriber.deliver_metrics(spark, source, sink, run, direct=then)
    duplicate_row = (1, None, 1, 30, 1.5, 20.0, "2025-03-30 10:00:00")
    empty_row = (2, *[None] * 6)
    assert_same_rows(
        sink.records(spark, subscriber.DELIVERY_SCHEMA),
        [duplicate_row, duplicate_row, empty_row],
    )


def test_direct_subscription_fails_on_malformed_message_and_rejects_quarantine(
    spark, source, run, tmp_path
):
    sink = TableSink(f"{tmp_path}/delivered")
    # The second message is synthetic and deliberately truncated.
    append_parquet_file(
        source.path,
        [make_message(1, "10:00:01", "{}"), make_message(2, "10:00:02", '{"date"')],
    )
    with pytest.raises(StreamingQueryException, match="bad record: not_json_object"):
        subscriber.deliver_metrics(spark, source, sink, run, direct=True)
    assert sink.records(spark, subscriber.DELIVERY_SCHEMA).isEmpty()
    with pytest.raises(ValueError, match="cannot have a quarantine"):
        subscriber.deliver_metrics(
            spark, source, sink, run, quarantine=f"{tmp_path}/bad"
        )


def test_inactivity_period_is_opened_closed_and_split_by_late_event(spark, tmp_path):
    log = InactivityLog(spark, f"{tmp_path}/log")
    start = parse_utc("2025-03-28 10:00:00")

    def add_activity_and_read(*activity):
        log.add(
            make_df(
                spark,
                [
                    make_event(event_time, client_name=client)
                    for client, event_time in activity
                ],
            )
        )
        return log.read().filter("client_name IS NULL").drop("client_name")

    assert_same_rows(
        add_activity_and_read((None, start), ("B", "2025-03-28 11:00:00")), []
    )
    assert_same_rows(
        add_activity_and_read(("B", "2025-03-28 11:00:00.000001")),
        [(start, None, 3600)],
    )
    assert_same_rows(
        add_activity_and_read(("B", "2025-03-30 10:00:00")), [(start, None, 2 * 86400)]
    )
    middle = parse_utc("2025-03-29 10:00:00")
    end = parse_utc("2025-03-31 10:00:00")
    assert_same_rows(add_activity_and_read((None, end)), [(start, end, 3 * 86400)])
    for _ in range(2):
        assert_same_rows(
            add_activity_and_read((None, middle)),
            [(start, middle, 86400), (middle, end, 2 * 86400)],
        )


def test_inactivity_periods_are_independent_of_arrival_order(
    spark, samples, run, tmp_path
):
    data_dir = samples / "sf0.001"
    rows = (
        pq.read_table(data_dir / "translation_events.parquet")
        .sort_by("publish_time")
        .to_pylist()
    )
    log = InactivityLog(spark, f"{tmp_path}/log")
    feed = EventFeed(f"{tmp_path}/in", read_limit=1)
    batch_size = len(rows) // 5 + 1
    for index in (1, 4, 0, 3, 2):
        append_parquet_file(
            feed.path,
            rows[index * batch_size : (index + 1) * batch_size],
            "translation_events",
        )
    log.follow(feed.subscribe(spark), run)
    assert_same_rows(
        log.read(), run_sql(data_dir, get_reference_sql("stream_client_silences"))
    )


def test_converts_between_kafka_records_and_messages(spark):
    topic = topic_at("kafka://one:9092,two:9092/events", 500)
    assert topic == KafkaTopic("one:9092,two:9092", "events", 500)
    records_df = spark.createDataFrame(
        [(0, 7, parse_utc("10:00:00"), b"{}"), (1, 7, parse_utc("10:00:00"), None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = topic.as_messages(records_df)
    assert messages_df.columns == schemas.MESSAGE_SCHEMA.names
    assert_same_rows(messages_df.drop("publish_time"), [(7, b"{}"), (2**48 + 7, b"")])
    forwarded_df = topic.as_records(
        messages_df.filter("message_id = 7").drop("publish_time")
    )
    assert collect_rows(forwarded_df) == [
        (b"{}", [{"key": "message_id", "value": b"7"}])
    ]
