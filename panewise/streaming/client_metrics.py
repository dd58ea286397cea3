"""Streaming job that emits per-client metrics of delivered translations as windows close."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise import schemas
from panewise.functions import times
from panewise.operators import checks, lateness, metrics
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.session import cached
from panewise.sources.filesystem import pin_settings
from panewise.sources.quarantine import (
    MESSAGE_CONTEXT_COLUMNS,
    build_error_column,
    write_to_quarantine,
    fail_on_invalid,
)
from panewise.sources.sinks import Sink
from panewise.sources.tables import EventFeed
from panewise.sources.topics import Topic
from panewise.streaming.closing import (
    LIVE_POLICY,
    WatermarkSource,
    WindowClosePolicy,
    StatefulWindowAggregator,
)
from panewise.streaming.pacing import (
    LaneProgress,
    WatermarkStrategy,
    select_watermark_strategy,
)
from panewise.streaming.relay import StagedBatch, MicroBatchRelay
from panewise.streaming.runner import Heartbeat, RunConfig, StopCondition, run_stream


def send_topic_metrics(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    run_config: RunConfig,
    grid: WindowGrid = DEFAULT_GRID,
    closing: WindowClosePolicy = LIVE_POLICY,
    quarantine: str | None = None,
    deduplicate: bool = False,
) -> None:
    """Read the event topic and emit each client's metrics once per window, when it closes.

    A redelivered message is counted again unless ``deduplicate`` is set. An invalid message fails
    the job unless ``quarantine`` is set, in which case it is quarantined and still advances the
    watermark. An event that was on time for a window but is read after that window was emitted is
    written to ``stragglers(run_config)``.
    """
    checked_df = checks.check_deliveries(source.subscribe(spark), "payload")
    dedup_keys = schemas.ENVELOPE_SCHEMA.names if deduplicate else ()
    aggregator = StatefulWindowAggregator(
        grid, closing, metrics.CLIENT_KEYS, metrics.delivery_measures(), dedup_keys
    )
    strategy = select_watermark_strategy(spark, source, closing)
    messages = checked_df.withColumn("lane", strategy.lane())
    messages = (
        messages if quarantine else fail_on_invalid(messages, MESSAGE_CONTEXT_COLUMNS)
    )
    events = messages.select(
        *schemas.ENVELOPE_SCHEMA.names,
        *metrics.DELIVERY_COLUMNS,
        "lane",
        build_error_column(MESSAGE_CONTEXT_COLUMNS),
    )
    ingestor = _MicroBatchIngestor(
        aggregator, strategy, quarantine, stragglers(run_config)
    )
    _run_metrics_stream(events, ingestor, sink, run_config, source.read_limit)


def send_feed_metrics(
    spark: SparkSession,
    feed: EventFeed,
    sink: Sink,
    run_config: RunConfig,
    grid: WindowGrid = DEFAULT_GRID,
    closing: WindowClosePolicy = LIVE_POLICY,
) -> None:
    """Emit the same metrics as :func:`send_topic_metrics` from a feed of decoded events."""
    aggregator = StatefulWindowAggregator(
        grid, closing, metrics.CLIENT_KEYS, metrics.delivery_measures()
    )
    strategy = select_watermark_strategy(spark, feed, closing)
    events = feed.subscribe(spark).withColumns(
        {"lane": strategy.lane(), "fault": F.lit(None)}
    )
    events = events.drop(*metrics.LANGUAGE_PAIR_KEYS)
    _run_metrics_stream(
        events,
        _MicroBatchIngestor(aggregator, strategy, None, stragglers(run_config)),
        sink,
        run_config,
        feed.read_limit,
    )


def stragglers(run_config: RunConfig) -> str:
    """Return the path of the Parquet table of events that arrived after their window was emitted.

    The table is created on first write. Each row has the first and last window date it missed,
    and a reason. A high row count suggests increasing the watermark delay. Redeliveries of events
    that were already counted are included too.
    """
    return f"{run_config.checkpoint}/stragglers"


def get_result_schema(closing: WindowClosePolicy = LIVE_POLICY) -> StructType:
    """Return the output schema of a job that uses the given ``closing`` policy."""
    preview_fields = (
        {"as_of": schemas.STRING, "is_final": schemas.BOOLEAN}
        if closing.previews
        else {}
    )
    return schemas.build_schema(schemas.CLIENT_METRICS_SCHEMA, **preview_fields)


def send_late_events(
    events: DataFrame,
    sink: Sink,
    run_config: RunConfig,
    grid: WindowGrid = DEFAULT_GRID,
    allowed_lateness: int = 0,
) -> None:
    """Stream to ``sink`` the decoded events that are too late for at least one of their windows."""
    late_df = lateness.find_late_events(events, grid, allowed_lateness)
    run_stream(events.sparkSession, "late_events", sink.writer(late_df), run_config)


@dataclass(frozen=True)
class _MicroBatchIngestor:
    """Stages micro-batches as panes, quarantines invalid or late rows, and advances the watermark."""

    windows: StatefulWindowAggregator
    pacing: WatermarkStrategy
    quarantine: str | None
    stragglers: str

    def stage(self, batch_df: DataFrame, staged: StagedBatch) -> None:
        grid = self.windows.grid
        closing = self.windows.closing
        is_measurable = metrics.is_measurable_delivery()
        watermark_time = closing.clock.reading()
        first_missed, last_missed = self.windows.overtaken(staged.clock)
        with cached(batch_df):
            lane_stats = batch_df.groupBy("lane").agg(
                F.count(watermark_time).alias("nr_rows"),
                F.max(F.unix_seconds(watermark_time)).alias("newest"),
                F.max("beat").alias("beat"),
                F.count("fault").alias("nr_bad"),
                F.count_if(is_measurable).alias("nr_counted"),
                F.count_if(is_measurable & (first_missed <= last_missed)).alias(
                    "nr_overtaken"
                ),
            )
            lane_stats = lane_stats.collect()
            if any(row.nr_bad for row in lane_stats):
                invalid_df = batch_df.filter(F.isnotnull("fault")).select("fault.*")
                write_to_quarantine(invalid_df, self.quarantine, staged.number)
            if any(row.nr_overtaken for row in lane_stats):
                audit_columns = {
                    "first_missed_date": times.format_date(
                        grid.end_seconds(first_missed)
                    ),
                    "last_missed_date": times.format_date(
                        grid.end_seconds(last_missed)
                    ),
                    "reason": F.lit("window_already_sent"),
                }
                late_df = batch_df.filter(
                    is_measurable & (first_missed <= last_missed)
                ).drop("lane", "fault", "beat")
                write_to_quarantine(
                    late_df.withColumns(audit_columns), self.stragglers, staged.number
                )
            if any(row.nr_counted for row in lane_stats):
                panes = self.windows.panes(batch_df.filter(is_measurable), staged.clock)
                panes.write.parquet(staged.rows)

        lane_progress = {
            row.lane: LaneProgress(row.nr_rows, row.newest)
            for row in lane_stats
            if row.nr_rows
        }
        complete_until = self.pacing.advance(lane_progress, staged.marks)
        delayed_watermark = (
            None if complete_until is None else complete_until - closing.delay
        )
        candidates = (
            staged.clock,
            delayed_watermark,
            *(row.beat for row in lane_stats),
        )
        staged.clock = max(
            (time for time in candidates if time is not None), default=None
        )


def _run_metrics_stream(
    events: DataFrame,
    ingestor: _MicroBatchIngestor,
    sink: Sink,
    run_config: RunConfig,
    read_limit: int | None,
) -> None:
    spark = events.sparkSession
    aggregator = ingestor.windows
    _pin_window_settings(spark, run_config, aggregator)
    heartbeat = Heartbeat(spark, run_config)
    relay = MicroBatchRelay(spark, run_config)
    source_df = events.unionByName(heartbeat.stream(), allowMissingColumns=True)
    closed_windows = aggregator.close(
        relay.rows(aggregator.panes(events, None).schema), relay.clock()
    )
    writer = sink.writer(
        _format_results(closed_windows, aggregator.grid, aggregator.closing)
    )
    send_final_heartbeat = None
    if run_config.until == StopCondition.DRAINED:
        # The final heartbeat may share a micro-batch with the last input, but must not precede
        # input that the read limit holds back.
        if read_limit is None:
            heartbeat.end_time()
        else:
            send_final_heartbeat = heartbeat.end_time
    on_poll = (
        heartbeat.beat_if_idle if run_config.until == StopCondition.STOPPED else None
    )
    relay.carry(
        source_df,
        ingestor.stage,
        "metrics",
        writer,
        on_poll,
        add_last_input=send_final_heartbeat,
    )


def _format_results(
    windows: DataFrame, grid: WindowGrid, closing: WindowClosePolicy
) -> DataFrame:
    """Select the output columns. With previews, ``as_of`` is the cutoff for a result's events."""
    output_columns = [
        *metrics.CLIENT_KEYS,
        *metrics.delivery_metric_columns(),
        grid.date(),
    ]
    if closing.previews:
        preview_offset = F.col("ahead")
        as_of = (
            grid.end_seconds(F.col("window"))
            + closing.allowed_lateness
            - preview_offset
        )
        output_columns += [
            times.format_date(as_of).alias("as_of"),
            (preview_offset == 0).alias("is_final"),
        ]
    return windows.select(*output_columns)


def _pin_window_settings(
    spark: SparkSession, run_config: RunConfig, aggregator: StatefulWindowAggregator
) -> None:
    """Validate and pin the window settings so checkpointed state stays compatible across runs."""
    closing = aggregator.closing
    if (
        closing.clock == WatermarkSource.STANDING
        and run_config.until == StopCondition.STOPPED
    ):
        raise ValueError(
            "under a standing clock, a job that never ends would never send anything"
        )
    settings = (
        f"{aggregator.grid} closed {closing.allowed_lateness} s late by {closing.clock}",
        f"previews {sorted(set(closing.previews))}",
        f"redeliveries counted {'once' if aggregator.identity else 'again'}",
    )
    pin_settings(spark, run_config.checkpoint, ", ".join(settings))
