"""Sliding-window metrics for translation events.

A topic is either a directory or kafka://servers/name. Jobs fail on the first invalid record unless
--quarantine is set.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from panewise.jobs import (
    backfill,
    corrections,
    incremental,
    publisher,
    result_runs,
    sorter,
)
from panewise.jobs.moving_average import write_moving_average
from panewise.jobs.repairs import RepairableAverage
from panewise.operators import audits
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.plans.catalog import QUERIES
from panewise.sources.lines import read_all_lines
from panewise.sources.sinks import TableSink
from panewise.sources.tables import EventFeed, write_table
from panewise.sources.topics import PartitionedTopic, Topic, topic_at
from panewise.streaming import (
    archive,
    client_metrics,
    dead_letters,
    replay,
    revisions,
    subscriber,
)
from panewise.streaming.closing import LIVE_POLICY, WatermarkSource, WindowClosePolicy
from panewise.streaming.runner import RunConfig, StopCondition
from panewise.streaming.silences import InactivityLog

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Command, Sequence[Argument]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"panewise {args.job}").config(
        "spark.ui.enabled", False
    )
    try:
        args.command(builder.config(map=dict(args.conf)).getOrCreate(), args)
    except (FileExistsError, PySparkException, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: interrupted\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="panewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, options in (*arguments, _CONF_ARG):
            subparser.add_argument(flag, **options)
    return parser


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return decorator


def _argument(flag: str, description: str, **options: object) -> Argument:
    suffix = " (default: %(default)s)" if options.get("default") else ""
    return flag, {"help": description + suffix, **options}


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


_CONF_ARG = _argument(
    "--conf", "Spark setting, name=value", type=setting, action="append", default=[]
)
_FILES_ARG = _argument("files", "JSON-lines file, folder or pattern")
_EVENTS_ARG = _argument("events", "Parquet table of decoded events")
_TABLE_ARG = _argument("table", "table to keep")
_FOLDER_ARG = _argument("folder", "place for all that the job keeps")
_TARGET_ARG = _argument("target", "topic to send to")
_QUARANTINE_ARG = _argument("--quarantine", "folder for bad records")
_SHOW_ARG = _argument("--show", "rows to print", type=int, default=20)
_REPORT_ARGS = (
    _argument("--output", "new Parquet table for the whole result"),
    _SHOW_ARG,
)
_LATENESS_ARG = _argument(
    "--allowed-lateness", "seconds that windows stay open", type=int, default=0
)
_WINDOW_ARGS = (
    _argument("--window-size", "in seconds", type=positive, default=DEFAULT_GRID.size),
    _argument(
        "--window-period", "in seconds", type=positive, default=DEFAULT_GRID.period
    ),
)
_RUN_ARGS = (
    _argument(
        "--checkpoint", "shared folder from which the job resumes", required=True
    ),
    _argument(
        "--until",
        "when to return",
        type=StopCondition,
        choices=StopCondition,
        default=RunConfig.until,
    ),
    _argument(
        "--trigger",
        "seconds per micro-batch",
        type=positive,
        default=RunConfig.trigger_seconds,
    ),
    _argument(
        "--quiet",
        "seconds a message may lag",
        type=positive,
        default=RunConfig.quiet_seconds,
    ),
    _argument(
        "--read-limit", "most files or Kafka records per micro-batch", type=positive
    ),
)
_STREAM_ARGS = (
    _argument("source", "topic to read"),
    *_RUN_ARGS,
    _argument("--tasks", "tasks that decode each micro-batch", type=positive),
    _argument(
        "--partitioned",
        "the source folder holds folders partition=N",
        action="store_true",
    ),
)


def _build_window_grid(args: Namespace) -> WindowGrid:
    return WindowGrid(args.window_size, args.window_period)


def _build_source_topic(args: Namespace) -> Topic:
    topic_factory = PartitionedTopic if args.partitioned else topic_at
    return topic_factory(args.source, args.read_limit, args.tasks)


def _build_run_config(args: Namespace) -> RunConfig:
    return RunConfig(args.checkpoint, args.until, args.trigger, args.quiet)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def _output_report(df: DataFrame, args: Namespace) -> None:
    _show(write_table(df, args.output) if args.output else df, args)


@_register_command("validate", _FILES_ARG, *_REPORT_ARGS)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Report whether each event file would fail a strict run, and at which line."""
    report_df = audits.validate_files(read_all_lines(spark, args.files))
    _output_report(report_df.orderBy("passes", "file_name"), args)


@_register_command("profile", _FILES_ARG, *_REPORT_ARGS)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """List the fields and JSON types found in event files."""
    profile_df = audits.profile_fields(read_all_lines(spark, args.files)).drop(
        "first_line_id"
    )
    _output_report(profile_df.orderBy("nr_lines", ascending=False), args)


@_register_command(
    "moving-average",
    _FILES_ARG,
    _argument("output", "folder for results"),
    *_WINDOW_ARGS,
    _QUARANTINE_ARG,
)
def _moving_average(spark: SparkSession, args: Namespace) -> None:
    """Compute the moving average delivery time from event files and write it as JSON lines."""
    write_moving_average(
        spark, args.files, args.output, _build_window_grid(args), args.quarantine
    )


@_register_command(
    "sort",
    _FILES_ARG,
    _argument("report", "new folder for the report"),
    _argument("--by", "field whose text is the order", default="date"),
    _QUARANTINE_ARG,
    _SHOW_ARG,
)
def _sort(spark: SparkSession, args: Namespace) -> None:
    """Sort JSON-lines files into a typed table with all their fields, and print the first rows."""
    sorter.sort_results(spark, args.files, args.report, args.quarantine, args.by)
    if args.show:
        _show(sorter.read_report(spark, args.report), args)


@_register_command(
    "backfill",
    _FILES_ARG,
    _TABLE_ARG,
    _argument(
        "--days", "first and last day to replace", type=date.fromisoformat, nargs=2
    ),
    *_WINDOW_ARGS,
    _QUARANTINE_ARG,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute client metrics from event files and overwrite the affected daily partitions."""
    if args.days is None and backfill.get_history_table(spark, args.table).exists():
        raise ValueError(
            "name the --days to replace: one stray event would replace its whole day"
        )
    backfill.backfill_client_metrics(
        spark,
        args.files,
        args.table,
        _build_window_grid(args),
        args.quarantine,
        args.days,
    )


@_register_command(
    "load-new-files", _FILES_ARG, _TABLE_ARG, *_WINDOW_ARGS, _QUARANTINE_ARG
)
def _load_new_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new event files into a moving-average table."""
    incremental.load_new_files(
        spark, args.files, args.table, _build_window_grid(args), args.quarantine
    )


@_register_command(
    "repair",
    _argument("lines", "Parquet table of event lines"),
    _FOLDER_ARG,
    *_WINDOW_ARGS,
    _SHOW_ARG,
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a moving average that includes repaired lines, and print a sample of unrepairable ones."""
    job = RepairableAverage(spark, args.folder, _build_window_grid(args))
    job.load(spark.read.parquet(args.lines))
    job.reload()
    _show(job.still_bad(), args)


@_register_command(
    "store-on-time", _EVENTS_ARG, _TABLE_ARG, *_WINDOW_ARGS, _LATENESS_ARG
)
def _store_on_time(spark: SparkSession, args: Namespace) -> None:
    """Write client metrics excluding late events, matching the streaming job's output."""
    events_df = spark.read.parquet(args.events)
    corrections.store_on_time_metrics(
        events_df, args.table, _build_window_grid(args), args.allowed_lateness
    )


@_register_command("merge-late", _EVENTS_ARG, _TABLE_ARG, *_WINDOW_ARGS, _LATENESS_ARG)
def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Correct the stored on-time metrics for windows affected by late events."""
    events_df = spark.read.parquet(args.events)
    corrections.merge_late_events(
        events_df, args.table, _build_window_grid(args), args.allowed_lateness
    )


@_register_command(
    "merge-runs",
    _argument("lines", "Parquet table of result lines"),
    _TABLE_ARG,
    _QUARANTINE_ARG,
)
def _merge_runs(spark: SparkSession, args: Namespace) -> None:
    """Merge batch run results into a table, keeping the latest run's result for each window."""
    result_runs.merge_runs(spark.read.parquet(args.lines), args.table, args.quarantine)


@_register_command("publish", _EVENTS_ARG, _TARGET_ARG)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored events to the event topic."""
    publisher.publish_events(spark.read.parquet(args.events), topic_at(args.target))


@_register_command(
    "client-metrics",
    *_STREAM_ARGS,
    _TARGET_ARG,
    *_WINDOW_ARGS,
    _QUARANTINE_ARG,
    _LATENESS_ARG,
    _argument(
        "--clock",
        "what closes windows",
        type=WatermarkSource,
        choices=WatermarkSource,
        default=WindowClosePolicy.clock,
    ),
    _argument(
        "--delay",
        "seconds that writers may be apart",
        type=int,
        default=LIVE_POLICY.delay,
    ),
    _argument(
        "--previews",
        "seconds before closing to report",
        type=int,
        nargs="+",
        default=(),
    ),
    _argument("--deduplicate", "count a redelivered message once", action="store_true"),
)
def _client_metrics(spark: SparkSession, args: Namespace) -> None:
    """Stream per-client metrics from the event topic, emitting each window once when it closes."""
    client_metrics.send_topic_metrics(
        spark,
        _build_source_topic(args),
        topic_at(args.target),
        _build_run_config(args),
        _build_window_grid(args),
        WindowClosePolicy(
            args.clock, args.allowed_lateness, args.delay, tuple(args.previews)
        ),
        args.quarantine,
        args.deduplicate,
    )


@_register_command(
    "subscribe",
    *_STREAM_ARGS,
    _argument("--table", "table to deliver to (default: delivered, in the checkpoint)"),
    _QUARANTINE_ARG,
    _SHOW_ARG,
)
def _subscribe(spark: SparkSession, args: Namespace) -> None:
    """Decode the metrics topic into a table, and print the first rows of each micro-batch."""
    sink = TableSink(args.table or f"{args.checkpoint}/delivered")

    def show_batch(batch_df: DataFrame) -> None:
        print(f"{batch_df.count()} messages go to {sink.path}")
        _show(batch_df, args)

    subscriber.deliver_metrics(
        spark,
        _build_source_topic(args),
        sink,
        _build_run_config(args),
        args.quarantine,
        show_batch if args.show else None,
    )


@_register_command("replay", _EVENTS_ARG, _FOLDER_ARG, *_WINDOW_ARGS, _SHOW_ARG)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay stored events through the publisher, client metrics and subscriber jobs."""
    _show(
        replay.replay_events(
            spark.read.parquet(args.events), args.folder, _build_window_grid(args)
        ),
        args,
    )


@_register_command("archive", *_STREAM_ARGS, _TABLE_ARG, _QUARANTINE_ARG)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the event topic to a typed table, deduplicating messages."""
    archive.archive_events(
        spark,
        _build_source_topic(args),
        args.table,
        _build_run_config(args),
        args.quarantine,
    )


@_register_command("dead-letters", *_STREAM_ARGS, _TARGET_ARG)
def _dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Route invalid messages from the event topic to a dead-letter topic."""
    dead_letters.route_dead_letters(
        spark, _build_source_topic(args), topic_at(args.target), _build_run_config(args)
    )


@_register_command(
    "revise-metrics", *_STREAM_ARGS, _TABLE_ARG, *_WINDOW_ARGS, _QUARANTINE_ARG
)
def _update_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain a client metrics table from the event topic, including late events."""
    revisions.revise_client_metrics(
        spark,
        _build_source_topic(args),
        args.table,
        _build_run_config(args),
        _build_window_grid(args),
        args.quarantine,
    )


@_register_command(
    "revise-average", *_STREAM_ARGS, _TABLE_ARG, *_WINDOW_ARGS, _QUARANTINE_ARG
)
def _update_average(spark: SparkSession, args: Namespace) -> None:
    """Maintain a moving-average table from the event topic, including late events."""
    revisions.revise_moving_average(
        spark,
        _build_source_topic(args),
        args.table,
        _build_run_config(args),
        _build_window_grid(args),
        args.quarantine,
    )


@_register_command(
    "late-events", _EVENTS_ARG, _TABLE_ARG, *_RUN_ARGS, *_WINDOW_ARGS, _LATENESS_ARG
)
def _late_events(spark: SparkSession, args: Namespace) -> None:
    """Stream from an event table and record the deliveries that arrive too late for a window."""
    events_df = EventFeed(args.events, args.read_limit).subscribe(spark)
    sink = TableSink(args.table)
    client_metrics.send_late_events(
        events_df,
        sink,
        _build_run_config(args),
        _build_window_grid(args),
        args.allowed_lateness,
    )


@_register_command("silences", _EVENTS_ARG, _TABLE_ARG, *_RUN_ARGS, _SHOW_ARG)
def _detect_inactivity(spark: SparkSession, args: Namespace) -> None:
    """Stream from an event table and log clients that are inactive for over an hour."""
    inactivity_log = InactivityLog(spark, args.table)
    inactivity_log.follow(
        EventFeed(args.events, args.read_limit).subscribe(spark),
        _build_run_config(args),
    )
    _show(inactivity_log.read(), args)


@_register_command("current-metrics", *_STREAM_ARGS, _TABLE_ARG, _QUARANTINE_ARG)
def _current_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest result per client and window from the metrics topic."""
    subscriber.keep_current_metrics(
        spark,
        _build_source_topic(args),
        args.table,
        _build_run_config(args),
        args.quarantine,
    )


@_register_command("status-board", *_STREAM_ARGS, _TABLE_ARG, _QUARANTINE_ARG)
def _status_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each client's latest window from the metrics topic."""
    subscriber.keep_status_board(
        spark,
        _build_source_topic(args),
        args.table,
        _build_run_config(args),
        args.quarantine,
    )


@_register_command(
    "alerts",
    *_STREAM_ARGS,
    _TARGET_ARG,
    _argument("--threshold", "in seconds", type=float, default=60),
)
def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Send one alert per client and window that the metrics topic reports as slow."""
    target_topic = topic_at(args.target)
    subscriber.send_slow_alerts(
        spark,
        _build_source_topic(args),
        target_topic,
        _build_run_config(args),
        args.threshold,
    )


@_register_command(
    "query",
    _argument("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    _argument("folder", "folder with the stored tables"),
    *_REPORT_ARGS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the stored tables."""
    _output_report(QUERIES[args.name](spark, args.folder), args)
