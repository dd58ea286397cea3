"""Reprocess quarantined event lines after repairing their timestamp and number formats."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.functions.json_text import extract_typed_value
from panewise.operators import checks, decoding, measures, metrics
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.schemas import BIGINT, DOUBLE, EXACT_DECIMAL, STRING, build_schema
from panewise.session import cached
from panewise.sources import filesystem
from panewise.sources.quarantine import screened, write_to_quarantine
from panewise.sources.window_table import WindowAggregateTable

_RAW_LINE_SCHEMA = build_schema(file_name=STRING, line_id=BIGINT, raw_line=STRING)
QUARANTINE_SCHEMA = build_schema(_RAW_LINE_SCHEMA, reason=STRING)
_FIRST_LOAD, _RELOAD = 0, 1


@dataclass(frozen=True)
class RepairableAverage:
    """Moving-average table and quarantine for one set of event lines, stored under ``folder``.

    :meth:`load` and :meth:`reload` are idempotent and can be rerun after an interruption.
    """

    spark: SparkSession
    folder: str
    grid: WindowGrid = DEFAULT_GRID

    def load(self, lines_df: DataFrame) -> None:
        """Aggregate valid lines into the table and quarantine invalid ones."""
        validated_df = checks.check_durations(
            lines_df.filter(~checks.is_blank()), "raw_line"
        )
        event_columns = ["event_time", "duration"]
        with screened(
            validated_df,
            event_columns,
            _RAW_LINE_SCHEMA.names,
            self._quarantine,
            _FIRST_LOAD,
        ) as events_df:
            self._add(events_df, _FIRST_LOAD)

    def reload(self) -> None:
        """Repair quarantined lines and merge those that become valid into the table."""
        with cached(repair_lines(self._quarantined(_FIRST_LOAD))) as repaired_df:
            is_valid = F.isnotnull("event_time") & F.isnotnull("duration")
            write_to_quarantine(
                repaired_df.filter(~is_valid).select(QUARANTINE_SCHEMA.names),
                self._quarantine,
                _RELOAD,
            )
            self._add(repaired_df.filter(is_valid), _RELOAD)

    def read(self) -> DataFrame:
        """Return the event count, repaired count and mean duration for each window."""
        return self._table().read()

    def still_bad(self) -> DataFrame:
        """Return the unrepairable lines, unmodified and with their original rejection reason."""
        return self._quarantined(_RELOAD)

    @property
    def _quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    def _quarantined(self, batch_id: int) -> DataFrame:
        path = f"{self._quarantine}/load={batch_id}"
        paths = [path] if filesystem.exists(self.spark, path) else []
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)

    def _add(self, events_df: DataFrame, batch_id: int) -> None:
        self._table().claim("a load and its repair")
        self._table().add(
            events_df.withColumn("is_repaired", F.lit(batch_id == _RELOAD)), batch_id
        )

    def _table(self) -> WindowAggregateTable:
        repaired_count = measures.count("nr_repaired", F.col("is_repaired"))
        return WindowAggregateTable(
            self.spark,
            f"{self.folder}/table",
            self.grid,
            counted=F.lit(True),
            keys=(),
            measures=[*metrics.duration_measures(EXACT_DECIMAL), repaired_count],
            figures={"average_delivery_time": metrics.mean_duration()},
            published=build_schema(
                date=STRING,
                nr_events=BIGINT,
                nr_repaired=BIGINT,
                average_delivery_time=DOUBLE,
            ),
            internal=build_schema(total_duration=EXACT_DECIMAL),
        )


def repair_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``duration`` parsed leniently from ``raw_line``; null if unrepairable.

    A duration may be a quoted integer. A timestamp may have a T separator, a trailing Z, no
    fractional seconds, or more than six fractional digits (truncated). Nothing else is repaired.
    """
    document = F.col("document")
    duration_text = extract_typed_value(document["duration"], STRING)
    parsed_duration = F.when(
        duration_text.rlike(r"\A-?[0-9]+\z"), duration_text.try_cast(BIGINT)
    )
    timestamp_text = _normalise_timestamp(
        extract_typed_value(document["timestamp"], STRING)
    )
    repaired_columns = {
        "event_time": times.parse_event_time(timestamp_text),
        "duration": F.coalesce(
            extract_typed_value(document["duration"], BIGINT), parsed_duration
        ),
    }
    parsed_df = decoding.parse_json_objects(lines_df, "raw_line")
    return parsed_df.withColumns(repaired_columns).select(
        *lines_df.columns, *repaired_columns
    )


def _normalise_timestamp(text: Column) -> Column:
    cleaned = F.regexp_replace(F.translate(text, "T", " "), r"Z\z", "")
    with_fraction = F.when(cleaned.contains("."), cleaned).otherwise(
        F.concat(cleaned, F.lit(".0"))
    )
    return F.regexp_replace(with_fraction, r"(\.[0-9]{6})[0-9]+", "$1")
