"""Chains two streaming queries so that a topic is decoded once for multiple sinks.

A query can have only one sink. The upstream query decodes each micro-batch, quarantines rejected
rows, and stages the rest as typed rows in the checkpoint directory. The downstream query reads
them as its own stream, and can use Spark's state store and any sink. The upstream query waits for
it, which provides backpressure so staged rows never accumulate.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panewise.sources import filesystem
from panewise.sources.tables import create_file_stream_reader
from panewise.streaming.runner import RunConfig, following, run_foreach_batch


@dataclass
class StagedBatch:
    """Metadata of a staged micro-batch.

    ``rows`` is the staging directory, ``clock`` the watermark after those rows, and ``marks`` the
    watermark strategy's state. ``clock`` and ``marks`` carry over from the previous micro-batch.
    """

    number: int
    rows: str
    clock: int | None = None
    marks: dict = field(default_factory=dict)


@dataclass(frozen=True)
class MicroBatchRelay:
    """Delivers the rows of each micro-batch downstream exactly once, even across restarts."""

    spark: SparkSession
    run: RunConfig

    def rows(self, schema: StructType) -> DataFrame:
        """Return the staged rows as a stream."""
        return self._stream("rows", format="parquet", schema=schema)

    def clock(self) -> DataFrame:
        """Return the stream of watermarks in ``seconds``, each delivered after its batch's rows."""
        return self._stream("clock", format="text").selectExpr(
            "bigint(value) AS seconds"
        )

    def carry(
        self,
        source_df: DataFrame,
        stage_batch: Callable[[DataFrame, StagedBatch], None],
        query_name: str,
        writer: DataStreamWriter,
        on_poll: Callable[[StreamingQuery], None] | None = None,
        add_last_input: Callable[[], None] | None = None,
    ) -> None:
        """Run both queries. ``stage_batch`` writes a micro-batch's rows and updates its metadata.

        ``add_last_input`` is called once the source is caught up, and its input is relayed too.
        The downstream query keeps running meanwhile, since a restart would reload all its state.
        """
        with following(self.spark, query_name, writer, self.run) as downstream_query:

            def process_batch(batch_df: DataFrame, number: int) -> None:
                if recovered := self._saved(number):
                    self._hand_over(recovered, downstream_query)
                    return
                staged = self._saved(number - 1) or StagedBatch(number, "")
                staged.number, staged.rows = number, self._path(uuid.uuid4().hex)
                stage_batch(batch_df, staged)
                filesystem.write_text(
                    self.spark, self._slot(number), json.dumps(asdict(staged))
                )
                for staged_path in (
                    *self._hand_over(staged, downstream_query),
                    staged.rows,
                ):
                    filesystem.discard(self.spark, staged_path)

            run_foreach_batch(source_df, process_batch, self.run, on_poll)
            if add_last_input is not None:
                add_last_input()
                run_foreach_batch(source_df, process_batch, self.run, on_poll)

    def _hand_over(
        self, staged: StagedBatch, downstream_query: StreamingQuery
    ) -> list[str]:
        """Process the rows downstream, then the watermark, and return the files that were read."""
        files = filesystem.move_parts(self.spark, staged.rows, self._path("rows"))
        downstream_query.processAllAvailable()
        if staged.clock is not None:
            file_name = uuid.uuid4().hex
            filesystem.write_file_atomically(
                self.spark, self._path("clock"), file_name, str(staged.clock)
            )
            files.append(self._path(f"clock/{file_name}"))
            downstream_query.processAllAvailable()
        return files

    def _saved(self, number: int) -> StagedBatch | None:
        metadata_json = filesystem.read_text(self.spark, self._slot(number))
        staged = StagedBatch(**json.loads(metadata_json)) if metadata_json else None
        return staged if staged and staged.number == number else None

    def _slot(self, number: int) -> str:
        """Return a batch's metadata path. Only the last batch can be retried, so two files suffice."""
        return self._path(f"handover-{number % 2}")

    def _stream(self, name: str, **options: object) -> DataFrame:
        filesystem.make_dirs(self.spark, self._path(name))
        # Files are deleted only after being read, but a deletion can race with a directory listing.
        return create_file_stream_reader(self.spark).load(
            self._path(name), ignoreMissingFiles=True, **options
        )

    def _path(self, name: str) -> str:
        return f"{self.run.checkpoint}/relay/{name}"
