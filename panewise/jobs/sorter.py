"""Sort unordered JSON Lines files of any schema into a single typed table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.json_text import extract_typed_value
from panewise.jobs.moving_average import write_moving_average
from panewise.operators import checks, decoding, inference
from panewise.operators.inference import (
    JSON_TO_SPARK_TYPES,
    MAX_COLUMNS,
    OTHER_FIELDS_COLUMN,
)
from panewise.operators.joins import lookup_join
from panewise.operators.ordering import with_sort_position
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.schemas import STRING
from panewise.session import default_settings, materialize
from panewise.sources.lines import read_lines
from panewise.sources.quarantine import screened

# Read up to this many files sequentially; beyond that, re-sorting the table is faster.
_MAX_SEQUENTIAL_FILES = 128
# The JVM does not JIT-compile methods over 8000 bytes, and casting a dozen fields generates one.
# With this limit, Spark skips whole-stage codegen for such stages and uses smaller methods.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def sort_results(
    spark: SparkSession,
    input_pattern: str,
    report_path: str,
    quarantine: str | None = None,
    field: str = "date",
) -> None:
    """Read the input files and write a new :class:`SortedReport` using :func:`sort_lines`."""
    sort_lines(read_lines(spark, input_pattern), report_path, quarantine, field)


def sort_lines(
    lines_df: DataFrame,
    report_path: str,
    quarantine: str | None = None,
    field: str = "date",
    most_columns: int = MAX_COLUMNS,
) -> None:
    """Parse ``raw_line`` and write a new :class:`SortedReport` ordered by ``field``.

    The schema is inferred, and rows where ``field`` is not a string sort last. The other columns
    of ``lines_df`` identify each line's source. They are kept and used as tie-breakers, so a
    skewed sort key is spread across tasks. Without a ``quarantine``, any line that is neither
    blank nor a JSON object fails the job.
    """
    source_cols = [name for name in lines_df.columns if name != "raw_line"]
    parsed_df = decoding.parse_json_objects(
        lines_df.filter(~checks.is_blank()), "raw_line"
    )
    checked_df = checks.check_encoding(parsed_df, "raw_line")
    checked_df = checked_df.withColumn(
        "sort_text", extract_typed_value(F.col("document")[field], STRING)
    )
    keep_cols = [*source_cols, "document", "sort_text"]
    with screened(
        checked_df, keep_cols, lines_df.columns, quarantine, reused=True
    ) as valid_df:
        sort_cols = ["sort_position", *source_cols]
        typed_cols = inference.infer_typed_columns(valid_df, sort_cols, most_columns)
        report_df = with_sort_position(valid_df, "sort_text").select(
            *sort_cols, *typed_cols
        )
        with default_settings(lines_df.sparkSession, _CODEGEN_CONF):
            report_df.orderBy(sort_cols).write.parquet(report_path)


class SortedReport:
    """A sorted table with one row per line and a typed column per field.

    Reading its Parquet files in file name order yields sorted rows. ``sort_position`` is the
    row's rank: 1 plus the number of lines that sort strictly earlier.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = spark.read.parquet(path)
        self.fields = {
            field.key: field
            for field in inference.get_inferred_fields(self._table.schema)
        }

    def rows(self, *columns: Column) -> DataFrame:
        """Return sorted rows with ``columns`` (all fields by default) and ``sort_position``."""
        files = sorted(self._table.inputFiles())
        schema = self._table.schema
        if len(files) <= _MAX_SEQUENTIAL_FILES:
            reader = self._table.sparkSession.read.schema(schema)
            sorted_df = reduce(DataFrame.union, map(reader.parquet, files))
        else:
            sorted_df = self._table.orderBy(
                "sort_position", F.monotonically_increasing_id()
            )
        overflow_cols = (
            [OTHER_FIELDS_COLUMN] if OTHER_FIELDS_COLUMN in schema.names else []
        )
        all_cols = [*(field.shown() for field in self.fields.values()), *overflow_cols]
        return sorted_df.select(*(columns or all_cols), "sort_position")

    def text(self, key: str) -> Column:
        """Return the field's value if it is a string, otherwise null."""
        return self._value(key, "text").alias(key)

    def number(self, key: str) -> Column:
        """Return the field's value as a double if it is numeric, otherwise null."""
        return F.coalesce(
            self._value(key, "number"), self._value(key, "integer")
        ).alias(key)

    def values(self, *source_cols: str) -> DataFrame:
        """Unpivot non-null fields into ``field_name``, ``field_type`` and a column per JSON type."""

        def build_entry(key: Column, field_type: str | None, *values: Column) -> Column:
            return F.struct(key, F.lit(field_type), *values).cast(entry_type)

        values_ddl = ", ".join(
            f"{json_type}: {sql_type}"
            for json_type, sql_type in JSON_TO_SPARK_TYPES.items()
        )
        entry_type = f"struct<field_name: string, field_type: string, {values_ddl}>"
        structs = (
            build_entry(F.lit(f.key), f.type, *map(f.value, JSON_TO_SPARK_TYPES))
            for f in self.fields.values()
        )
        entries = F.array(*structs).cast(f"array<{entry_type}>")
        value_type = F.coalesce(
            *(F.when(F.isnotnull(name), name) for name in JSON_TO_SPARK_TYPES)
        )
        values_df = self._table.select(*source_cols, "sort_position", F.inline(entries))
        if OTHER_FIELDS_COLUMN in self._table.columns:
            overflow_df = self._table.select(
                *source_cols, "sort_position", F.explode(OTHER_FIELDS_COLUMN)
            )
            overflow_df = overflow_df.selectExpr(
                *source_cols, "sort_position", "key AS field_name", "value.*"
            )
            inferred_type = F.when(
                F.min(value_type) == F.max(value_type), F.min(value_type)
            ).otherwise("mixed")
            types_df = overflow_df.groupBy("field_name").agg(
                inferred_type.alias("field_type")
            )
            values_df = values_df.unionByName(
                lookup_join(overflow_df, materialize(types_df, "types"), "field_name")
            )
        return values_df.filter(value_type.isNotNull())

    def _value(self, key: str, json_type: str) -> Column:
        if key in self.fields:
            return self.fields[key].value(json_type)
        if OTHER_FIELDS_COLUMN in self._table.columns:
            return F.col(OTHER_FIELDS_COLUMN)[key][json_type]
        return F.lit(None).cast(JSON_TO_SPARK_TYPES[json_type])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report in sorted order, with all fields and ``sort_position``."""
    return SortedReport(spark, path).rows()


def average_and_sort(
    spark: SparkSession,
    input_pattern: str,
    results_path: str,
    report_path: str,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
) -> None:
    """Run the full batch pipeline: write the moving average result files, then sort them."""
    write_moving_average(spark, input_pattern, results_path, grid, quarantine)
    sort_results(spark, results_path, report_path)
