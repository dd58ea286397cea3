"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket count edges fingerprint leaks lot place rank result root row row_key salt score "
    "secrets start token tree variant verdict"
).split() + ["odd.name"]
SYLLABLES = {
    "aa": "ka lo mi nu ta ke li mo na tu ki".split(),
    "bb": "str osch ung ei ber lich keit au pf ü".split(),
    "cc": "eau oi que é ment ier ç an re vi".split(),
}
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate deterministic random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "Él"),
    (9005, "two\xa0parts \x1f WORDS\x00 😀\n\n\nend\n"),
    (9006, "1234 5678 !!"),
    (9007, generate_text(9007, 400_000)),
    (-5, generate_text(5, 40)),
    (2**62, generate_text(6, 40)),
    (9008, generate_text(7, 60)),
    (9008, generate_text(7, 60)),
    (None, generate_text(8, 60)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose column name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and optional ``lang``."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def has_python_step(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
