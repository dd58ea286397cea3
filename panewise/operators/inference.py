"""Typed columns for JSON objects of unknown schema, in which no field and no value is lost.

A value is of one of five kinds: text, integer (of 64 bits), number, boolean or nested. A field
whose values are all of one kind becomes a column of that type, with nested values as JSON text.
A mixed field becomes a struct with a member for each of its kinds.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = {
    "text": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "nested": "string",
}
# The commonest fields get columns. All others go to one map, from key to a struct of all kinds.
MOST_COLUMNS = 1000
OTHER_FIELDS = "other_fields"


@dataclass(frozen=True)
class Field:
    """A top-level key, the ``column`` that stores it, and the ``kinds`` of its values.

    ``fits_double`` tells that none of its integers is too large to be a double exactly.
    """

    key: str
    column: str
    kinds: Sequence[str]
    fits_double: bool

    @property
    def type(self) -> str:
        """The one kind of all values, or ``mixed``."""
        return self.kinds[0] if len(self.kinds) == 1 else "mixed"

    def stored(self, document: Column) -> Column:
        """The field's column, from a map of variants. It describes itself in its metadata."""
        value = document[self.key]
        typed = (
            _by_kind(value, self.kinds)
            if self.type == "mixed"
            else _as(value, self.type)
        )
        return typed.alias(self.column, metadata=asdict(self))

    def value(self, kind: str) -> Column:
        """From the stored column, the value if it is of this kind, and else null."""
        if kind not in self.kinds:
            return F.lit(None).cast(KINDS[kind])
        return self._column()[kind] if self.type == "mixed" else self._column()

    def shown(self) -> Column:
        """The stored column under its exact key. Integers join other numbers if that is exact."""
        if list(self.kinds) == ["integer", "number"] and self.fits_double:
            return F.coalesce(self.value("number"), self.value("integer")).alias(
                self.key
            )
        return self._column().alias(self.key)

    def _column(self) -> Column:
        return F.col("`" + self.column.replace("`", "``") + "`")


def typed_columns(
    objects: DataFrame, reserved: Iterable[str], most_columns: int = MOST_COLUMNS
) -> list[Column]:
    """Columns for all fields that any ``document`` (a map of variants) of ``objects`` has.

    A column is named after its key, with underscores added if that name is taken in any case.
    """
    value = F.col("value")
    keys = (
        objects.select(F.explode("document"))
        .groupBy("key")
        .agg(
            F.count("*").alias("nr_lines"),
            F.collect_set(_kind(value)).alias("kinds"),
            F.bool_and(_as(value, "integer").between(-(2**53), 2**53)).alias("fits"),
        )
        .orderBy(F.desc("nr_lines"), "key")
        .take(most_columns + 1)
    )
    document = F.col("document")
    taken = {"", OTHER_FIELDS, *reserved}
    columns = []
    for key, _, found, fits in sorted(keys[:most_columns]):
        name = key
        while name.casefold() in taken:
            name += "_"
        taken.add(name.casefold())
        kinds = [kind for kind in KINDS if kind in found] or ["text"]
        columns.append(Field(key, name, kinds, fits is not False).stored(document))
    if len(keys) > most_columns:
        named = [row.key for row in keys[:most_columns]]
        rest = F.map_filter(document, lambda key, _: ~key.isin(named))
        typed = F.transform_values(rest, lambda _, variant: _by_kind(variant, KINDS))
        columns.append(typed.alias(OTHER_FIELDS))
    return columns


def stored_fields(schema: StructType) -> list[Field]:
    """The fields that the columns of a table stand for."""
    return [Field(**column.metadata) for column in schema if "kinds" in column.metadata]


def _kind(value: Column) -> Column:
    names = F.expr(
        "map('STR', 'text', 'BIG', 'integer', 'DEC', 'number', 'DOU', 'number',"
        " 'BOO', 'boolean', 'OBJ', 'nested', 'ARR', 'nested')"
    )
    return names[F.substring(F.schema_of_variant(value), 1, 3)]


def _as(value: Column, kind: str) -> Column:
    converted = F.to_json(value) if kind == "nested" else value.try_cast(KINDS[kind])
    return F.when(_kind(value) == kind, converted)


def _by_kind(value: Column, kinds: Iterable[str]) -> Column:
    members = (_as(value, kind).alias(kind) for kind in kinds)
    return F.when(_kind(value).isNotNull(), F.struct(*members))
