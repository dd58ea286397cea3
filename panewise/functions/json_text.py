"""Column expressions for strict JSON parsing and serialisation.

``from_json`` is Spark's fastest parser, but it ignores trailing content after the first value and
coerces any value to a string. This module therefore provides two parsing paths. The fast path uses
``from_json`` and detects whether either behaviour could have affected the result. The exact path
parses to a variant, which preserves JSON types but is several times slower.

An escaped unpaired surrogate cannot be encoded in UTF-8 and is decoded as a question mark.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from panewise.schemas import BIGINT, DOUBLE, STRING, build_schema

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches the output of ``from_json`` coercing an array, object, number or boolean to a string.
_COERCED_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)'

# Randomly generated so that producers cannot forge it.
_SENTINEL = f"seal{uuid.uuid4().hex}"


def encode_object(*columns: Column | str) -> Column:
    """Serialise the columns as a JSON object, preserving column order and null fields."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def parse_trusted_json(text: Column, schema: StructType) -> Column:
    """Parse JSON written by :func:`encode_object` into a struct, failing on malformed input."""
    return F.from_json(text.cast("string"), schema, {"mode": "FAILFAST"})


def parse_json_fast(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct on the fast path. Check the result with :func:`is_fast_parse_valid`.

    Input is parsed only if its first closing brace is its last byte, ruling out trailing content.
    """
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    is_flat = text.startswith("{") & ends_at_first_brace & F.is_valid_utf8(text)
    return F.when(
        is_flat,
        F.from_json(
            text,
            build_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
            _STRICT_JSON_OPTIONS,
        ),
    )


def is_fast_parse_valid(parsed: Column, schema: StructType) -> Column:
    """Return whether the fast parse succeeded and no string field could have been coerced."""
    not_coerced_checks = [
        parsed[field.name].isNull() | ~parsed[field.name].rlike(_COERCED_STRING_PATTERN)
        for field in schema
        if field.dataType == STRING
    ]
    return reduce(
        and_,
        not_coerced_checks,
        parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
    )


def parse_with_sentinel(text: Column) -> Column:
    """Parse JSON into a variant for :func:`extract_json_object`; null if it cannot be an object.

    The input is wrapped in an array that ends with a sentinel. The sentinel is the second
    element only if the input is exactly one JSON value.
    """
    starts_with_brace = text.startswith("{") | text.rlike(r"\A[ \t\r\n]*+\{")
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":1}}]'))
    return F.when(starts_with_brace & F.is_valid_utf8(text), F.try_parse_json(wrapped))


def extract_json_object(wrapped: Column) -> Column:
    """Return the object as a map of variants, or null unless the input was exactly one object."""
    has_sentinel = F.try_variant_get(wrapped, f"$[1].{_SENTINEL}", "bigint").isNotNull()
    return F.when(
        has_sentinel, F.try_variant_get(wrapped, "$[0]", "map<string, variant>")
    )


def extract_typed_value(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` if its JSON type matches, otherwise return null.

    Values are never coerced: ``"20"`` and ``3.5`` are not integers, and ``17`` is not a string.
    """
    if data_type == DOUBLE:
        type_matches = json_type(value) == "number"
    elif data_type in (STRING, BIGINT):
        type_matches = F.schema_of_variant(value) == data_type.simpleString().upper()
    else:
        raise TypeError(
            f"a field must be string, bigint or double, not {data_type.simpleString()}"
        )
    return F.when(type_matches, value.try_cast(data_type))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    json_type_by_prefix = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"
    )
    return json_type_by_prefix[F.substring(F.schema_of_variant(value), 1, 3)]
