"""Record schemas and allowed field values shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
# Wide enough to sum a bigint column of any table without overflow.
EXACT_DECIMAL = DecimalType(38, 0)
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Translation outcomes and supported languages.
DELIVERED = "translation_delivered"
FAILED = "translation_failed"
CANCELED = "translation_canceled"
EVENT_NAMES = (DELIVERED, FAILED, CANCELED)
LANGUAGES = ("en", "pt", "es", "fr", "it")


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


EVENT_DETAILS_SCHEMA = build_schema(
    translation_id=STRING,
    source_language=STRING,
    target_language=STRING,
    client_name=STRING,
    event_name=STRING,
    nr_words=BIGINT,
    duration=BIGINT,
)

# JSON record schemas. Field order matches the serialized key order.
EVENT_SCHEMA = build_schema(build_schema(timestamp=STRING), EVENT_DETAILS_SCHEMA)
MOVING_AVERAGE_SCHEMA = build_schema(date=STRING, average_delivery_time=DOUBLE)
CLIENT_METRICS_SCHEMA = build_schema(
    client_name=STRING,
    nr_events=BIGINT,
    total_nr_words=BIGINT,
    slowest_translation=DOUBLE,
    average_delivery_time=DOUBLE,
    date=STRING,
)

# Topic message schemas, one row per delivery.
ENVELOPE_SCHEMA = build_schema(message_id=BIGINT, publish_time=TIMESTAMP)
MESSAGE_SCHEMA = build_schema(ENVELOPE_SCHEMA, payload=BINARY)
