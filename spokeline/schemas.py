"""Column lists and schemas shared across the package."""

from pyspark.sql import types as T

# The 12 trip fields in CSV file order.
TRIP_COLUMNS = [
    "trip_id", "start_time", "end_time", "bikeid", "tripduration",
    "from_station_id", "from_station_name", "to_station_id", "to_station_name",
    "usertype", "gender", "birthyear",
]

# Whole-number fields, the one decimal field, and free-text fields.
INTEGER_FIELDS = ["trip_id", "bikeid", "from_station_id", "to_station_id", "birthyear"]
DECIMAL_FIELDS = ["tripduration"]
TEXT_FIELDS = ["start_time", "end_time", "from_station_name", "to_station_name", "usertype", "gender"]

# Numeric fields in file order: the order in which ingest reports the first bad one.
NUMERIC_FIELDS_IN_ORDER = [c for c in TRIP_COLUMNS if c in INTEGER_FIELDS or c in DECIMAL_FIELDS]

TRIP_SCHEMA = T.StructType([
    T.StructField(
        c,
        T.LongType() if c in INTEGER_FIELDS else T.DoubleType() if c in DECIMAL_FIELDS else T.StringType(),
    )
    for c in TRIP_COLUMNS
])

RAW_TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

# A topic log as a stream source delivers it (Kafka source columns, snake-cased).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Nested sensor document, with age and score kept as text so that numbers,
# decimals and words all arrive and are typed later.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("info", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
    ])),
    T.StructField("metrics", T.StructType([
        T.StructField("score", T.StringType()),
        T.StructField("level", T.StringType()),
    ])),
])

METADATA_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("generated_at", T.StringType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("metadata", METADATA_SCHEMA),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA)),
])

SENSOR_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("metadata", METADATA_SCHEMA),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA)),
])

FLAT_RECORD_COLUMNS = ["id", "name", "age", "score", "level", "source", "generated_at"]

# Default topic names and consumer groups of the publishing and consuming jobs.
DEFAULT_TOPICS = ("Topic1", "Topic2")
