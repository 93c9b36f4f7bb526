"""Trip messages: encoding for the two publishers, decoding, and delivery checks.

Messages have the topic-log columns ``topic, partition, offset, timestamp,
timestamp_type, key, value`` (binary key and value). Encoding happens once per
row and the topic copies are made afterwards, so fan-out costs no extra JSON work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.messages import (
    computed_once, is_corrupt_payload, json_value, parse_raw_fields, typed_trip_fields, utf8_text,
)
from spokeline.schemas import DEFAULT_TOPICS, TRIP_COLUMNS


def fan_out(messages: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """One copy of every message per topic: replication, not routing."""
    if not topics:
        raise ValueError("at least one topic is needed")
    return messages.withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))


def keyed_messages(trips: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Ingest-publisher messages from typed trips (``operators.trips.parse_trips``).

    Key: the trip id as text, or ``None`` for a missing id. Value: JSON of the
    12 typed fields with explicit nulls and unescaped non-ASCII text. With
    ``topics`` None, each message comes once, as ``key, value``, for the caller
    to ``fan_out``.
    """
    encoded = trips.select(
        F.encode(F.coalesce(F.col("trip_id").cast("string"), F.lit("None")), "UTF-8").alias("key"),
        json_value(F.struct(*TRIP_COLUMNS)).alias("value"),
    )
    return encoded if topics is None else fan_out(encoded, topics).select("topic", "key", "value")


def unkeyed_messages(table: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Paced-publisher messages: every row as a JSON object of all its columns, null key.

    Empty text cells are sent as null, the way a data-frame reader turns empty
    cells into missing values. With ``topics`` None, each message comes once,
    as ``key, value``, for the caller to ``fan_out``.
    """
    cols = [
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in table.schema.fields
    ]
    encoded = table.select(
        F.lit(None).cast("binary").alias("key"),
        json_value(F.struct(*cols)).alias("value"),
    )
    return encoded if topics is None else fan_out(encoded, topics).select("topic", "key", "value")


def decode_trip_payload(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode JSON trip payloads of either producer format.

    Output: the ``keep`` columns, ``key`` as UTF-8 text, ``corrupt`` and the 12
    typed trip fields. ``corrupt`` marks a null, empty or non-object payload;
    its fields are null. Integers accept ``1987``, ``1987.0`` and `` 12 ``;
    durations accept numbers and comma-grouped text; a bare NaN is missing.
    """
    parsed = messages.select(
        *keep, "key", "value",
        computed_once(parse_raw_fields(utf8_text(F.col("value"))).alias("_p")),
    ).withColumn("corrupt", is_corrupt_payload(F.col("value"), F.col("_p")))
    return parsed.select(
        *keep,
        utf8_text(F.col("key")).alias("key"),
        "corrupt",
        *typed_trip_fields(F.col("_p")),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, corrupt`` and the 12 trip fields, one row per message."""
    return decode_trip_payload(messages)


def decode_any(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode JSON object payloads of any shape into ``fields``, a map of field name to text.

    Strings arrive as their content and other values as their JSON text; a
    bare NaN arrives as the text ``NaN``. ``corrupt`` marks payloads that are
    null, empty or not one JSON object, whose ``fields`` are null.
    """
    text = utf8_text(F.col("value"))
    fields = F.from_json(text, "map<string,string>")
    parsed = messages.select(*keep, "key", "value", fields.alias("_m"))
    corrupt = F.col("value").isNull() | (F.octet_length("value") == 0) | F.col("_m").isNull()
    return parsed.select(
        *keep, utf8_text(F.col("key")).alias("key"), corrupt.alias("corrupt"),
        F.when(~corrupt, F.transform_values("_m", lambda k, v: F.when(v == '"NaN"', F.lit("NaN")).otherwise(v)))
        .alias("fields"),
    )


def decoded_trips(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Non-corrupt decoded messages that carry a trip id."""
    return (
        decode_trip_payload(messages, keep)
        .where(~F.col("corrupt") & F.col("trip_id").isNotNull())
    )


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be decoded, with a reason: null, empty or invalid_json."""
    parsed = messages.select(
        "topic", "partition", "offset", "timestamp", "value",
        computed_once(parse_raw_fields(utf8_text(F.col("value"))).alias("_p")),
    )
    return parsed.where(is_corrupt_payload(F.col("value"), F.col("_p"))).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("value")).alias("value_text"),
        F.when(F.col("value").isNull(), "null")
        .when(F.octet_length("value") == 0, "empty")
        .otherwise("invalid_json").alias("reason"),
    )


def topic_fanout_gaps(messages: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Trips present on exactly one of two topics: ``trip_id, present_topic, missing_topic``.

    Presence flags aggregate map-side, so repeated deliveries of a trip cost
    nothing after the first per task.
    """
    first, second = topics
    trips = decoded_trips(messages, keep=("topic",)).where(F.col("topic").isin(first, second))
    seen = trips.groupBy("trip_id").agg(
        F.max(F.col("topic") == first).alias("on_first"),
        F.max(F.col("topic") == second).alias("on_second"),
    )
    return seen.where(F.col("on_first") != F.col("on_second")).select(
        "trip_id",
        F.when(F.col("on_first"), F.lit(first)).otherwise(F.lit(second)).alias("present_topic"),
        F.when(F.col("on_first"), F.lit(second)).otherwise(F.lit(first)).alias("missing_topic"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Trips delivered two or more times on a topic, with copy count and offset range."""
    trips = decoded_trips(messages, keep=("topic", "offset"))
    return (
        trips.groupBy("topic", "trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


# Order of precedence between two messages of one trip: later publish time,
# then larger offset, then larger partition, then the topic name descending.
TRIP_VERSION_ORDER = ["timestamp", "offset", "partition", "topic"]


def latest_trip_versions(messages: DataFrame) -> DataFrame:
    """Decoded trips with their precedence columns, ready for ``latest_per_key``."""
    return decoded_trips(messages).select(*TRIP_VERSION_ORDER, *TRIP_COLUMNS)


def latest_per_key(rows: DataFrame, key: str, order: list, columns: list) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (compared left to right).

    Uses ``max`` over a struct, which aggregates partially before the shuffle,
    so a key with millions of versions never lands whole in one task.
    """
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *[c for c in columns if c != key])).alias("_best"))
    return best.select(key, *[F.col("_best").getField(c).alias(c) for c in order + [c for c in columns if c != key]])


def latest_trip_per_id(messages: DataFrame) -> DataFrame:
    """One current row per trip id: the 12 fields of its latest message."""
    versions = latest_trip_versions(messages)
    return latest_per_key(versions, "trip_id", TRIP_VERSION_ORDER, TRIP_COLUMNS).select(*TRIP_COLUMNS)
