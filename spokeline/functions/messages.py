"""JSON message encoding and schema-less decoding of trip payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions.numbers import grouped_double, whole_number
from spokeline.schemas import DECIMAL_FIELDS, INTEGER_FIELDS, TRIP_COLUMNS

# Closes a wrapped payload; see parse_raw_fields.
_END = "_end"

# Every trip field is read as raw JSON text: strings arrive as their content,
# numbers as their literal, so both producer formats share one decoder.
_RAW_FIELDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRIP_COLUMNS]
    + [T.StructField(_END, T.StringType())]
)

# Spark hands back a bare NaN literal in a text-typed field as this quoted text.
_BARE_NAN = '"NaN"'


# JSON writing: explicit nulls, and times in the zone-less layout they were read in.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def json_value(struct: Column) -> Column:
    """UTF-8 JSON bytes of a struct, nulls written explicitly, non-ASCII unescaped."""
    return F.encode(F.to_json(struct, _JSON_OPTIONS), "UTF-8")


def utf8_text(b: Column) -> Column:
    """Binary column as UTF-8 text; null stays null."""
    return b.cast("string")


def parse_raw_fields(text: Column) -> Column:
    """Struct of the 12 trip fields as raw JSON text; null unless the text is exactly one JSON object.

    A JSON parser stops after the first object. Wrapped in an array with a
    closing marker, anything behind that object breaks the array or adds to it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))
    parsed = F.from_json(wrapped, T.ArrayType(_RAW_FIELDS_SCHEMA), {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    one = lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1)).getField(_END) == "1"), F.get(p, F.lit(0)))
    return F.get(F.transform(F.array(parsed), one), F.lit(0))  # a lambda, so that the text is parsed once


def computed_once(*values: Column) -> Column:
    """Named values as columns of their own that later filters and projections read instead of working them out again."""
    return F.inline(F.array(F.struct(*values)))


def is_corrupt_payload(value: Column, parsed: Column) -> Column:
    """True when a payload is null, empty or not one JSON object."""
    return (
        value.isNull()
        | (F.octet_length(value) == 0)
        | parsed.isNull()
    )


def _present(raw: Column) -> Column:
    """Raw field text with a bare NaN turned into null."""
    return F.when(raw != _BARE_NAN, raw)


def typed_trip_fields(parsed: Column) -> list:
    """The 12 typed trip columns from parsed raw fields; all null when those are null, as for a corrupt payload.

    No test for a corrupt payload stands around each value: with it, the method
    generated for the 12 columns grows past what the JVM compiles.
    """
    out = []
    for c in TRIP_COLUMNS:
        raw = _present(parsed.getField(c))
        if c in INTEGER_FIELDS:
            v = whole_number(raw)
        elif c in DECIMAL_FIELDS:
            v = grouped_double(raw)
        else:
            v = raw
        out.append(v.alias(c))
    return out
