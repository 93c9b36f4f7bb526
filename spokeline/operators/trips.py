"""Typing and validation of raw trip cells.

Input is a DataFrame of the 12 trip columns as text (one row per CSV data line).
Two readings exist:

* ingest (``parse_trips`` / ``rejected_trips``): a non-empty numeric cell that
  does not parse rejects the whole row, naming the first bad field;
* reporting (``prepare_trips``): every row is kept and bad numbers become null.

All of it is row-wise projection: no shuffle, no Python.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.messages import computed_once
from spokeline.functions.numbers import grouped_double, is_blank_cell, strict_long
from spokeline.functions.times import start_date
from spokeline.schemas import (
    DECIMAL_FIELDS, INTEGER_FIELDS, NUMERIC_FIELDS_IN_ORDER, TRIP_COLUMNS,
)

_BAD_FIELD = "_bad_field"


def require_trip_columns(raw: DataFrame) -> None:
    """Fail at once when a trip column is missing, rather than rejecting every row."""
    missing = [c for c in TRIP_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"trip input lacks columns: {', '.join(missing)}")


def _checks(keep=()) -> tuple:
    """The two projections of ``_checked``: cells with their typed values, then fields with their verdict.

    Typed values are computed once, in their own projection; validity is
    then a null test on them, so no parse runs twice per cell.
    """
    typed = [
        *[F.col(k) for k in keep],
        *[F.col(c) for c in TRIP_COLUMNS],
        computed_once(*[
            (strict_long(F.col(c)) if c in INTEGER_FIELDS else grouped_double(F.col(c))).alias(f"_v_{c}")
            for c in NUMERIC_FIELDS_IN_ORDER
        ]),
    ]
    bad = {c: ~is_blank_cell(F.col(c)) & F.col(f"_v_{c}").isNull() for c in NUMERIC_FIELDS_IN_ORDER}
    first_bad = F.coalesce(*[F.when(bad[c], F.lit(c)) for c in NUMERIC_FIELDS_IN_ORDER])
    bad_value = F.coalesce(*[F.when(bad[c], F.col(c)) for c in NUMERIC_FIELDS_IN_ORDER])
    out = [
        F.col(f"_v_{c}").alias(c) if c in NUMERIC_FIELDS_IN_ORDER else F.coalesce(F.col(c), F.lit("")).alias(c)
        for c in TRIP_COLUMNS
    ]
    return typed, [
        *[F.col(k) for k in keep], *out,
        first_bad.alias(_BAD_FIELD), bad_value.alias("_bad_value"), F.col("trip_id").alias("_raw_trip_id"),
    ]


def _checked(raw: DataFrame, keep=(), checks: tuple = None) -> DataFrame:
    """Typed ingest fields plus the name of the first numeric field that fails."""
    require_trip_columns(raw)
    typed, judged = checks or _checks(keep)
    return raw.select(*typed).select(*judged)


def _accepted(checked: DataFrame, keep=()) -> DataFrame:
    return checked.where(F.col(_BAD_FIELD).isNull()).select(*keep, *TRIP_COLUMNS)


def _rejected(checked: DataFrame, keep=()) -> DataFrame:
    return checked.where(F.col(_BAD_FIELD).isNotNull()).select(
        *keep,
        F.col("_raw_trip_id").alias("raw_trip_id"),
        F.col(_BAD_FIELD).alias("bad_field"),
        F.col("_bad_value").alias("bad_value"),
    )


def parse_trips(raw: DataFrame, keep=()) -> DataFrame:
    """Rows whose numeric cells are empty or valid, typed to the 12 trip fields.

    Integer cells must be a sign and digits once trimmed; ``tripduration`` may
    carry thousands commas. Text cells are kept exactly, null becoming ``""``.
    Columns named in ``keep`` (e.g. file name and line number) lead the output.
    """
    return _accepted(_checked(raw, keep), keep)


def rejected_trips(raw: DataFrame, keep=()) -> DataFrame:
    """Rows ingest skips: ``raw_trip_id, bad_field, bad_value`` of the first bad field."""
    return _rejected(_checked(raw, keep), keep)


def split_trips(raw: DataFrame, keep=()) -> tuple:
    """``(valid, rejected)``: ``parse_trips`` and ``rejected_trips`` of the same rows."""
    return trip_splitter(keep)(raw)


def trip_splitter(keep=()) -> Callable[[DataFrame], tuple]:
    """``split_trips`` for many small frames: its expressions, which take longer to build than to run, are built once."""
    checks = _checks(keep)

    def split(raw: DataFrame) -> tuple:
        checked = _checked(raw, checks=checks)
        return _accepted(checked, keep), _rejected(checked, keep)

    return split


def ingest_counts(raw: DataFrame) -> DataFrame:
    """One row: ``total_sent`` (rows accepted) and ``errors`` (rows rejected), in one pass."""
    bad = _checked(raw).select(F.col(_BAD_FIELD).isNotNull().alias("bad"))
    return bad.agg(
        F.count_if(~F.col("bad")).cast("bigint").alias("total_sent"),
        F.count_if(F.col("bad")).cast("bigint").alias("errors"),
    )


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Rejected rows counted by the first field that failed to parse."""
    return (
        rejected_trips(raw)
        .groupBy("bad_field")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Lenient typing for reports: no row dropped, bad numbers null.

    Adds ``start_date`` (null for an invalid start time) and ``month`` (1-12,
    year ignored). Empty text in station, user type and gender becomes null;
    case and white space are kept.
    """
    require_trip_columns(raw)
    cols = []
    for c in TRIP_COLUMNS:
        if c in INTEGER_FIELDS:
            cols.append(strict_long(F.col(c)).alias(c))
        elif c in DECIMAL_FIELDS:
            cols.append(grouped_double(F.col(c)).alias(c))
        elif c in ("start_time", "end_time"):
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    day = start_date(F.col("start_time"))
    return raw.select(*cols, day.alias("start_date")).withColumn("month", F.month("start_date"))


def prepare_report_columns(raw: DataFrame) -> DataFrame:
    """Only the four columns the reports read, typed as in ``prepare_trips``."""
    return prepare_trips(raw).select("start_date", "month", "from_station_name", "tripduration", "gender")



def cell_quality(raw: DataFrame) -> DataFrame:
    """Per trip field: cells that are null, empty, and (numeric fields) not parseable.

    Returns ``field, null_cells, empty_cells, invalid_cells`` in file column
    order; ``invalid_cells`` uses the ingest rules and is 0 for text fields.
    One aggregate pass over the rows, then a 12-row unpivot.
    """
    require_trip_columns(raw)
    aggs = []
    for c in TRIP_COLUMNS:
        cell = F.col(c)
        if c in INTEGER_FIELDS:
            invalid = ~is_blank_cell(cell) & strict_long(cell).isNull()
        elif c in DECIMAL_FIELDS:
            invalid = ~is_blank_cell(cell) & grouped_double(cell).isNull()
        else:
            invalid = F.lit(False)
        aggs.append(F.struct(
            F.lit(c).alias("field"),
            F.count_if(cell.isNull()).cast("bigint").alias("null_cells"),
            F.count_if(cell == "").cast("bigint").alias("empty_cells"),
            F.count_if(invalid).cast("bigint").alias("invalid_cells"),
        ).alias(c))
    return raw.agg(*aggs).select(F.inline(F.array(*TRIP_COLUMNS)))
