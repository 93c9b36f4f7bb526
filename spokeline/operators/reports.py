"""Aggregate trip reports over prepared trips (see ``operators.trips.prepare_trips``).

Every report is a hash aggregate with a map-side partial step, so a hot station
or day collapses to one row per task before the shuffle. Rankings run a window
over the already-aggregated counts, where Spark adds a per-group limit before
the exchange (``WindowGroupLimit``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.times import start_date, year_month


def trips_per_day(prepared: DataFrame) -> DataFrame:
    """``start_date, trip_count``: rows per start day, a null day included."""
    return prepared.groupBy("start_date").agg(F.count(F.lit(1)).alias("trip_count"))


def avg_duration_per_day(prepared: DataFrame, below: float = None) -> DataFrame:
    """``start_date, avg_duration``: mean non-null duration per start day.

    With ``below`` set, durations at or above it count as null; ``below=1000``
    reproduces the original reports, which lost every comma-grouped duration.
    """
    d = F.col("tripduration")
    if below is not None:
        d = F.when(d < F.lit(below), d)
    return prepared.groupBy("start_date").agg(F.avg(d).alias("avg_duration"))


def avg_duration_by_gender(prepared: DataFrame) -> DataFrame:
    """``gender, avg_duration``; empty and missing gender share the null group."""
    return prepared.groupBy("gender").agg(F.avg("tripduration").alias("avg_duration"))


def station_counts(prepared: DataFrame, period: str) -> DataFrame:
    """``<period>, from_station_name, trips``: departures per period and station name."""
    return prepared.groupBy(period, "from_station_name").agg(F.count(F.lit(1)).alias("trips"))


def station_order(period: str) -> Window:
    """Busiest first; ties by name in code-point order, a null name last."""
    return Window.partitionBy(period).orderBy(F.desc("trips"), F.asc_nulls_last("from_station_name"))


def rank_stations(counts: DataFrame, period: str, top: int) -> DataFrame:
    """Number stations within each period and keep those numbered ``top`` or less.

    ``rank`` is a row number, so tied stations get distinct numbers.
    """
    return (
        counts.withColumn("rank", F.row_number().over(station_order(period)))
        .where(F.col("rank") <= top)
        .select(period, "from_station_name", "trips", F.col("rank").cast("int").alias("rank"))
    )


def top_stations(prepared: DataFrame, period: str, top: int) -> DataFrame:
    """The ``top`` busiest start stations in each period."""
    return rank_stations(station_counts(prepared, period), period, top)


def with_period(prepared: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a period column (e.g. a year-month) to rank stations over."""
    return prepared.withColumn(name, expr)


def popular_station_per_month(prepared: DataFrame) -> DataFrame:
    """The busiest start station per calendar month number, years merged."""
    return top_stations(prepared, "month", 1)


def top3_stations_per_day(prepared: DataFrame) -> DataFrame:
    """The three busiest start stations per start day."""
    return top_stations(prepared, "start_date", 3)


def top_stations_per_year_month(prepared: DataFrame) -> DataFrame:
    """The busiest start station per ``yyyy-MM`` period, years kept apart."""
    return top_stations(with_period(prepared, "period", year_month(F.col("start_date"))), "period", 1)


# --- one-pass report cube -------------------------------------------------------

def report_cube(prepared: DataFrame, *by: str) -> DataFrame:
    """Counts and duration sums per (start_date, from_station_name, gender), kept apart ``by`` further columns.

    All five standard reports roll up from this cube, so a report job reads
    and shuffles the trips once; the cube has at most days x stations x genders
    rows whatever the trip volume.
    """
    return prepared.groupBy(*by, "start_date", "from_station_name", "gender").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tripduration").alias("duration_sum"),
        F.count("tripduration").alias("duration_n"),
    )


def _mean(sum_col: str, n_col: str) -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def reports_from_cube(cube: DataFrame) -> dict:
    """The five standard reports, each rolled up from ``report_cube``."""
    by_day = cube.groupBy("start_date").agg(
        F.sum("trips").alias("trip_count"),
        F.sum("duration_sum").alias("s"), F.sum("duration_n").alias("n"),
    )
    by_gender = cube.groupBy("gender").agg(
        F.sum("duration_sum").alias("s"), F.sum("duration_n").alias("n"),
    )
    day_station = cube.groupBy("start_date", "from_station_name").agg(F.sum("trips").alias("trips"))
    month_station = (
        cube.withColumn("month", F.month("start_date"))
        .groupBy("month", "from_station_name").agg(F.sum("trips").alias("trips"))
    )
    return {
        "avg_duration_per_day": by_day.select("start_date", _mean("s", "n").alias("avg_duration")),
        "trips_per_day": by_day.select("start_date", F.col("trip_count").cast("bigint").alias("trip_count")),
        "popular_station_per_month": rank_stations(month_station, "month", 1),
        "top3_stations_per_day": rank_stations(day_station, "start_date", 3),
        "avg_duration_by_gender": by_gender.select("gender", _mean("s", "n").alias("avg_duration")),
    }


def station_name_changes(prepared: DataFrame) -> DataFrame:
    """Station ids seen under more than one name, one row per id and name.

    Departures and arrivals both count as sightings of an (id, name) pair.
    Returns ``station_id, station_name, first_day, last_day, sightings``;
    names are compared exactly, so a trailing space or a case change is a
    different name. Sightings aggregate map-side, and the check for several
    names runs over the small (id, name) table.
    """
    sides = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("station_name")),
    )
    seen = (
        prepared.select("start_date", F.inline(sides))
        .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(F.min("start_date").alias("first_day"), F.max("start_date").alias("last_day"),
             F.count(F.lit(1)).alias("sightings"))
    )
    names = Window.partitionBy("station_id")
    return (
        seen.withColumn("_names", F.count(F.lit(1)).over(names))
        .where(F.col("_names") > 1)
        .select("station_id", "station_name", "first_day", "last_day", "sightings")
    )


def station_net_flow_per_day(prepared: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per day and station name.

    A departure counts on its start day at the start station, an arrival on its
    end day at the end station (days from valid ``yyyy-MM-dd HH:mm:ss`` times).
    Returns ``day, station_name, departures, arrivals, net_inflow``. Events with
    no day or no station are left out. Both events of a trip come from one
    generator over the row, and counts aggregate map-side.
    """
    events = F.array(
        F.struct(F.col("start_date").alias("day"), F.col("from_station_name").alias("station_name"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(start_date(F.col("end_time")).alias("day"), F.col("to_station_name").alias("station_name"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    flows = (
        prepared.select(F.inline(events))
        .where(F.col("day").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("day", "station_name")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return flows.withColumn("net_inflow", F.col("arrivals") - F.col("departures"))


def duration_mismatches(prepared: DataFrame, tolerance_seconds: float = 60.0) -> DataFrame:
    """Trips whose recorded duration differs from end minus start by more than the tolerance.

    Both times must be valid ``yyyy-MM-dd HH:mm:ss`` text and the duration
    non-null. Returns ``trip_id, start_time, end_time, tripduration,
    elapsed_seconds, difference`` (recorded minus elapsed). The elapsed time is
    the wall-clock difference of the two zone-less times.
    """
    valid = (F.col("start_date").isNotNull() & start_date(F.col("end_time")).isNotNull()
             & F.col("tripduration").isNotNull())
    elapsed = F.timestamp_diff(
        "SECOND", F.col("start_time").try_cast("timestamp_ntz"), F.col("end_time").try_cast("timestamp_ntz")
    )
    rows = prepared.where(valid).select(
        "trip_id", "start_time", "end_time", "tripduration", elapsed.alias("elapsed_seconds")
    ).withColumn("difference", F.col("tripduration") - F.col("elapsed_seconds"))
    return rows.where(F.abs(F.col("difference")) > F.lit(tolerance_seconds))


def trips_per_hour_of_week(prepared: DataFrame) -> DataFrame:
    """Departures per ISO weekday (1 = Monday ... 7 = Sunday) and start hour (0-23).

    Trips without a valid start time are left out. At most 168 groups, each
    aggregated map-side.
    """
    valid = prepared.where(F.col("start_date").isNotNull())
    return (
        valid.select(
            (F.weekday("start_date") + 1).cast("int").alias("weekday"),
            F.substring("start_time", 12, 2).cast("int").alias("hour"),
        )
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
