"""Trip ingest and report queries over the ``trip_rows`` table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators import drift, fleet, forecast, reports, trips
from spokeline.session import cut_lineage, work_dir
from spokeline.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_rows")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.prepare_trips(_raw(spark, data_dir))


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip rows typed to the 12 trip fields."""
    return trips.parse_trips(_raw(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Rows ingest skips, with the first bad field and its text.

    Each is also logged as a JSON line in the ``log`` folder, which a rerun replaces.
    """
    rejected = trips.rejected_trips(_raw(spark, data_dir))
    log = log or work_dir(spark, "rejected_trips")
    rejected.write.mode("overwrite").json(log)
    return spark.read.schema(rejected.schema).json(log)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows accepted for publishing and rows skipped."""
    return trips.ingest_counts(_raw(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped rows per first bad field."""
    return trips.reject_reasons(_raw(spark, data_dir))


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row, leniently typed, with start day and month."""
    return _prepared(spark, data_dir)


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_per_day(_prepared(spark, data_dir))


def avg_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_duration_per_day(_prepared(spark, data_dir))


def avg_duration_per_day_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean as first published, with durations of 1,000 s or more left out."""
    return reports.avg_duration_per_day(_prepared(spark, data_dir), below=1000.0)


def station_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_counts(_prepared(spark, data_dir), "start_date")


def station_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_counts(_prepared(spark, data_dir), "month")


def popular_station_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.popular_station_per_month(_prepared(spark, data_dir))


def top3_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top3_stations_per_day(_prepared(spark, data_dir))


def top_stations_per_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_stations_per_year_month(_prepared(spark, data_dir))


def avg_duration_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_duration_by_gender(_prepared(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures expected per station in the coming week, and for the last known week beside the real ones."""
    return forecast.station_demand_forecast(cut_lineage(spark, forecast.daily_demand(_prepared(spark, data_dir))))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes on the road at one moment of each day."""
    return fleet.peak_bikes_in_use(_prepared(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that were carried to another station between two trips."""
    return fleet.bike_relocations(_prepared(spark, data_dir))


def route_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and typical durations per route."""
    return fleet.route_trip_times(_prepared(spark, data_dir))


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's share of the fleet in the long run."""
    return drift.station_drift(_prepared(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to carry between stations each night."""
    return fleet.rebalancing_plan(_prepared(spark, data_dir))


# --- the same queries restated in SQL (DuckDB dialect), for tests ----------------
# Each statement restates one query over the ``trip_rows`` table; tests compare
# the DataFrame result with it.

def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({_trim(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(c)} AS BIGINT) END)"


def _dur_sql(c: str) -> str:
    t = _trim(f"replace({c}, ',', '')")
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _bad_sql(c: str) -> str:
    v = _dur_sql(c) if c == "tripduration" else _int_sql(c)
    return f"({c} IS NOT NULL AND {c} <> '' AND {v} IS NULL)"


_NUMERIC = ["trip_id", "bikeid", "tripduration", "from_station_id", "to_station_id", "birthyear"]
_FIRST_BAD = "CASE " + " ".join(f"WHEN {_bad_sql(c)} THEN '{c}'" for c in _NUMERIC) + " END"
_BAD_VALUE = "CASE " + " ".join(f"WHEN {_bad_sql(c)} THEN {c}" for c in _NUMERIC) + " END"
_DAY = ("(CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "THEN CAST(try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def _text(c: str) -> str:
    return f"NULLIF({c}, '')"


CHECKED_TRIPS_SQL = f"""
SELECT {_int_sql('trip_id')} AS trip_id, coalesce(start_time, '') AS start_time, coalesce(end_time, '') AS end_time,
       {_int_sql('bikeid')} AS bikeid, {_dur_sql('tripduration')} AS tripduration,
       {_int_sql('from_station_id')} AS from_station_id, coalesce(from_station_name, '') AS from_station_name,
       {_int_sql('to_station_id')} AS to_station_id, coalesce(to_station_name, '') AS to_station_name,
       coalesce(usertype, '') AS usertype, coalesce(gender, '') AS gender, {_int_sql('birthyear')} AS birthyear,
       trip_id AS raw_trip_id, {_FIRST_BAD} AS bad_field, {_BAD_VALUE} AS bad_value
FROM trip_rows"""

PREPARED_TRIPS_SQL = f"""
SELECT {_int_sql('trip_id')} AS trip_id, start_time, end_time, {_int_sql('bikeid')} AS bikeid,
       {_dur_sql('tripduration')} AS tripduration, {_int_sql('from_station_id')} AS from_station_id,
       {_text('from_station_name')} AS from_station_name, {_int_sql('to_station_id')} AS to_station_id,
       {_text('to_station_name')} AS to_station_name, {_text('usertype')} AS usertype,
       {_text('gender')} AS gender, {_int_sql('birthyear')} AS birthyear,
       {_DAY} AS start_date, CAST(month({_DAY}) AS INTEGER) AS month
FROM trip_rows"""

PARSE_TRIPS_SQL = f"""
SELECT trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name,
       to_station_id, to_station_name, usertype, gender, birthyear
FROM ({CHECKED_TRIPS_SQL}) WHERE bad_field IS NULL"""

REJECTED_TRIPS_SQL = f"SELECT raw_trip_id, bad_field, bad_value FROM ({CHECKED_TRIPS_SQL}) WHERE bad_field IS NOT NULL"

INGEST_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE bad_field IS NULL) AS BIGINT) AS total_sent,
       CAST(count(*) FILTER (WHERE bad_field IS NOT NULL) AS BIGINT) AS errors
FROM ({CHECKED_TRIPS_SQL})"""

REJECT_REASONS_SQL = f"""
SELECT bad_field, CAST(count(*) AS BIGINT) AS rows FROM ({CHECKED_TRIPS_SQL})
WHERE bad_field IS NOT NULL GROUP BY bad_field"""

TRIPS_PER_DAY_SQL = f"SELECT start_date, CAST(count(*) AS BIGINT) AS trip_count FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1"

AVG_DURATION_PER_DAY_SQL = f"SELECT start_date, avg(tripduration) AS avg_duration FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1"

AVG_DURATION_PER_DAY_LEGACY_SQL = f"""
SELECT start_date, avg(CASE WHEN tripduration < 1000 THEN tripduration END) AS avg_duration
FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1"""

STATION_TRIPS_PER_DAY_SQL = f"""
SELECT start_date, from_station_name, CAST(count(*) AS BIGINT) AS trips FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1, 2"""

STATION_TRIPS_PER_MONTH_SQL = f"""
SELECT month, from_station_name, CAST(count(*) AS BIGINT) AS trips FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1, 2"""


def _top_sql(period_expr: str, period: str, top: int) -> str:
    return f"""
SELECT {period}, from_station_name, trips, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {period}, from_station_name, trips,
         row_number() OVER (PARTITION BY {period} ORDER BY trips DESC, from_station_name ASC NULLS LAST) AS rank
  FROM (SELECT {period_expr} AS {period}, from_station_name, CAST(count(*) AS BIGINT) AS trips
        FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1, 2))
WHERE rank <= {top}"""


POPULAR_STATION_PER_MONTH_SQL = _top_sql("month", "month", 1)
TOP3_STATIONS_PER_DAY_SQL = _top_sql("start_date", "start_date", 3)
TOP_STATIONS_PER_YEAR_MONTH_SQL = _top_sql("strftime(start_date, '%Y-%m')", "period", 1)

AVG_DURATION_BY_GENDER_SQL = f"SELECT gender, avg(tripduration) AS avg_duration FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1"


def station_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids that appear under more than one name, with when each name was seen."""
    return reports.station_name_changes(_prepared(spark, data_dir))


STATION_NAME_CHANGES_SQL = f"""
WITH s AS (
  SELECT from_station_id AS station_id, from_station_name AS station_name, start_date FROM ({PREPARED_TRIPS_SQL})
  UNION ALL
  SELECT to_station_id, to_station_name, start_date FROM ({PREPARED_TRIPS_SQL})),
g AS (
  SELECT station_id, station_name, min(start_date) AS first_day, max(start_date) AS last_day,
         CAST(count(*) AS BIGINT) AS sightings
  FROM s WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2)
SELECT station_id, station_name, first_day, last_day, sightings FROM g
WHERE station_id IN (SELECT station_id FROM g GROUP BY 1 HAVING count(*) > 1)"""


def station_net_flow_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per day and station, for rebalancing bikes."""
    return reports.station_net_flow_per_day(_prepared(spark, data_dir))


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose recorded duration disagrees with their timestamps by more than a minute."""
    return reports.duration_mismatches(_prepared(spark, data_dir))


_END_DAY = _DAY.replace("start_time", "end_time")

STATION_NET_FLOW_PER_DAY_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL.replace("FROM trip_rows", f", {_END_DAY} AS end_date FROM trip_rows")}),
e AS (
  SELECT start_date AS day, from_station_name AS station_name, 1 AS dep, 0 AS arr FROM p
  UNION ALL
  SELECT end_date, to_station_name, 0, 1 FROM p)
SELECT day, station_name, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_inflow
FROM e WHERE day IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2"""

DURATION_MISMATCHES_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL.replace("FROM trip_rows", f", {_END_DAY} AS end_date FROM trip_rows")})
SELECT trip_id, start_time, end_time, tripduration,
       date_diff('second', CAST(start_time AS TIMESTAMP), CAST(end_time AS TIMESTAMP)) AS elapsed_seconds,
       tripduration - date_diff('second', CAST(start_time AS TIMESTAMP), CAST(end_time AS TIMESTAMP)) AS difference
FROM p
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND tripduration IS NOT NULL
  AND abs(tripduration - date_diff('second', CAST(start_time AS TIMESTAMP), CAST(end_time AS TIMESTAMP))) > 60"""


def trips_per_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per weekday and start hour: the weekly demand cycle."""
    return reports.trips_per_hour_of_week(_prepared(spark, data_dir))


TRIPS_PER_HOUR_OF_WEEK_SQL = f"""
SELECT CAST(isodow(start_date) AS INTEGER) AS weekday, CAST(substr(start_time, 12, 2) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips
FROM ({PREPARED_TRIPS_SQL}) WHERE start_date IS NOT NULL GROUP BY 1, 2"""


def trip_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and unparseable cells per trip field of ``trip_rows``."""
    return trips.cell_quality(_raw(spark, data_dir))


TRIP_CELL_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_cells, "
    f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_cells, "
    f"CAST(count(*) FILTER (WHERE {_bad_sql(c) if c in _NUMERIC else 'false'}) AS BIGINT) AS invalid_cells "
    f"FROM trip_rows"
    for c in ["trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id", "from_station_name",
              "to_station_id", "to_station_name", "usertype", "gender", "birthyear"]
)
