"""Trip typing, validation and reports on small hand-built rows."""

from datetime import date

import pytest

from spokeline.operators import reports, trips
from spokeline.schemas import TRIP_COLUMNS
from tests.compare import assert_same_rows, spark_rows


def _raw(spark, rows):
    """Rows as dicts of cell text; absent cells are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in TRIP_COLUMNS))


def _starts(*days, **cells):
    """A row per start day, each with the same other cells."""
    return [{"start_time": f"{day} 12:00:00", **cells} for day in days]


def test_ingest_parsing_rules(spark):
    # Cells made up for the test, several deliberately malformed; each trip id names its case.
    accepted = {
        "1": ("tripduration", "2,345.5", 2345.5), "2": ("tripduration", "", None), "3": ("bikeid", " 30 ", 30),
        "4": ("birthyear", "+1950", 1950), "5": ("birthyear", None, None), "6": ("gender", "", ""), "7": ("usertype", None, ""),
        "8": ("from_station_name", 'Pier "9", Кирилиця', 'Pier "9", Кирилиця'), "9": ("start_time", "junk", "junk"), "-10": ("to_station_id", "-4", -4),
    }
    refused = {
        "20": ("bikeid", "abc"), "21": ("bikeid", " "), "22": ("bikeid", "1_000"), "23": ("birthyear", "1950.0"),
        "24": ("tripduration", "n/a"), "25": ("to_station_id", "9" * 20),
    }
    rows = [{"trip_id": k, field: text} for k, (field, text, *_) in {**accepted, **refused}.items()]
    rows += [{"trip_id": "26", "bikeid": "x", "birthyear": "y"}, {"trip_id": ""}]
    raw = _raw(spark, rows)
    valid = {r["trip_id"]: r for r in trips.parse_trips(raw).collect()}
    assert valid.keys() == {int(k) for k in accepted} | {None}
    for k, (field, _, value) in accepted.items():
        assert valid[int(k)][field] == value
    # Of several bad cells, the first in file order is named.
    assert_same_rows(spark_rows(trips.rejected_trips(raw)), [(k, *cell) for k, cell in refused.items()] + [("26", "bikeid", "x")])
    counts = trips.ingest_counts(raw).first()
    assert (counts["total_sent"], counts["errors"]) == (len(accepted) + 1, len(refused) + 1)
    assert dict(spark_rows(trips.reject_reasons(raw))) == {"bikeid": 4, "birthyear": 1, "tripduration": 1, "to_station_id": 1}


def test_missing_column_fails(spark):
    raw = _raw(spark, [{"trip_id": "1"}]).drop("gender")
    with pytest.raises(ValueError, match="gender"):
        trips.parse_trips(raw)


def test_prepare_keeps_every_row(spark):
    times = ["junk", "2021-04-30 23:59:59", "4/30/2021 08:15", "2021-02-29 10:00:00", None]
    got = trips.prepare_trips(_raw(spark, [{"start_time": t, "bikeid": "abc", "gender": ""} for t in times])).collect()
    assert [r["start_date"] for r in got] == [None, date(2021, 4, 30), None, None, None]
    assert [r["month"] for r in got] == [None, 4, None, None, None]
    assert {(r["bikeid"], r["gender"]) for r in got} == {(None, None)}


def test_report_decisions(spark):
    day = date(2021, 4, 30)
    prepare = lambda rows: trips.prepare_trips(_raw(spark, rows))
    prepared = prepare([r for d in ("400", "2,000", "") for r in _starts(day, tripduration=d)])
    assert spark_rows(reports.avg_duration_per_day(prepared)) == [(day, 1200.0)]
    assert spark_rows(reports.avg_duration_per_day(prepared, below=1000.0)) == [(day, 400.0)]
    assert spark_rows(reports.trips_per_day(prepared)) == [(day, 3)]

    top = spark_rows(reports.top3_stations_per_day(prepare([r for n in "DCBA" for r in _starts(day, from_station_name=n)])))
    assert sorted(top, key=lambda r: r[3]) == [(day, "A", 1, 1), (day, "B", 1, 2), (day, "C", 1, 3)]

    prepared = prepare(_starts("2021-04-02", "2022-04-03", from_station_name="A"))
    assert spark_rows(reports.popular_station_per_month(prepared)) == [(4, "A", 2, 1)]
    assert sorted(r[0] for r in spark_rows(reports.top_stations_per_year_month(prepared))) == ["2021-04", "2022-04"]

    prepared = prepare([{"gender": g, "tripduration": d} for g, d in ((None, "10"), ("", "20"), ("f", "7"))])
    assert dict(spark_rows(reports.avg_duration_by_gender(prepared))) == {None: 15.0, "f": 7.0}


def test_ties_nulls_and_midnight(spark):
    late = {"start_time": "2021-04-30 23:59:00", "end_time": "2021-05-01 00:20:00", "from_station_name": "X "}
    rows = [r for n in (None, "Z", "", "X") for r in _starts("2021-04-30", from_station_name=n)] + [late]
    top = sorted(spark_rows(reports.top3_stations_per_day(trips.prepare_trips(_raw(spark, rows)))), key=lambda r: r[3])
    assert [(r[1], r[2], r[3]) for r in top] == [(None, 2, 1), ("X", 1, 2), ("X ", 1, 3)]


def test_report_cube_matches_direct_reports(spark):
    rows = [{"from_station_name": s, "gender": g, "start_time": t, "tripduration": d}
            for s in ("A", "B", "") for g in ("m", "", None)
            for t in ("2021-04-30 08:00:00", "2021-05-02 09:00:00", "junk") for d in ("100", "1,200.5", "")]
    raw = _raw(spark, rows)
    from spokeline.plans.report_job import build_reports

    built = build_reports(spark, raw)
    prepared = trips.prepare_trips(raw)
    direct = {
        "avg_duration_per_day": reports.avg_duration_per_day(prepared),
        "trips_per_day": reports.trips_per_day(prepared),
        "popular_station_per_month": reports.popular_station_per_month(prepared),
        "top3_stations_per_day": reports.top3_stations_per_day(prepared),
        "avg_duration_by_gender": reports.avg_duration_by_gender(prepared),
    }
    for name, df in direct.items():
        assert_same_rows(spark_rows(built[name]), spark_rows(df))
