"""The command-line jobs, run against the test session."""

import os

from spokeline.cli import build_parser, run

HEADER = "trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,to_station_id,to_station_name,usertype,gender,birthyear"


def test_parser_defaults():
    args = build_parser().parse_args(["consume", "/x", "--topics-dir", "/t"])
    assert (args.topic, args.group, args.print_rows) == ("Topic1", "group1", 20)


def test_reports_and_ingest(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/t.csv", "w") as f:
        f.write(HEADER + "\n1,2019-10-01 08:00:00,,5,600.0,1,A,2,B,Subscriber,Male,1980\n")
    out = run(spark, ["reports", f"{scratch}/in", f"{scratch}/out"])
    assert {r["report"] for r in out.collect()} == {
        "avg_duration_per_day", "trips_per_day", "popular_station_per_month", "top3_stations_per_day",
        "avg_duration_by_gender"}
    counts = run(spark, ["ingest", f"{scratch}/in", f"{scratch}/rejects", "--topics-dir", f"{scratch}/topics"])
    assert counts == {"total_sent": 1, "errors": 0}
    got = run(spark, ["consume", f"{scratch}/group", "--topics-dir", f"{scratch}/topics", "--print-rows", "0"])
    assert got.count() == 1
    landed = run(spark, ["land-topics", f"{scratch}/table", f"{scratch}/land-state", "--topics-dir", f"{scratch}/topics"])
    assert landed.count() == 2
