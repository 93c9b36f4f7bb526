"""Fleet operators against plain counting, on made-up trips."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokeline.operators import fleet, forecast, trips
from spokeline.plans import trips as plans
from spokeline.schemas import TRIP_COLUMNS

_FIRST = datetime(2020, 1, 30, 20)


def _time(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def made(spark):
    """Made-up trips that overlap, repeat, tie and miss cells, as prepared trips and as plain rows."""
    pick, rows = random.Random(6), []
    for k in range(900):
        start = _FIRST + timedelta(seconds=60 * pick.randint(0, 6000))
        end = start + timedelta(seconds=60 * pick.choice([-5, 0, 1, 1, 30, 600, 3000]))
        cells = dict.fromkeys(TRIP_COLUMNS, "")
        cells.update(trip_id=str(k // 2), start_time=str(start), end_time=str(end), bikeid=pick.choice(["1", "2", "3", "", "x"]),
                     tripduration=pick.choice(["", "5.0", "7.0", "1,000.0", str(k)]), from_station_id=pick.choice(["10", "11", "12", ""]),
                     to_station_id=pick.choice(["10", "11", "13", None]), from_station_name=pick.choice(["A", "a", ""]),
                     to_station_name=pick.choice(["A", "B", None]))
        if pick.random() < 0.05:
            cells[pick.choice(["start_time", "end_time"])] = pick.choice(["junk", "", None, "2020-02-30 10:00:00"])
        rows.append(cells)
    rows += rows[:80]
    raw = spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    prepared = trips.prepare_trips(raw.repartition(3)).cache()
    return prepared, [r.asDict() for r in prepared.collect()]


def test_peak_equals_a_count_at_every_start(made):
    prepared, rows = made
    ridden = {(r["trip_id"], r["bikeid"], _time(r["start_time"]), _time(r["end_time"])) for r in rows}
    ridden = [(s, e) for _, _, s, e in ridden if s and e and e > s]
    want = {}
    for moment in sorted({s for s, _ in ridden}):
        n = sum(s <= moment < e for s, e in ridden)
        if n > want.get(moment.date(), (0,))[0]:
            want[moment.date()] = (n, moment)
    got = {r["start_date"]: (r["peak"], r["peak_time"]) for r in fleet.peak_bikes_in_use(prepared).collect()}
    assert got == want and len(want) > 3


def test_relocations_equal_a_walk_along_each_bike(made):
    prepared, rows = made
    fields = {(r["bikeid"], _time(r["start_time"]), _time(r["end_time"]), r["from_station_id"], r["to_station_id"]) for r in rows}
    ordered = sorted(x for x in fields if None not in x)
    want = [(b[0], a[4], b[3], a[2], b[1]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0] and a[4] != b[3]]
    got = sorted(tuple(r) for r in fleet.bike_relocations(prepared).collect())
    assert got == sorted(want) and len({x[4].month for x in got}) == 2


def test_route_times_are_recorded_values(made):
    prepared, rows = made
    routes = defaultdict(list)
    for r in rows:
        routes[r["from_station_name"], r["to_station_name"]].append(r["tripduration"])
    smallest = lambda values, share: next((v for v in values if 100 * sum(x <= v for x in values) >= share * len(values)), None)
    want = {}
    for route, durations in routes.items():
        known = sorted(d for d in durations if d is not None)
        want[route] = (len(durations), smallest(known, 50), smallest(known, 90))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fleet.route_trip_times(prepared).collect()}
    assert got == want
    (alone,) = fleet.route_trip_times(prepared.where("tripduration is null").limit(1)).collect()
    assert tuple(alone)[2:] == (1, None, None)


def test_plan_carries_the_nth_bike_to_the_nth_place(made):
    prepared, rows = made
    balance = defaultdict(Counter)
    for _, _, day, a, b in {(r["trip_id"], r["start_time"], r["start_date"], r["from_station_id"], r["to_station_id"]) for r in rows}:
        if None not in (day, a, b):
            balance[day][a] -= 1
            balance[day][b] += 1
    want = Counter()
    for day, stations in balance.items():
        line = lambda sign: [s for s, n in sorted(stations.items(), key=lambda x: (-abs(x[1]), x[0])) if n * sign > 0 for _ in range(abs(n))]
        want.update((day, a, b) for a, b in zip(line(1), line(-1), strict=True))
    got = {tuple(r)[:3]: r["bikes"] for r in fleet.rebalancing_plan(prepared).collect()}
    assert got == dict(want) and len(want) > 5


def test_estimates_look_back_only(spark):
    start, day = date(2020, 3, 2), timedelta(days=1)
    pick = random.Random(1)
    demand = {(s, start + k * day): pick.randint(1, 9) for s in (1, 2) for k in range(-60, 7) if pick.random() < 0.7}
    frame = spark.createDataFrame([(s, d, n) for (s, d), n in demand.items()], "from_station_id long, day date, n long")
    rows = forecast.week_estimates(frame, start, 2).collect()
    assert len(rows) == 3 * 2 * 7
    for r in rows:
        first = start - 7 * r["ahead"] * day
        past = [demand.get((r["from_station_id"], first - k * day), 0) for k in range(1, 29)]
        same = [demand.get((r["from_station_id"], r["day"] - 7 * k * day), 0) for k in range(1, 5)]
        system = [sum(demand.get((s, r["day"] - 7 * k * day), 0) for s in (1, 2) for k in range(1, 5)),
                  sum(demand.get((s, first - k * day), 0) for s in (1, 2) for k in range(1, 29))]
        assert first <= r["day"] < first + 7 * day
        assert r["mean"] == pytest.approx(sum(past) / 28) and r["last_week"] == pytest.approx(sum(past[:7]) / 7)
        assert r["same_weekday"] == pytest.approx(sum(same) / 4)
        assert r["scaled"] == pytest.approx(sum(past) / 28 * 7 * system[0] / system[1])


def test_forecast_of_the_last_week_ignores_that_week(spark):
    days = [date(2020, 1, 1) + timedelta(days=k) for k in range(80)]
    rows = [(s, d, 20 * s if d.weekday() < 5 else 2) for s in (1, 2) for d in days] + [(3, days[0], 4), (4, days[-1], 9)]
    demand = lambda rows: spark.createDataFrame(rows, "from_station_id long, day date, n long")
    got = forecast.station_demand_forecast(demand(rows)).collect()
    tested = {(r["from_station_id"], r["day"]): r for r in got if r["phase"] == "test"}
    assert len(tested) == 3 * 7 and len(got) == 3 * 7 + 4 * 7
    for (station, day), r in tested.items():
        assert r["actual"] == (0 if station == 3 else 20 * station if day.weekday() < 5 else 2)
        assert r["predicted"] == pytest.approx(r["actual"], abs=2.5)
    changed = [(s, d, n * (50 if d > days[-8] else 1)) for s, d, n in rows]
    again = {(r["from_station_id"], r["day"]): r["predicted"] for r in forecast.station_demand_forecast(demand(changed)).where("phase = 'test'").collect()}
    assert again == pytest.approx({k: r["predicted"] for k, r in tested.items()})
    assert forecast.station_demand_forecast(demand(rows[:0])).count() == 0
    assert forecast.station_demand_forecast(demand(rows[:3])).count() == 7


def test_forecast_beats_the_mean_on_held_out_days(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = plans.station_demand_forecast(spark, folder).cache()
    first = got.where("phase = 'test'").agg(F.min("day")).first()[0]
    past = plans.prepare_trips(spark, folder).where(F.datediff(F.lit(first), "start_date").between(1, 28))
    means = past.groupBy("from_station_id").agg((F.count("*") / 28).alias("mean"))
    errors = got.where("phase = 'test'").join(means, "from_station_id", "left").fillna(0.0, ["mean"])
    ours, theirs = errors.agg(F.sum(F.pow(F.col("predicted") - F.col("actual"), 2)), F.sum(F.pow(F.col("mean") - F.col("actual"), 2))).first()
    assert ours <= 1.05 * theirs
