"""Long-run shares of stations against the solution of their linear equations."""

import random

import numpy as np
import pytest

from spokeline.operators.drift import station_drift

_SCHEMA = "from_station_id long, to_station_id long"


def _solved(trips, ride):
    trips = [t for t in trips if None not in t]
    stations = sorted({s for t in trips for s in t})
    step = np.zeros((len(stations), len(stations)))
    for a, b in trips:
        step[stations.index(a), stations.index(b)] += 1
    leaving = step.sum(axis=1, keepdims=True)
    step = np.where(leaving > 0, step / np.maximum(leaving, 1), 1 / len(stations))
    step = ride * step + (1 - ride) / len(stations)
    equations = np.vstack([step.T - np.eye(len(stations)), np.ones(len(stations))])
    return dict(zip(stations, np.linalg.lstsq(equations, np.eye(len(stations) + 1)[-1], rcond=None)[0], strict=True))


@pytest.mark.parametrize("ride", [0.85, 0.0])
def test_shares_solve_the_equations(spark, ride):
    # Made-up trips: a hot station, round trips, stations that none leaves (90) or none reaches (91), missing ids.
    pick = random.Random(2)
    trips = [(pick.choice([1, 1, 1, 2, 3, 4, 5]), pick.choice([1, 1, 2, 3, 4, 5, 6, 90])) for _ in range(300)]
    trips += [(91, 2), (7, 8), (8, 1), (None, 1), (92, None), (6, 6)]
    want = _solved(trips, ride)
    got = {r["station_id"]: r["share"] for r in station_drift(spark.createDataFrame(trips, _SCHEMA), ride).collect()}
    assert got == pytest.approx(want, rel=1e-4) and 92 not in got
    assert sum(got.values()) == pytest.approx(1)
    assert min(got.values()) >= (1 - ride) / len(got) * (1 - 1e-9)


def test_without_trips_there_are_no_shares(spark):
    assert station_drift(spark.createDataFrame([(None, 1)], _SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        station_drift(spark.createDataFrame([(2, 1)], _SCHEMA), ride=1.0)
