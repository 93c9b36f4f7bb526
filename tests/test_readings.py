"""Outages and level histories against plain passes, on made-up sensor documents."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from spokeline.operators import readings
from spokeline.plans.document_etl import merge_level_history
from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA


def _documents(n, seed=3):
    """Made-up documents with ties, repeats, unreadable stamps and missing parts."""
    pick, rows, first = random.Random(seed), [], datetime(2020, 2, 27, 22)
    for k in range(n):
        stamp = first + timedelta(minutes=20 * pick.randint(0, 300))
        text = pick.choice([stamp.isoformat(), stamp.isoformat() + ".000000", stamp.isoformat(), "soon", None])
        metadata = pick.choice([(pick.choice(["api", " API\t", "other", None]), "1", text)] * 9 + [None])
        record = lambda: pick.choice([None, (pick.choice([1, 2, 3, None]), None, pick.choice([("1", pick.choice(["A", "a", "B", None])), None]))])
        records = pick.choice([None, [], [record() for _ in range(4)], [record() for _ in range(3)]])
        rows.append((f"d{k}", first + timedelta(minutes=pick.randint(0, 50)), metadata, records))
    return rows + rows[:20]


def _stamp(row):
    try:
        return datetime.fromisoformat(row[2][2])
    except (TypeError, ValueError):
        return None


def test_outages_are_the_hours_between_covered_ones(spark):
    rows = _documents(120)
    covered = {(r[2][0].strip().lower(), _stamp(r).replace(minute=0)) for r in rows if _stamp(r) and r[2][0]}
    want, hour = [], timedelta(hours=1)
    for source in {s for s, _ in covered}:
        hours = sorted(h for s, h in covered if s == source)
        want += [(source, a + hour, b - hour, (b - a) // hour - 1) for a, b in zip(hours, hours[1:]) if b - a > hour]
    got = readings.source_outages(spark.createDataFrame(rows, SENSOR_DOCUMENT_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and len(want) > 5


def _history(rows):
    best = {}
    for row in rows:
        for pos, record in enumerate(row[3] or []):
            if _stamp(row) and record and record[0] and record[2] and record[2][1]:
                rank = (-row[1].timestamp(), -pos, record[2][1].upper())
                key = (record[0], _stamp(row))
                best[key] = min(best.get(key, rank), rank)
    out = []
    for entity, of_entity in groupby(sorted(best), lambda k: k[0]):
        runs = [list(run) for _, run in groupby(of_entity, lambda k: best[k][2])]
        for run, following in zip(runs, [*runs[1:], None]):
            out.append((entity, best[run[0]][2], run[0][1], following and following[0][1], len(run)))
    return out


@pytest.mark.parametrize("order", [1, -1])
def test_history_does_not_depend_on_arrival(spark, scratch, order):
    rows = _documents(90)
    frames = [spark.createDataFrame(part, SENSOR_DOCUMENT_SCHEMA) for part in (rows[:40], rows[40:75], rows[75:], rows[20:50])]
    for docs in frames[::order]:
        got = merge_level_history(spark, scratch, docs)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[2])) == _history(rows)
    assert {r[3] is None for r in _history(rows)} == {True, False}
