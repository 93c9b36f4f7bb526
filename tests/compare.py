"""Order-insensitive comparison of DataFrames with expected rows."""

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected):
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def duckdb_rows(data_dir, tables, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_plain(v) for v in r))
    return out


def _plain(v):
    from datetime import datetime

    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v
