"""Plain-Python restatements of the package's rules, used as brute-force expectations."""

import csv
import json
import math
import re
from decimal import Decimal, InvalidOperation

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
TRIP_COLUMNS = [
    "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
    "from_station_name", "to_station_id", "to_station_name", "usertype", "gender", "birthyear",
]
INTEGER_FIELDS = {"trip_id", "bikeid", "from_station_id", "to_station_id", "birthyear"}


def strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def whole(v):
    """A JSON value as a 64-bit whole number, or None."""
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or not v.is_integer():
            return None
        v = int(v)
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, str):
        t = strip(v)
        if INTEGER.fullmatch(t):
            n = int(t)
            return n if LONG_MIN <= n <= LONG_MAX else None
        if DECIMAL.fullmatch(t):
            try:
                d = Decimal(t)
            except InvalidOperation:
                return None
            if d == d.to_integral_value() and LONG_MIN <= d <= LONG_MAX:
                return int(d)
    return None


def duration(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, str):
        t = strip(v.replace(",", ""))
        return float(t) if DECIMAL.fullmatch(t) else None
    return None


def decode(value):
    """(corrupt, 12 fields) for one message payload."""
    if value is None or len(value) == 0:
        return True, [None] * 12
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return True, [None] * 12
    if not isinstance(obj, dict):
        return True, [None] * 12
    out = []
    for c in TRIP_COLUMNS:
        v = obj.get(c)
        if isinstance(v, float) and math.isnan(v):
            v = None
        if c in INTEGER_FIELDS:
            out.append(whole(v))
        elif c == "tripduration":
            out.append(duration(v))
        else:
            out.append(v if v is None or isinstance(v, str) else json.dumps(v))
    return False, out


def csv_files(lines):
    """{file_name: [(line_no, line)]} from (file_name, line_no, line) rows."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    return {f: sorted(v) for f, v in files.items()}


def scan_csv(lines, columns):
    out = []
    for f, rows in csv_files(lines).items():
        header = next(csv.reader([rows[0][1]]))
        pos = {c: header.index(c) for c in columns}
        for n, line in rows[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            out.append((f, n, *[fields[pos[c]] if pos[c] < len(fields) else None for c in columns]))
    return out


def _long(n):
    return n if LONG_MIN <= n <= LONG_MAX else None


def truncated(v):
    """A number, or decimal text, truncated toward zero; None beyond 64 bits."""
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return _long(int(Decimal(str(v)).to_integral_value(rounding="ROUND_DOWN")))
    t = strip(v)
    if DECIMAL.fullmatch(t):
        return _long(int(Decimal(t).to_integral_value(rounding="ROUND_DOWN")))
    return None


def score(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    t = strip(v)
    if t == "NaN":
        return float("nan")
    return float(t) if DECIMAL.fullmatch(t) else None


def flat_record(el, metadata):
    info = el.get("info") or {}
    metrics = el.get("metrics") or {}
    md = metadata or {}
    return (el.get("id"), info.get("name"), truncated(info.get("age")), score(metrics.get("score")),
            metrics.get("level"), md.get("source"), md.get("generated_at"))
