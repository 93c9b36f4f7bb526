"""Streaming jobs on the file transport, driven to completion with availableNow triggers."""

import glob
import json
import os
import time

import pandas as pd

from spokeline.operators.messages import keyed_messages

SCHEMA = ("trip_id bigint, start_time string, end_time string, bikeid bigint, tripduration double, "
          "from_station_id bigint, from_station_name string, to_station_id bigint, to_station_name string, "
          "usertype string, gender string, birthyear bigint")


def _trips(spark, ids):
    return spark.createDataFrame([(i, "2019-10-01 08:00:00", "", 1, 60.0, 1, "A", 2, "B", "Subscriber", "", None)
                                  for i in ids], SCHEMA)


def test_scheduled_document_etl(spark, scratch):
    from datetime import datetime

    from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA
    from spokeline.streaming.documents import schedule_document_etl

    docs = spark.createDataFrame([("a", datetime(2024, 1, 1), ("s", "1", "g"), [(1, ("x", "1"), ("1", "A"))])],
                                 SENSOR_DOCUMENT_SCHEMA)
    docs.write.parquet(f"{scratch}/landing")
    q = schedule_document_etl(spark, f"{scratch}/landing", f"{scratch}/flat", f"{scratch}/state", every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(f"{scratch}/flat").count() == 1
