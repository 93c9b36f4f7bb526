"""Readers, topics and consumers return every row, also on reruns."""

from spokeline.operators.messages import decode_messages
from spokeline.schemas import MESSAGE_SCHEMA


def test_a_payload_is_exactly_one_object(spark):
    # Made-up payloads, most of them deliberately broken.
    texts = ['{"trip_id":1}', '{"trip_id":1} junk', '{"trip_id":1}{"trip_id":2}', '{"trip_id":1}]', '{"trip_id":1},{"trip_id":2}', "5", "", None, '{"trip_id":NaN}']
    rows = [("t", 0, k, None, 0, None, None if x is None else bytearray(x.encode())) for k, x in enumerate(texts)]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset")
    assert [r["corrupt"] for r in decoded.collect()] == [False, True, True, True, True, True, True, True, False]
