"""Encoding and decoding enriched feed records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.operators.feed import add_processing_time, decode_feed, encode_feed
from eventide.plans.common import events

DDL = "event_time timestamp, user_id string, page_url string, event_type string"


def test_record_format(spark):
    ev = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 10, 15, 32, 123000), "u", None, "click"), (None, None, None, None)], DDL
    )
    stamped = add_processing_time(ev, F.lit("2024-03-11T00:00:00Z").cast("timestamp"))
    values = [r.value for r in encode_feed(stamped).collect()]
    assert values[0] == (
        '{"event_time":"2024-03-04T10:15:32.123000Z","user_id":"u","event_type":"click",'
        '"processing_time":"2024-03-11T00:00:00.000000Z"}'
    )
    assert json.loads(values[1]) == {"processing_time": "2024-03-11T00:00:00.000000Z"}


def test_round_trip_keeps_values(spark, odd):
    ev = events(spark, odd).select("event_time", "user_id", "page_url", "event_type")
    stamped = add_processing_time(ev, F.lit("2024-03-11T00:00:00.5Z").cast("timestamp"))
    back = decode_feed(encode_feed(stamped))
    assert back.exceptAll(stamped).count() == 0 and stamped.exceptAll(back).count() == 0


def test_special_text_round_trip(spark):
    # made-up values with quotes, control characters and non-ASCII text
    ev = spark.createDataFrame([(None, 'a"b\\c\n\t', "/товары/новые?x=1&y=​", "viewé")], DDL)
    back = decode_feed(encode_feed(add_processing_time(ev, F.lit(None).cast("timestamp"))))
    assert tuple(back.first())[:4] == tuple(ev.first())
