"""Topic records built in tests."""

from __future__ import annotations

import datetime as dt

from eventide.sources.topic import TOPIC_DDL

T0 = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def records(spark, payloads, arrivals=None, partition: int = 0):
    """Topic records holding ``payloads`` (text, or None for a null value)."""
    rows = []
    for i, p in enumerate(payloads):
        arrival = arrivals[i] if arrivals else T0 + dt.timedelta(seconds=i)
        value = None if p is None else p.encode("utf-8")
        rows.append((None, value, "user_activity", partition, i, arrival, 0))
    return spark.createDataFrame(rows, TOPIC_DDL)
