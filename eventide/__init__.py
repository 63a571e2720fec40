"""eventide: user-activity analytics on Spark.

One set of DataFrame operators serves stored tables and live streams alike:
ingest and validate raw JSON click events, count page views in tumbling
windows, count or estimate active users in sliding windows, cut sessions,
and keep keyed result tables, a date-partitioned event lake and an enriched
event feed up to date.

Layout:

- ``functions``: column expressions (payload decoding, time parsing).
- ``sources``: readers for the raw topic, the lake and stored tables.
- ``operators``: ``DataFrame -> DataFrame`` transforms.
- ``plans``: batch jobs over a folder of tables, one per report or result.
- ``streaming``: Structured Streaming jobs, sinks and the fan-out app.
"""

__version__ = "0.1.0"
