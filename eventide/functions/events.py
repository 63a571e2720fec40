"""Column expressions for decoding raw activity payloads.

Producers send one flat JSON object per record with four fields, all
strings by convention. Real payloads are dirty: numbers instead of strings,
nested objects, missing fields, broken JSON and many time formats. These
expressions define exactly how each case is read; all are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four fields of a wire event, in the order producers write them.
EVENT_FIELDS = ("event_time", "user_id", "page_url", "event_type")

# The fields of an enriched feed record, in the order they are published.
FEED_FIELDS = EVENT_FIELDS + ("processing_time",)

# The event types producers are meant to send; anything else is unknown.
KNOWN_EVENT_TYPES = ("page_view", "click", "session_start", "session_end")

# Session boundary markers.
SESSION_START = "session_start"
SESSION_END = "session_end"
PAGE_VIEW = "page_view"

# Accepted event-time text: date, 'T', time, an optional fraction of one to
# six digits, then 'Z' or a +HH:MM / -HH:MM offset. Anything else is not a time.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


# A field that only the element added after a payload carries.
AFTER = "_after"


def string_schema(fields: tuple[str, ...]) -> T.StructType:
    """A struct of nullable strings, the fixed read schema of a payload."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])


def payload_text(value: Column) -> Column:
    """Decode a binary payload as UTF-8 text."""
    return value.cast("string")


def parse_object(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse text as a JSON object with string fields, flagging non-objects.

    A JSON string gives its text with escapes resolved; any other non-null
    JSON value gives its JSON text (``7`` gives ``'7'``); null or absent
    gives null. Numbers with a fraction or exponent give their shortest form.

    A JSON reader stops after the first value, whatever follows. So the text is
    read as the first element of an array with one more, which holds the text's
    hash: it is one object only if exactly these two come back. No payload can
    pretend to end early, since it can't hold its own hash. Select the result as
    a column of its own and read it with ``object_fields``: the parse then runs
    once per record, since Spark does not inline a costly expression that is used
    several times.
    """
    schema = T.ArrayType(string_schema(tuple(fields) + (AFTER,)))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(text).cast("string")
    after = F.concat(F.lit(f',{{"{AFTER}":"'), mark, F.lit('"}]'))
    return F.struct(F.from_json(F.concat(F.lit("["), text, after), schema, strict).alias("values"), mark.alias("mark"))


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` read one JSON object (``{}`` included)."""
    values = parsed.getField("values")
    first, last = F.get(values, F.lit(0)), F.get(values, F.lit(1))
    marked = last.getField(AFTER) == parsed.getField("mark")
    return F.coalesce((F.size(values) == 2) & first.isNotNull() & first.getField(AFTER).isNull() & marked, F.lit(False))


def object_fields(parsed: Column, fields: tuple[str, ...]) -> list[Column]:
    """The fields of a parsed object, all null when the text was not one."""
    ok = is_object(parsed)
    return [F.when(ok, F.get(parsed.getField("values"), F.lit(0)).getField(f)).alias(f) for f in fields]


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text with a zone into a timestamp (an instant).

    Only the form described by ``ISO_INSTANT_PATTERN`` is accepted; times
    without a zone, epoch numbers and junk give null, as do impossible dates.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as ``'15 minutes'`` or ``'12 hours'``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * scale * 1_000_000)


def epoch_seconds_between(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``.

    Fractions are dropped before subtracting, so 00.9 s to 01.1 s gives 1.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_wall_time(ts: Column) -> Column:
    """An instant as a zone-less UTC wall time (session time zone is UTC)."""
    return ts.cast("timestamp_ntz")
