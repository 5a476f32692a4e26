"""Fields of the seven-field website log line and event-time calendar helpers.

A line is ``ip, region, local_time, epoch_ms, user_id, site, action``
separated by tabs.  Event time is the epoch field as a UTC instant; days and
hours are reported on the UTC+8 wall clock.  Calendar values are computed
from the epoch number, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.casts import unsigned_long19

# The twelve action names a valid log line may end with (exact, case-sensitive).
LOG_ACTIONS = (
    "Register", "Login", "View", "Click", "Double_Click", "Buy",
    "Shopping_Car", "Add", "Edit", "Delete", "Comment", "Logout",
)
# A line with seven fields, two numbers and a known action; the second form only has numbers that surely fit a BIGINT.
VALID_LINE, LINE_IN_RANGE = (
    rf"^(?:[^\t]*\t){{3}}{number}\t{number}\t[^\t]*\t(?:{'|'.join(LOG_ACTIONS)})\z" for number in ("[0-9]{1,19}", "(?:[0-9]{1,18}|[0-8][0-9]{18})")
)
FIELD_NAMES = ("ip", "region", "local_time", "epoch_ms", "user_id", "site", "action")
UTC8_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Largest epoch in milliseconds whose microseconds still fit a BIGINT timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def log_fields(value: Column) -> Column:
    """All tab-separated fields of a line, empty fields kept."""
    return F.split(value, "\t", -1)


def epoch_ms_to_time(ms: Column) -> Column:
    """The UTC instant of an epoch in milliseconds (null if it cannot be a timestamp)."""
    return F.when(F.abs(ms) <= MAX_TIMESTAMP_MS, F.timestamp_millis(ms))


def utc8_day(ms: Column) -> Column:
    """Calendar date at UTC+8 of an epoch in milliseconds."""
    days = F.floor((ms + UTC8_OFFSET_MS) / DAY_MS)
    return F.when(F.abs(ms) <= MAX_TIMESTAMP_MS, F.date_from_unix_date(days.cast("int")))


def utc8_hour(ms: Column) -> Column:
    """Hour of day 0-23 at UTC+8 of an epoch in milliseconds."""
    # The remainder first: adding the offset to the largest epochs would overflow.
    return F.pmod(F.floor((F.pmod(ms, F.lit(DAY_MS)) + UTC8_OFFSET_MS) / HOUR_MS), F.lit(24)).cast("int")


def parsed_log_columns(value: Column) -> dict[str, Column]:
    """Typed fields of a log line plus ``valid``.

    Valid means exactly seven fields, epoch and user id of 1-19 ASCII digits
    within BIGINT, and an action that is exactly one of ``LOG_ACTIONS``.
    """
    fields = log_fields(value)
    epoch_ms = unsigned_long19(F.get(fields, 3))
    user_id = unsigned_long19(F.get(fields, 4))
    # One look at the whole line settles nearly all of them: a filter splits the line anew for each field that it names.
    valid = value.rlike(LINE_IN_RANGE) | (value.rlike(VALID_LINE) & epoch_ms.isNotNull() & user_id.isNotNull())
    return {
        "ip": F.get(fields, 0),
        "region": F.get(fields, 1),
        "local_time": F.get(fields, 2),
        "event_ms": epoch_ms,
        "event_time": epoch_ms_to_time(epoch_ms),
        "user_id": user_id,
        "site": F.get(fields, 5),
        "action": F.get(fields, 6),
        "valid": F.coalesce(valid, F.lit(False)),
    }
