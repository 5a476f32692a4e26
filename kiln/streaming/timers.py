"""Event-time timers: alert when a user goes quiet.

A session window ends a fixed time after a user's last event, and a stream in
append mode emits it when the watermark passes that end: a timer for every user,
kept in Spark's own state.  Late events join or split off the session they
belong to, as long as the watermark allows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quiet_alerts(events: DataFrame, gap_minutes: int = 30, watermark_delay: str = "0 seconds") -> DataFrame:
    """Alerts (user_id, last_event, alert_time, events) once a user is silent for ``gap_minutes``.

    Events later than ``watermark_delay`` behind the greatest event time
    seen are dropped by the watermark.
    """
    # Windows exclude their end, but an event just at the end of the gap still belongs to the session.
    quiet = F.session_window("event_time", f"{gap_minutes} minutes 1 microsecond")
    alert_time = F.col("quiet.end") - F.expr("INTERVAL 1 MICROSECOND")
    return events.withWatermark("event_time", watermark_delay).groupBy("user_id", quiet.alias("quiet")).agg(F.count(F.lit(1)).alias("events")).select(
        "user_id", (alert_time - F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("last_event"), alert_time.alias("alert_time"), "events"
    )
