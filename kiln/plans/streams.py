"""Streaming jobs over the log, console and text tables, each replayed to completion.

Every job reads its table as a stream, checkpoints and writes in the folder
``root`` and returns its output read back as a batch DataFrame.  A later call
with the same folder goes on where the last one stopped, with the input that is
new since; without ``root`` a job starts afresh below ``spark.checkpoint.dir``.  Aggregations run in update mode into a per-batch
changelog; the report rolls the latest rows up on read (exact distinct
users need that step, since streaming aggregations cannot count distinct).

Windowed jobs take ``allowed_lateness``: by default no event is ever
dropped and window state is kept; given a delay, a watermark lets Spark
drop the state of windows older than it (events later than the delay are
then ignored), which bounds state on an endless stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.logs import epoch_ms_to_time
from kiln.operators import logs as lg
from kiln.operators.carts import due_reminders, half_hours
from kiln.operators.joins import broadcast_if_small
from kiln.operators.sessions import sessionize
from kiln.operators.visitors import hourly_summaries, trailing_visitors
from kiln.plans.logs import LOG_EVENTS_SQL
from kiln.runtime import cut_lineage, run_dir
from kiln.sources.tables import read_table
from kiln.streaming import jobs
from kiln.streaming.cell_store import CellStore
from kiln.streaming.sinks import append_files, changelog, finish, read_latest
from kiln.streaming.sources import stream_folder, stream_table
from kiln.streaming.state import update_state

# Topic name the filtered purchase and cart messages are republished under.
RELAY_TOPIC = "filtered_log"
# Files that each trigger of the relay writes for the cell store.
RELAY_FILES = 8
QUIET_GAP = "30 minutes"
QUIET_GAP_SECONDS = 30 * 60
ANOMALY_LIMIT = 6


def _log_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    return stream_table(spark, data_folder, "log_records").select("log_partition", "log_offset", "arrival", "value")


def _event_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    return lg.valid_events(_log_stream(spark, data_folder))


def _aggregate(df: DataFrame, root: str, keys: list[str] | None, mode: str = "update") -> DataFrame:
    finish(changelog(df, f"{root}/changelog", f"{root}/checkpoint", output_mode=mode))
    return read_latest(df.sparkSession, f"{root}/changelog", keys)


def _append(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    finish(append_files(df, f"{root}/out", f"{root}/checkpoint", partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/out")


def stream_word_count(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Running word counts over text lines arriving as a stream; final state = batch count."""
    lines = stream_table(spark, data_folder, "corpus_lines").select("line")
    return _aggregate(jobs.word_counts(lines), root or run_dir(spark, "stream_word_count"), ["word"])


def run_clickstream(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Two chained streaming queries: filter raw messages to a relay topic, then store relayed events as cells.

    Stage 2 writes each batch's cells and its unparseable messages to
    replaceable per-batch folders, so both outputs are exactly-once.
    Returns the cell table, one row per row key.
    """
    relay = f"{root}/relay"
    kept = lg.relay_filter(raw).select(
        F.lit(RELAY_TOPIC).alias("topic"), "log_partition", "log_offset", "arrival", "value"
    )
    finish(append_files(kept, relay, f"{root}/checkpoint-relay"))
    relayed = stream_folder(spark, relay, kept.schema)
    spark.createDataFrame([], "row_key string, family string, qualifier string, value string").write.mode(
        "overwrite"
    ).parquet(f"{root}/cells/batch=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        jobs.relayed_event_cells(batch).write.mode("overwrite").parquet(f"{root}/cells/batch={batch_id}")
        lg.malformed_messages(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    query = relayed.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint-cells")
    finish(query.trigger(availableNow=True).start())
    return read_latest(spark, f"{root}/cells", ["row_key"])


def clickstream_job(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Raw log stream -> Buy/Shopping_Car relay -> one cell per action and millisecond."""
    return run_clickstream(spark, _log_stream(spark, data_folder), root or run_dir(spark, "clickstream"))


def cell_store_compact_job(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Stream purchases and carts into a cell store that is merged on the way, and report its cells per qualifier.

    The relay's files arrive one per batch, and every third batch is followed by a
    merge.  Replaced batches are removed after the last one, when nobody reads them.
    """
    root = root or run_dir(spark, "cell_store")
    kept = lg.relay_filter(_log_stream(spark, data_folder)).repartition(RELAY_FILES)
    finish(append_files(kept, f"{root}/relay", f"{root}/checkpoint-relay"))
    store = CellStore(spark, f"{root}/cells", "row_key STRING, family STRING, qualifier STRING, value STRING")

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(jobs.relayed_event_cells(batch), batch_id)
        if batch_id % 3 == 2:
            store.merge()

    relayed = stream_folder(spark, f"{root}/relay", kept.schema, max_files_per_trigger=1)
    finish(relayed.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint-cells").trigger(availableNow=True).start())
    store.merge()
    store.remove_replaced()
    event_ms = F.col("value").cast("long")
    return store.read().groupBy("qualifier").agg(
        F.count(F.lit(1)).alias("cells"), epoch_ms_to_time(F.min(event_ms)).alias("first_event"), epoch_ms_to_time(F.max(event_ms)).alias("last_event")
    )


def lowercase_store_job(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Console messages lowercased and stored as cells keyed by arrival millisecond and offset."""
    messages = stream_table(spark, data_folder, "typed_messages")
    return _aggregate(jobs.lowercase_cells(messages), root or run_dir(spark, "lowercase_store"), ["row_key"], mode="append")


def log_archive_stream(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Parsed messages archived as Parquet under one folder per event day; malformed ones quarantined."""
    root = root or run_dir(spark, "log_archive")
    raw = _log_stream(spark, data_folder)
    archived = lg.valid_events(raw).select(
        "log_partition", "log_offset", "event_time", "user_id", "ip", "region", "site", "action", "day"
    )
    finish(append_files(lg.malformed_messages(raw), f"{root}/quarantine", f"{root}/checkpoint-quarantine"))
    return _append(archived, root, partition_by=("day",))


def relay_in_batches(spark: SparkSession, landing: str, schema, root: str) -> DataFrame:
    """Forward messages landed in ``landing`` unchanged, one landed file per trigger, exactly once across restarts.

    Files rolled at a fixed number of messages (``roll_into_files``) cap the
    messages of each trigger at that number.
    """
    source = stream_folder(spark, landing, schema, max_files_per_trigger=1)
    return _append(source.select("log_partition", "log_offset", "value"), root)


def relay_in_lanes(spark: SparkSession, landing: str, lanes: int, schema, root: str) -> DataFrame:
    """``relay_in_batches`` for messages landed in ``lanes`` (see ``roll_into_files``), all forwarded side by side.

    Each lane is a stream with a checkpoint and a target folder of its own, so the
    cap on the messages of a trigger holds for each lane.
    """
    started = []
    for lane in range(lanes):
        # As a pattern, the folder of a lane without messages may be missing.
        source = stream_folder(spark, f"{landing}/[l]ane={lane}", schema, max_files_per_trigger=1)
        forwarded = source.select("log_partition", "log_offset", "value")
        started.append(append_files(forwarded, f"{root}/lane-{lane}/out", f"{root}/lane-{lane}/checkpoint"))
    for query in started:
        finish(query)
    outputs = [spark.read.schema(forwarded.schema).parquet(f"{root}/lane-{lane}/out") for lane in range(lanes)]
    return reduce(DataFrame.unionByName, outputs)


def log_fan_out(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Two consumers, each with its own checkpoint, both receive every message."""
    root = root or run_dir(spark, "log_fan_out")
    outs = []
    for consumer in ("archive", "monitor"):
        stream = _log_stream(spark, data_folder).select(F.lit(consumer).alias("consumer"), "log_partition", "log_offset")
        outs.append(_append(stream, f"{root}/{consumer}"))
    return outs[0].unionByName(outs[1])


def collector_merge(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """The web-log and console streams merged into one stream tagged by source."""
    web = _log_stream(spark, data_folder).select(
        F.lit("weblog").alias("source"), F.col("log_partition").alias("source_partition"),
        F.col("log_offset").alias("source_offset"), "arrival", "value",
    )
    console = stream_table(spark, data_folder, "typed_messages").select(
        F.lit("console").alias("source"), F.lit(0).alias("source_partition"),
        F.col("msg_offset").alias("source_offset"), "arrival", "value",
    )
    return _append(web.unionByName(console), root or run_dir(spark, "collector_merge"))


def action_counts_tumbling(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Events and distinct users per action in ten-minute event-time windows."""
    per_user = jobs.window_user_counts(_event_stream(spark, data_folder), "10 minutes", ("action",), allowed_lateness)
    latest = _aggregate(per_user, root or run_dir(spark, "action_counts_tumbling"), ["window_start", "window_end", "action", "user_id"])
    return latest.groupBy("window_start", "window_end", "action").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("users")
    )


def action_moving_counts(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Hour-long event counts per action, advancing every ten minutes."""
    counts = jobs.window_counts(_event_stream(spark, data_folder), "60 minutes", "10 minutes", ("action",), allowed_lateness)
    latest = _aggregate(counts, root or run_dir(spark, "action_moving_counts"), ["window_start", "window_end", "action"])
    return latest.select("window_start", "window_end", "action", "events", (F.col("events") / 60.0).alias("per_minute"))


def archive_events(spark: SparkSession, data_folder: str, root: str) -> DataFrame:
    """Stream valid events into a day-partitioned Parquet archive (exactly once) and return the archive."""
    events = lg.valid_events(_log_stream(spark, data_folder)).select("log_partition", "log_offset", "event_time", "user_id", "action", "day")
    return _append(events, root, partition_by=("day",))


def _sessions(spark: SparkSession, data_folder: str, root: str) -> DataFrame:
    archived = archive_events(spark, data_folder, root)
    buys = F.when(F.col("action") == "Buy", 1).otherwise(0)
    return sessionize(archived, "user_id", "event_time", QUIET_GAP_SECONDS, {"buys": buys})


def user_sessions(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Per user, sessions separated by more than 30 minutes without events.

    The stream lands parsed events in an archive with bounded state; the
    sessions are then cut from the archive, so late events of any age still
    join the right session and a very active user is not one task.  For a
    live view, ``jobs.sessions`` is the session-window streaming operator.
    """
    return _sessions(spark, data_folder, root or run_dir(spark, "user_sessions"))


def user_quiet_alerts(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """An alert 30 minutes after a user's last event of a session, once the stream has reached that time.

    A session ends exactly where an alert is due, so alerts are the sessions
    whose end is at or before the greatest event time seen.  For a live
    stream, ``kiln.streaming.timers.quiet_alerts`` raises the same alerts
    from per-user event-time timers.
    """
    # Sessions feed both the alerts and their horizon: materialise them once.
    s = cut_lineage(_sessions(spark, data_folder, root or run_dir(spark, "user_quiet_alerts")))
    gap = F.expr(f"INTERVAL {QUIET_GAP}")
    horizon = s.agg(F.max(F.col("session_end") - gap).alias("_horizon"))
    # ``horizon`` is a one-row aggregate.
    return s.join(F.broadcast(horizon), F.col("session_end") <= F.col("_horizon")).select(
        "user_id", (F.col("session_end") - gap).alias("last_event"), F.col("session_end").alias("alert_time"), "events"
    )


def user_running_totals(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Per-user running events, carts, buys and activity span, kept as streaming state."""
    return _aggregate(jobs.running_totals(_event_stream(spark, data_folder)), root or run_dir(spark, "user_running_totals"), ["user_id"])


def late_event_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Per-minute counts with a five-minute watermark over arrival order, late events dropped.

    The result depends on the order messages arrive in, so it is computed
    from the arrival times recorded with each message rather than from how a
    replay happens to batch them; ``jobs.late_dropping_counts`` is the
    streaming operator with the same rule.
    """
    messages = read_table(spark, data_folder, "log_records").select("log_partition", "log_offset", "arrival", "value")
    return lg.late_dropping_counts_exact(lg.valid_events(messages, extra=("arrival",)))


def arrival_rate_per_second(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Messages received per second of arrival time."""
    counts = jobs.arrival_counts(_log_stream(spark, data_folder), allowed_lateness)
    return _aggregate(counts, root or run_dir(spark, "arrival_rate"), ["second"])


def hourly_pv_uv(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Page views and unique visitors per event-time hour."""
    views = _event_stream(spark, data_folder).where(F.col("action") == "View")
    latest = _aggregate(jobs.window_user_counts(views, "1 hour", (), allowed_lateness), root or run_dir(spark, "hourly_pv_uv"), ["window_start", "window_end", "user_id"])
    return latest.groupBy(F.col("window_start").alias("hour_start")).agg(
        F.sum("events").alias("page_views"), F.count(F.lit(1)).alias("visitors")
    )


def hourly_uv_approx(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Page views and approximate unique visitors per event-time hour (HyperLogLog++)."""
    latest = _aggregate(jobs.window_views_approx(_event_stream(spark, data_folder), "1 hour", allowed_lateness), root or run_dir(spark, "hourly_uv_approx"), ["window_start", "window_end"])
    return latest.select(F.col("window_start").alias("hour_start"), "page_views", "visitors_approx")


def visitor_span_counts(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """For each hour with page views, about how many different users came in the day and in the week that end with it.

    The stream keeps one summary per hour, which a late message changes alone.
    """
    views = _event_stream(spark, data_folder).where(F.col("action") == "View")
    summaries = _aggregate(hourly_summaries(views), root or run_dir(spark, "visitor_spans"), ["hour_start"])
    return trailing_visitors(cut_lineage(summaries), {"visitors_day": 24, "visitors_week": 168})


def count_moves(stored: tuple | None, messages) -> tuple | None:
    """A user's region, how often it changed, and the event time in milliseconds of the last change."""
    region, moves, last_move = stored or (None, 0, None)
    for message in messages:
        if region is not None and message.region != region:
            moves, last_move = moves + 1, message.event_ms
        region = message.region
    return region, moves, last_move


def caller_stream_state(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """How often each user changed region, kept by a function over stored state as the log arrives."""
    known = broadcast_if_small(read_table(spark, data_folder, "province_areas").select("region").distinct())
    events = lg.valid_events(_log_stream(spark, data_folder), extra=("arrival",)).join(known, "region", "left_semi")
    # As a number, the arrival needs no conversion between time zones for each user.
    messages = events.select("user_id", "region", "event_ms", F.unix_micros("arrival").alias("arrival"), "log_partition", "log_offset")
    moves = update_state(messages, "user_id", ["arrival", "log_partition", "log_offset"], "region string, moves long, last_move_ms long", count_moves)
    latest = _aggregate(moves, root or run_dir(spark, "caller_stream_state"), ["user_id"])
    return latest.select("user_id", "region", "moves", epoch_ms_to_time(F.col("last_move_ms")).alias("last_move"))


def user_traffic_anomaly(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Users with more than six events in one minute of event time."""
    per_user = jobs.window_user_counts(_event_stream(spark, data_folder), "1 minute", (), allowed_lateness)
    latest = _aggregate(per_user, root or run_dir(spark, "user_traffic_anomaly"), ["window_start", "window_end", "user_id"])
    return latest.where(F.col("events") > ANOMALY_LIMIT).select("window_start", "user_id", "events")


def cart_then_buy(spark: SparkSession, data_folder: str, allowed_lateness: str | None = None, root: str | None = None) -> DataFrame:
    """Purchases joined to the same user's cart events in the 30 minutes before, across two streams.

    Without ``allowed_lateness`` both sides are kept in state for good, so
    no pair is ever missed; with it, state older than the watermarks is
    dropped and pairs later than that are not formed.
    """
    carts = _event_stream(spark, data_folder).where(F.col("action") == "Shopping_Car")
    buys = _event_stream(spark, data_folder).where(F.col("action") == "Buy")
    pairs = jobs.cart_buy_pairs(carts, buys, 30, allowed_lateness)
    return _append(pairs, root or run_dir(spark, "cart_then_buy"))


def log_counts_to_database(spark: SparkSession, data_folder: str, url: str | None = None, root: str | None = None) -> DataFrame:
    """Streaming per-day action counts written to a relational table, each batch tagged with its id.

    A replayed batch first deletes the rows an earlier attempt wrote, so the
    table never holds a batch twice; the current count of a (day, action) is
    its row from the latest batch.  Without ``url`` an embedded in-memory
    database of this process is used.
    """
    from kiln.sinks.jdbc import EMBEDDED_DRIVER, embedded_database_url, write_batch_tagged

    props = dict(EMBEDDED_DRIVER) if url is None else {}
    url = url or embedded_database_url(spark, "counts")
    counts = _event_stream(spark, data_folder).groupBy("day", "action").agg(F.count(F.lit(1)).alias("events"))
    root = root or run_dir(spark, "log_counts_to_database")
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch_tagged(batch, batch_id, url, "DAILY_ACTION_COUNTS", props))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    rows = spark.read.jdbc(url, "DAILY_ACTION_COUNTS", properties=props).toDF("day", "action", "events", "batch_id")
    latest = F.max_by(F.col("events"), F.col("batch_id"))
    return rows.groupBy("day", "action").agg(latest.alias("events"))


def log_region_enrich(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Each streamed valid event with the sales area of its region (null when unknown)."""
    areas = read_table(spark, data_folder, "province_areas")
    enriched = jobs.with_region_area(_event_stream(spark, data_folder), areas).select(
        "log_partition", "log_offset", "event_time", "user_id", "action", "region", "area"
    )
    return _append(enriched, root or run_dir(spark, "log_region_enrich"))

def daily_action_report_stream(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """The daily action report by the same SQL over the log read as a stream (equal to the batch report)."""
    from kiln.runtime import unique_name
    from kiln.streaming.sql import daily_actions_over_stream

    return daily_actions_over_stream(
        spark, _event_stream(spark, data_folder), root or run_dir(spark, "daily_action_report_stream"), unique_name("log_events")
    ).select("day", "action", F.col("events").cast("long").alias("events"), F.col("users").cast("long").alias("users"))


# How far behind the greatest event time the timer watermark trails; events later than this are dropped.
TIMER_WATERMARK_DELAY = "6 hours"


def user_quiet_alerts_timers(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Quiet-user alerts raised by per-user event-time timers as the log streams in.

    A timer fires once the watermark (greatest event time minus six hours)
    passes a user's last event plus 30 minutes; events more than six hours
    behind the greatest event time are dropped.
    """
    from kiln.streaming.timers import quiet_alerts

    events = _event_stream(spark, data_folder).select("user_id", "event_time")
    alerts = quiet_alerts(events, QUIET_GAP_SECONDS // 60, TIMER_WATERMARK_DELAY)
    return _append(alerts, root or run_dir(spark, "user_quiet_alerts_timers"))


def abandoned_cart_alerts(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Reminders of carts that no purchase followed within 30 minutes, kept current as the log streams in.

    ``current_cart_reminders`` gives them at any time while the stream runs.  No event
    is too late: a purchase that arrives days later still withdraws its reminder.
    """
    root = root or run_dir(spark, "abandoned_cart_alerts")
    finish(changelog(half_hours(_event_stream(spark, data_folder)), f"{root}/changelog", f"{root}/checkpoint"))
    return current_cart_reminders(spark, root)


def current_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    """The reminders due by now of a run of ``abandoned_cart_alerts`` in the folder ``root``, which may still go on."""
    return due_reminders(read_latest(spark, f"{root}/changelog", ["user_id", "half_hour"]))


STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines) GROUP BY word
"""

CLICKSTREAM_JOB_SQL = LOG_EVENTS_SQL + """
SELECT DISTINCT action || '_' || string_split(value, chr(9))[4] AS row_key, 'cf' AS family, action AS qualifier,
       string_split(value, chr(9))[4] AS value
FROM ev WHERE contains(value, 'Buy') OR contains(value, 'Shopping_Car')
"""

LOG_ARCHIVE_STREAM_SQL = LOG_EVENTS_SQL + """
SELECT log_partition, log_offset, event_time, user_id, ip, region, site, action, day FROM ev
"""

LOG_RELAY_STREAM_SQL = "SELECT log_partition, log_offset, value FROM log_records"

LOG_FAN_OUT_SQL = """
SELECT 'archive' AS consumer, log_partition, log_offset FROM log_records
UNION ALL SELECT 'monitor', log_partition, log_offset FROM log_records
"""

COLLECTOR_MERGE_SQL = """
SELECT 'weblog' AS source, log_partition AS source_partition, log_offset AS source_offset, arrival, value FROM log_records
UNION ALL SELECT 'console', 0, msg_offset, arrival, value FROM typed_messages
"""

ACTION_COUNTS_TUMBLING_SQL = LOG_EVENTS_SQL + """
SELECT make_timestamp((event_ms // 600000) * 600000000) AS window_start,
       make_timestamp((event_ms // 600000 + 1) * 600000000) AS window_end,
       action, count(*) AS events, count(DISTINCT user_id) AS users
FROM ev GROUP BY event_ms // 600000, action
"""

ACTION_MOVING_COUNTS_SQL = LOG_EVENTS_SQL + """
, spread AS (SELECT (event_ms // 600000 - k) * 600000 AS s, action FROM ev, range(0, 6) AS r(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end, action,
       count(*) AS events, count(*) / 60.0 AS per_minute
FROM spread GROUP BY s, action
"""

_SESSIONS_SQL = LOG_EVENTS_SQL + """
, gaps AS (
  SELECT user_id, event_time, action,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 30 MINUTE
              THEN 0 ELSE 1 END AS starts
  FROM ev
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps
), sessions AS (
  SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
         count(*) AS events, count(*) FILTER (WHERE action = 'Buy') AS buys
  FROM numbered GROUP BY user_id, sid
)
"""

USER_SESSIONS_SQL = _SESSIONS_SQL + "SELECT * FROM sessions"

USER_QUIET_ALERTS_SQL = _SESSIONS_SQL + """
SELECT user_id, session_end - INTERVAL 30 MINUTE AS last_event, session_end AS alert_time, events FROM sessions
WHERE session_end <= (SELECT max(event_time) FROM ev)
"""

USER_RUNNING_TOTALS_SQL = LOG_EVENTS_SQL + """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE action = 'Shopping_Car') AS carts,
       count(*) FILTER (WHERE action = 'Buy') AS buys, min(event_time) AS first_event, max(event_time) AS last_event
FROM ev GROUP BY user_id
"""

LATE_EVENT_COUNTS_SQL = LOG_EVENTS_SQL + """
, per_arrival AS (SELECT arrival, max(event_ms) AS m FROM ev GROUP BY arrival)
, marks AS (
  SELECT arrival, max(m) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000 AS wm
  FROM per_arrival
), counted AS (
  SELECT (e.event_ms // 60000) * 60000 AS s FROM ev e JOIN marks USING (arrival)
  WHERE marks.wm IS NULL OR (e.event_ms // 60000) * 60000 + 60000 > marks.wm
)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end, count(*) AS events
FROM counted WHERE s + 60000 <= (SELECT max(event_ms) - 300000 FROM ev) GROUP BY s
"""

ARRIVAL_RATE_PER_SECOND_SQL = """
SELECT make_timestamp((epoch_us(arrival) // 1000000) * 1000000) AS second, count(*) AS messages
FROM log_records GROUP BY epoch_us(arrival) // 1000000
"""

HOURLY_PV_UV_SQL = LOG_EVENTS_SQL + """
SELECT make_timestamp((event_ms // 3600000) * 3600000000) AS hour_start, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM ev WHERE action = 'View' GROUP BY event_ms // 3600000
"""

USER_TRAFFIC_ANOMALY_SQL = LOG_EVENTS_SQL + """
SELECT make_timestamp((event_ms // 60000) * 60000000) AS window_start, user_id, count(*) AS events
FROM ev GROUP BY event_ms // 60000, user_id HAVING count(*) > 6
"""

CART_THEN_BUY_SQL = LOG_EVENTS_SQL + """
SELECT b.user_id, c.log_partition AS cart_partition, c.log_offset AS cart_offset, c.event_time AS cart_time,
       b.log_partition AS buy_partition, b.log_offset AS buy_offset, b.event_time AS buy_time
FROM ev b JOIN ev c ON c.user_id = b.user_id AND c.action = 'Shopping_Car'
  AND c.event_time BETWEEN b.event_time - INTERVAL 30 MINUTE AND b.event_time
WHERE b.action = 'Buy'
"""

LOG_REGION_ENRICH_SQL = LOG_EVENTS_SQL + """
SELECT e.log_partition, e.log_offset, e.event_time, e.user_id, e.action, e.region, a.area
FROM ev e LEFT JOIN province_areas a ON a.region = e.region
"""

LOG_COUNTS_TO_DATABASE_SQL = LOG_EVENTS_SQL + """
SELECT day, action, count(*) AS events FROM ev GROUP BY day, action
"""


DAILY_ACTION_REPORT_STREAM_SQL = LOG_EVENTS_SQL + """
SELECT day, action, count(*) AS events, count(DISTINCT user_id) AS users FROM ev GROUP BY day, action
"""

CALLER_STREAM_STATE_SQL = LOG_EVENTS_SQL + """
, known AS (
  SELECT user_id, region, event_time, row_number() OVER (PARTITION BY user_id ORDER BY arrival, log_partition, log_offset) AS n,
         lag(region) OVER (PARTITION BY user_id ORDER BY arrival, log_partition, log_offset) AS before
  FROM ev SEMI JOIN province_areas USING (region)
)
SELECT user_id, arg_max(region, n) AS region, count(*) FILTER (WHERE before <> region) AS moves,
       arg_max(event_time, n) FILTER (WHERE before <> region) AS last_move
FROM known GROUP BY user_id
"""

CELL_STORE_COMPACT_SQL = f"""
SELECT qualifier, count(*) AS cells, make_timestamp(min(CAST(value AS BIGINT)) * 1000) AS first_event,
       make_timestamp(max(CAST(value AS BIGINT)) * 1000) AS last_event
FROM ({CLICKSTREAM_JOB_SQL}) GROUP BY qualifier
"""

ABANDONED_CART_SQL = LOG_EVENTS_SQL + """
, carts AS (SELECT DISTINCT user_id, event_ms AS at FROM ev WHERE action = 'Shopping_Car')
, stops AS (SELECT user_id, event_ms, action FROM ev WHERE action IN ('Buy', 'Shopping_Car'))
, due AS (
  SELECT c.user_id, c.at FROM carts c ANTI JOIN stops s ON s.user_id = c.user_id AND s.event_ms <= c.at + 1800000
    AND (s.event_ms > c.at OR (s.event_ms = c.at AND s.action = 'Buy'))
  WHERE c.at + 1800000 <= (SELECT max(event_ms) FROM ev)
), bought AS (
  SELECT d.user_id, d.at, max(s.event_ms) AS before
  FROM due d LEFT JOIN stops s ON s.user_id = d.user_id AND s.action = 'Buy' AND s.event_ms < d.at GROUP BY ALL
)
SELECT b.user_id, make_timestamp(b.at * 1000) AS cart_time, make_timestamp((b.at + 1800000) * 1000) AS remind_time, count(*) AS carts
FROM bought b JOIN stops s ON s.user_id = b.user_id AND s.action = 'Shopping_Car' AND s.event_ms <= b.at
  AND (b.before IS NULL OR s.event_ms > b.before)
GROUP BY b.user_id, b.at
"""
