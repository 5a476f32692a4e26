"""Batch clickstream reports over the raw log messages of ``log_records``.

A message is valid when its line has exactly seven tab-separated fields,
numeric epoch and user id, and a known action.  Redelivered messages count
once per delivery.  Days and hours are taken at UTC+8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import logs as lg
from kiln.operators.analytics import period_over_period
from kiln.operators.joins import broadcast_if_small
from kiln.runtime import run_dir
from kiln.sources.tables import read_table
from kiln.sources.text import split_key_value

# The user user_log_lookup returns, compared as an exact 64-bit integer.
LOOKUP_USER_ID = 7385912606247310221
# Events-table types rendered as log actions; other types produce no line.
EVENT_TYPE_ACTIONS = {"purchase": "Buy", "click": "Shopping_Car", "view": "View", "signup": "Register", "error": "Logout"}
RENDERED_SITE = "shop.example"


def messages(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "log_records").select("log_partition", "log_offset", "arrival", "value")


def events(spark: SparkSession, data_folder: str) -> DataFrame:
    return lg.valid_events(messages(spark, data_folder))


def log_parse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Valid messages as typed fields; malformed ones are written to a quarantine folder."""
    raw = messages(spark, data_folder)
    lg.malformed_messages(raw).write.parquet(f"{run_dir(spark, 'log_quarantine')}/malformed")
    return lg.valid_events(raw).select(*lg.EVENT_COLUMNS)


def log_action_filter(spark: SparkSession, data_folder: str) -> DataFrame:
    """Messages whose line contains Buy or Shopping_Car, unchanged."""
    return lg.relay_filter(messages(spark, data_folder)).select("log_partition", "log_offset", "value")


def log_key_value_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each non-null line as key (before the first tab) and rest (after it)."""
    raw = messages(spark, data_folder).where(F.col("value").isNotNull())
    return split_key_value(raw, "value").select("log_partition", "log_offset", "key", "rest")


def user_log_lookup(spark: SparkSession, data_folder: str) -> DataFrame:
    """All valid events of one user id, compared exactly as BIGINT."""
    ev = events(spark, data_folder)
    return ev.where(F.col("user_id") == F.lit(LOOKUP_USER_ID).cast("bigint")).select(
        "log_partition", "log_offset", "event_time", "action"
    )


def log_global_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """One-row profile of the whole log."""
    return lg.log_profile(messages(spark, data_folder))


def action_peak_hours(spark: SparkSession, data_folder: str) -> DataFrame:
    """Buy and Shopping_Car events and users per UTC+8 hour of day, ranked within each action."""
    return lg.peak_hours(events(spark, data_folder)).select("action", "hour", "events", "users", "rank")


def daily_action_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Events and distinct users per UTC+8 event day and action."""
    return lg.daily_actions(events(spark, data_folder)).select("day", "action", "events", "users")


def user_daily_usage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Usage bill per user and day."""
    return lg.daily_usage(events(spark, data_folder)).select("user_id", "day", "events", "views", "carts", "buys")


def daily_change_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Daily events per action with the change from the previous day and from a week before."""
    base = lg.daily_actions(events(spark, data_folder)).select("day", "action", "events")
    out = period_over_period(base, "action", F.unix_date(F.col("day")), "events", {"prev_day": 1, "week_ago": 7})
    return out.select(
        "day", "action", "events", "prev_day_events", "change_vs_prev_day", "week_ago_events", "change_vs_week_ago"
    )


def _events_with_area(spark: SparkSession, data_folder: str) -> DataFrame:
    return lg.with_area(events(spark, data_folder), read_table(spark, data_folder, "province_areas"))


def clickstream_star_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Events and users per sales area, day and action (events without a known region left out)."""
    return lg.area_day_action(_events_with_area(spark, data_folder)).select("area", "day", "action", "events", "users")


def clickstream_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """All eight grouping sets of (area, day, action), saved as a table that slice lookups read."""
    cube = lg.area_day_action_cube(_events_with_area(spark, data_folder))
    path = f"{run_dir(spark, 'clickstream_cube')}/cube"
    cube.write.partitionBy("grouping_id").parquet(path)
    return spark.read.parquet(path).select("area", "day", "action", "grouping_id", "events", "users")


def log_replay_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """One row per distinct line: its first delivery and how many times it was delivered."""
    return lg.first_deliveries(messages(spark, data_folder))


def view_cart_buy_funnel(spark: SparkSession, data_folder: str) -> DataFrame:
    """Daily viewers, carters, buyers and users who bought after carting the same day."""
    return lg.shopping_funnel(events(spark, data_folder)).select(
        "day", "viewers", "carters", "buyers", "cart_then_buy_users"
    )


def render_log_lines(events_table: DataFrame, areas: DataFrame) -> DataFrame:
    """Render events as seven-field log lines (event_id, line).

    ip and region are derived from the user id; the region is the
    (user_id mod n)-th of the n region names in byte order.  ``ts`` is a
    UTC+8 wall-clock time.  Fields that need a missing user id or time are empty.
    The region list is a small table: it is numbered
    in one task and broadcast after a size check.
    """
    regions = areas.select("region").distinct().select(
        "region", (F.row_number().over(Window.orderBy("region")) - 1).alias("_idx")
    )
    n_regions = F.lit(areas.select("region").distinct().count())
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_TYPE_ACTIONS.items() for x in kv])
    u = F.col("user_id")
    # Integer division keeps every digit of a 64-bit id exact.
    octets = [F.pmod(F.expr(f"user_id div {224 ** k}"), F.lit(224)).cast("string") for k in range(4)]
    ts = F.col("ts")
    instant = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.expr("extract(SECOND FROM ts)"),
        F.lit("+08:00"),
    )
    mapped = events_table.select(
        "event_id", "user_id", "ts", mapping[F.col("event_type")].alias("action"),
        F.pmod(u, n_regions).alias("_idx"),
    ).where(F.col("action").isNotNull())
    fields = [
        F.concat_ws(".", *octets),
        F.col("region"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.floor(F.unix_micros(instant) / 1000).cast("string"),
        u.cast("string"),
        F.lit(RENDERED_SITE),
        F.col("action"),
    ]
    # concat_ws would skip a null field.
    line = F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields])
    return mapped.join(broadcast_if_small(regions), "_idx", "left").select("event_id", line.alias("line"))


def events_to_log_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """The shared event table rendered as tab-separated website log lines."""
    return render_log_lines(read_table(spark, data_folder, "events"), read_table(spark, data_folder, "province_areas"))


def cart_reminder_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Users whose last cart was not followed by a purchase, and the hour at which each is most likely to buy."""
    return lg.waiting_carts(events(spark, data_folder))


# DuckDB statement of the parsing rules; every log query below starts from it.
LOG_EVENTS_SQL = r"""
WITH split AS (
  SELECT log_partition, log_offset, arrival, value, string_split(value, chr(9)) AS f FROM log_records
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(f[4], '[0-9]{1,19}') THEN TRY_CAST(f[4] AS BIGINT) END AS event_ms,
            CASE WHEN regexp_full_match(f[5], '[0-9]{1,19}') THEN TRY_CAST(f[5] AS BIGINT) END AS user_id
  FROM split
), ev AS (
  SELECT log_partition, log_offset, arrival, value, f[1] AS ip, f[2] AS region, f[3] AS local_time, event_ms,
         make_timestamp(event_ms * 1000) AS event_time, user_id, f[6] AS site, f[7] AS action,
         DATE '1970-01-01' + CAST(floor((event_ms + 28800000) / 86400000) AS INTEGER) AS day,
         CAST(((floor((event_ms + 28800000) / 3600000) % 24) + 24) % 24 AS INTEGER) AS hour
  FROM typed
  WHERE value IS NOT NULL AND len(f) = 7 AND event_ms IS NOT NULL AND user_id IS NOT NULL
    AND f[7] IN ('Register', 'Login', 'View', 'Click', 'Double_Click', 'Buy', 'Shopping_Car', 'Add', 'Edit',
                 'Delete', 'Comment', 'Logout')
)
"""

LOG_PARSE_SQL = LOG_EVENTS_SQL + """
SELECT log_partition, log_offset, ip, region, local_time, event_ms, event_time, user_id, site, action FROM ev
"""

LOG_ACTION_FILTER_SQL = """
SELECT log_partition, log_offset, value FROM log_records
WHERE value IS NOT NULL AND (contains(value, 'Buy') OR contains(value, 'Shopping_Car'))
"""

LOG_KEY_VALUE_SPLIT_SQL = """
SELECT log_partition, log_offset,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS key,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS rest
FROM log_records WHERE value IS NOT NULL
"""

USER_LOG_LOOKUP_SQL = LOG_EVENTS_SQL + """
SELECT log_partition, log_offset, event_time, action FROM ev WHERE user_id = 7385912606247310221
"""

LOG_GLOBAL_STATS_SQL = LOG_EVENTS_SQL + """
SELECT (SELECT count(*) FROM log_records) AS messages,
       (SELECT count(*) FROM log_records WHERE value IS NULL OR value = '') AS null_or_empty,
       (SELECT count(*) FROM ev) AS valid,
       (SELECT count(DISTINCT value) FROM log_records) AS distinct_values,
       (SELECT count(DISTINCT user_id) FROM ev) AS users,
       (SELECT min(event_time) FROM ev) AS first_event,
       (SELECT max(event_time) FROM ev) AS last_event,
       (SELECT max(epoch_ms(arrival) - event_ms) FROM ev) AS max_delay_ms
"""

ACTION_PEAK_HOURS_SQL = LOG_EVENTS_SQL + """
, per_hour AS (
  SELECT action, hour, count(*) AS events, count(DISTINCT user_id) AS users FROM ev
  WHERE action IN ('Buy', 'Shopping_Car') GROUP BY action, hour
)
SELECT action, hour, events, users, CAST(rank() OVER (PARTITION BY action ORDER BY events DESC) AS INTEGER) AS rank
FROM per_hour
"""

DAILY_ACTION_REPORT_SQL = LOG_EVENTS_SQL + """
SELECT day, action, count(*) AS events, count(DISTINCT user_id) AS users FROM ev GROUP BY day, action
"""

USER_DAILY_USAGE_SQL = LOG_EVENTS_SQL + """
SELECT user_id, day, count(*) AS events, count(*) FILTER (WHERE action = 'View') AS views,
       count(*) FILTER (WHERE action = 'Shopping_Car') AS carts, count(*) FILTER (WHERE action = 'Buy') AS buys
FROM ev GROUP BY user_id, day
"""

DAILY_CHANGE_REPORT_SQL = LOG_EVENTS_SQL + """
, base AS (SELECT day, action, count(*) AS events FROM ev GROUP BY day, action)
SELECT b.day, b.action, b.events, p.events AS prev_day_events,
       CASE WHEN p.events <> 0 THEN b.events / p.events - 1 END AS change_vs_prev_day,
       w.events AS week_ago_events,
       CASE WHEN w.events <> 0 THEN b.events / w.events - 1 END AS change_vs_week_ago
FROM base b LEFT JOIN base p ON p.action = b.action AND p.day = b.day - 1
            LEFT JOIN base w ON w.action = b.action AND w.day = b.day - 7
"""

CLICKSTREAM_STAR_REPORT_SQL = LOG_EVENTS_SQL + """
SELECT a.area, e.day, e.action, count(*) AS events, count(DISTINCT e.user_id) AS users
FROM ev e JOIN province_areas a ON a.region = e.region GROUP BY a.area, e.day, e.action
"""

CLICKSTREAM_CUBE_SQL = LOG_EVENTS_SQL + """
SELECT a.area, e.day, e.action, CAST(grouping(a.area, e.day, e.action) AS INTEGER) AS grouping_id,
       count(*) AS events, count(DISTINCT e.user_id) AS users
FROM ev e JOIN province_areas a ON a.region = e.region GROUP BY CUBE (a.area, e.day, e.action)
"""

LOG_REPLAY_DEDUP_SQL = """
SELECT value, arg_min(log_partition, (arrival, log_partition, log_offset)) AS log_partition,
       arg_min(log_offset, (arrival, log_partition, log_offset)) AS log_offset,
       min(arrival) AS arrival, count(*) AS copies
FROM log_records WHERE value IS NOT NULL AND value <> '' GROUP BY value
"""

VIEW_CART_BUY_FUNNEL_SQL = LOG_EVENTS_SQL + """
, per_user AS (
  SELECT day, user_id, max(CASE WHEN action = 'View' THEN 1 ELSE 0 END) AS viewed,
         min(CASE WHEN action = 'Shopping_Car' THEN event_ms END) AS first_cart,
         max(CASE WHEN action = 'Buy' THEN event_ms END) AS last_buy
  FROM ev GROUP BY day, user_id
)
SELECT day, CAST(sum(viewed) AS BIGINT) AS viewers, count(first_cart) AS carters, count(last_buy) AS buyers,
       count(*) FILTER (WHERE last_buy >= first_cart) AS cart_then_buy_users
FROM per_user GROUP BY day
"""

CART_REMINDER_SQL = LOG_EVENTS_SQL + """
, users AS (
  SELECT user_id, max(event_time) FILTER (WHERE action = 'Shopping_Car') AS cart_time, max(event_time) FILTER (WHERE action = 'Buy') AS bought
  FROM ev GROUP BY user_id
), hours AS (SELECT user_id, hour, count(*) AS n FROM ev WHERE action = 'Buy' GROUP BY ALL),
own AS (SELECT user_id, hour FROM hours QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hour) = 1),
usual AS (SELECT hour FROM hours GROUP BY hour ORDER BY sum(n) DESC, hour LIMIT 1)
SELECT u.user_id, u.cart_time,
       (SELECT count(*) FROM ev e WHERE e.user_id = u.user_id AND action = 'Shopping_Car' AND (u.bought IS NULL OR event_time > u.bought)) AS carts,
       coalesce(o.hour, (SELECT hour FROM usual)) AS best_hour
FROM users u LEFT JOIN own o ON o.user_id = u.user_id WHERE cart_time IS NOT NULL AND (bought IS NULL OR bought < cart_time)
"""

EVENTS_TO_LOG_LINES_SQL = """
WITH regions AS (SELECT region, row_number() OVER (ORDER BY region) - 1 AS idx FROM (SELECT DISTINCT region FROM province_areas)),
mapped AS (
  SELECT event_id, user_id, ts,
         CASE event_type WHEN 'purchase' THEN 'Buy' WHEN 'click' THEN 'Shopping_Car' WHEN 'view' THEN 'View'
                         WHEN 'signup' THEN 'Register' WHEN 'error' THEN 'Logout' END AS action
  FROM events
)
SELECT event_id,
       concat_ws(chr(9),
         concat_ws('.', CAST(user_id % 224 AS VARCHAR), CAST((user_id // 224) % 224 AS VARCHAR),
                   CAST((user_id // 50176) % 224 AS VARCHAR), CAST((user_id // 11239424) % 224 AS VARCHAR)),
         coalesce(r.region, ''), coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), ''), coalesce(CAST(epoch_us(ts) // 1000 - 28800000 AS VARCHAR), ''),
         coalesce(CAST(user_id AS VARCHAR), ''), 'shop.example', action) AS line
FROM mapped m LEFT JOIN regions r ON r.idx = ((m.user_id % (SELECT count(*) FROM regions)) + (SELECT count(*) FROM regions))
                                       % (SELECT count(*) FROM regions)
WHERE action IS NOT NULL
"""
