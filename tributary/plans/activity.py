"""User activity jobs over ``user_events`` (userId, eventType, timestamp in
epoch seconds).  One user can hold a large share of the rows; per-user work
either aggregates with map-side combining or, for sessions, runs over groups
bounded by time (see ``tributary.operators.windows.sessions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import java_trim
from tributary.functions.time import from_epoch_seconds
from tributary.operators import aggregates as agg
from tributary.operators import ranking, windows
from tributary.operators.rows import key_by_membership
from tributary.tables import read_table

HOUR = "1 hour"
# Event types counted as user actions.
ACTION_TYPES = ["purchase", "click"]


def events(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "user_events", columns)


def timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir).withColumn("event_time", from_epoch_seconds("timestamp"))


def event_type_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact event type value."""
    return agg.count_by_value(events(spark, tables_dir, ["eventType"]))


def distinct_user_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, event type) pairs."""
    return agg.distinct_rows(events(spark, tables_dir), ["userId", "eventType"])


def event_type_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per label: ``action`` for purchase/click, else ``other``."""
    labelled = key_by_membership(events(spark, tables_dir, ["eventType"]), "eventType", ACTION_TYPES, "action", "other")
    return agg.count_by_key(labelled, ["label"])


def latest_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event with the greatest time (ties: greatest user, then event type)."""
    best = agg.latest(events(spark, tables_dir), "timestamp", ["userId", "eventType"])
    return best.select("userId", "eventType", from_epoch_seconds("timestamp").alias("event_time"))


def latest_event_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest event; ties go to the greatest event type.

    A ``max_by`` aggregate: partially combined in every task, so a very
    active user costs one small state per task.
    """
    df = events(spark, tables_dir)
    best = df.groupBy("userId").agg(F.max_by(F.struct("timestamp", "eventType"), F.struct("timestamp", "eventType")).alias("_b"))
    return best.select("userId", F.col("_b.eventType").alias("eventType"), from_epoch_seconds("_b.timestamp").alias("event_time"))


def events_with_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the one-hour window it falls in."""
    df = windows.assign_windows(timed_events(spark, tables_dir), "event_time", HOUR)
    return df.select("userId", "eventType", "event_time", "window_start", "window_end")


def hourly_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-hour window."""
    return windows.tumbling_count(timed_events(spark, tables_dir), "event_time", HOUR)


def hourly_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-hour window and event type."""
    return windows.tumbling_count_by_key(timed_events(spark, tables_dir), ["eventType"], "event_time", HOUR)


def sliding_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per three-hour window starting every hour."""
    return windows.sliding_count(timed_events(spark, tables_dir), "event_time", "3 hours", "1 hour")


def user_sessions_job(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per user: sessions split by ``gap_seconds`` without events, with event counts."""
    df = events(spark, tables_dir, ["userId", "timestamp"]).withColumn("event_time", from_epoch_seconds("timestamp"))
    return windows.sessions(df, ["userId"], "event_time", gap_seconds)


def top_event_types_per_window_job(spark: SparkSession, tables_dir: str, k: int = 3, ascending: bool = True) -> DataFrame:
    """Per hour, the ``k`` event types with the fewest events (ascending by
    default, the per-key top with a reversed comparator)."""
    counts = windows.tumbling_count_by_key(timed_events(spark, tables_dir), ["eventType"], "event_time", HOUR)
    top = ranking.top_k_by_key(counts, ["window_start"], [("n", ascending), ("eventType", True)], k)
    return top.select("window_start", "rank", "eventType", "n")


def approx_distinct_users_job(spark: SparkSession, tables_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Estimated and exact distinct users, and whether the estimate is within bounds."""
    est = agg.distinct_sketch(events(spark, tables_dir, ["userId"]), "userId")
    within = F.abs(F.col("approx") - F.col("exact")) <= F.lit(tolerance) * F.col("exact")
    return est.select(F.col("approx").alias("approx_users"), F.col("exact").alias("exact_users"), within.alias("within"))


def approx_distinct_users_per_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: estimated and exact distinct users."""
    est = agg.distinct_sketch(events(spark, tables_dir, ["eventType", "userId"]), "userId", ["eventType"])
    return est.select("eventType", F.col("approx").alias("approx_users"), F.col("exact").alias("exact_users"))


def sample_events_per_type_job(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Per event type: a seeded uniform sample of at most ``n`` events."""
    df = events(spark, tables_dir).withColumn("_row", agg.file_row_id())
    sample = agg.sample_by_key(df, ["eventType"], n, seed, F.col("_row"))
    return sample.select("userId", "eventType", "timestamp")


# --- from a view to a purchase ------------------------------------------------------------

FUNNEL_STEPS = ["view", "click", "purchase"]


def purchase_funnel(events_df: DataFrame) -> DataFrame:
    """Per user: the first view, the first click from then on, and the first purchase from then on.

    Each day of a user is summed up on its own, for a user who enters it with no
    step, after a view, or after a click.  The days are then gone through in order, so
    even the busiest user is split over tasks by day and needs few rows in the end.
    """
    kind = F.lower(java_trim("eventType"))
    step = F.when(kind.isin(FUNNEL_STEPS), F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), kind).cast("int"))
    rows = events_df.select("userId", F.floor(F.col("timestamp") / 86_400).alias("day"), F.struct("timestamp", step.alias("step")).alias("event"))
    # Each second counts once per step, which bounds a day's list; events of one second are in the order of the steps.
    days = rows.groupBy("userId", "day").agg(F.sort_array(F.collect_set(F.when(F.col("event.step").isNotNull(), F.col("event")))).alias("events"))

    none = F.lit(None).cast("long")
    found = ["view", "click_after_view", "purchase_after_view", "click", "purchase_after_click", "purchase"]
    comes_after = {"click_after_view": "view", "purchase_after_view": "click_after_view", "purchase_after_click": "click"}

    def add(day: Column, event: Column) -> Column:
        def first(name: str) -> Column:
            counts = event["step"] == FUNNEL_STEPS.index(name.split("_")[0]) + 1
            if name in comes_after:
                counts = counts & day[comes_after[name]].isNotNull()
            return F.coalesce(day[name], F.when(counts, event["timestamp"])).alias(name)

        return F.struct(*map(first, found))

    days = days.select("userId", "day", F.aggregate("events", F.struct(*(none.alias(c) for c in found)), add).alias("found"))
    users = days.groupBy("userId").agg(F.sort_array(F.collect_list(F.struct("day", "found"))).alias("days"))

    def go_on(user: Column, day: Column) -> Column:
        day, viewed, clicked = day["found"], user["viewed"].isNotNull(), user["clicked"].isNotNull()
        return F.struct(
            F.coalesce(user["viewed"], day["view"]).alias("viewed"),
            F.coalesce(user["clicked"], F.when(viewed, day["click"]).otherwise(day["click_after_view"])).alias("clicked"),
            F.coalesce(
                user["purchased"],
                F.when(clicked, day["purchase"]).when(viewed, day["purchase_after_click"]).otherwise(day["purchase_after_view"]),
            ).alias("purchased"),
        )

    times = ["viewed", "clicked", "purchased"]
    users = users.select("userId", F.aggregate("days", F.struct(*(none.alias(c) for c in times)), go_on).alias("t"))
    reached = sum(F.col(f"t.{c}").isNotNull().cast("int") for c in times)
    return users.select("userId", *(from_epoch_seconds(f"t.{c}").alias(f"{c}_at") for c in times), reached.alias("steps"))


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: how far they came from a view through a click to a purchase, and when."""
    return purchase_funnel(events(spark, tables_dir))


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

EVENT_TYPE_COUNTS_CHECK_SQL = "SELECT eventType, COUNT(*)::BIGINT AS n FROM user_events GROUP BY eventType"

DISTINCT_USER_TYPE_PAIRS_CHECK_SQL = "SELECT DISTINCT userId, eventType FROM user_events"

ACTION_LABEL_COUNTS_CHECK_SQL = """
SELECT CASE WHEN eventType IN ('purchase', 'click') THEN 'action' ELSE 'other' END AS label, COUNT(*)::BIGINT AS n
FROM user_events GROUP BY 1
"""

LATEST_EVENT_CHECK_SQL = """
SELECT userId, eventType, timezone('UTC', to_timestamp(timestamp)) AS event_time FROM user_events
ORDER BY timestamp DESC, userId DESC, eventType DESC LIMIT 1
"""

LATEST_EVENT_PER_USER_CHECK_SQL = """
SELECT userId, arg_max(eventType, (timestamp, eventType)) AS eventType, timezone('UTC', to_timestamp(MAX(timestamp))) AS event_time
FROM user_events GROUP BY userId
"""

EVENTS_WITH_HOUR_CHECK_SQL = """
SELECT userId, eventType, timezone('UTC', to_timestamp(timestamp)) AS event_time,
       date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) AS window_start,
       date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) + INTERVAL 1 HOUR AS window_end
FROM user_events
"""

HOURLY_COUNTS_CHECK_SQL = """
SELECT date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) AS window_start,
       date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) + INTERVAL 1 HOUR AS window_end, COUNT(*)::BIGINT AS n
FROM user_events GROUP BY 1, 2
"""

HOURLY_TYPE_COUNTS_CHECK_SQL = """
SELECT date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) AS window_start,
       date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) + INTERVAL 1 HOUR AS window_end,
       eventType, COUNT(*)::BIGINT AS n
FROM user_events GROUP BY 1, 2, 3
"""

THREE_HOUR_SLIDING_COUNTS_CHECK_SQL = """
WITH h AS (SELECT date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) AS hr FROM user_events),
w AS (SELECT hr - INTERVAL (k) HOUR AS window_start FROM h, range(0, 3) AS r(k))
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, COUNT(*)::BIGINT AS n FROM w GROUP BY 1
"""

SESSIONS_PER_USER_CHECK_SQL = """
WITH ordered AS (
  SELECT userId, timestamp,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) < 1800 THEN 0 ELSE 1 END AS starts
  FROM user_events),
numbered AS (
  SELECT userId, timestamp, SUM(starts) OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered)
SELECT userId, timezone('UTC', to_timestamp(MIN(timestamp))) AS session_start,
       timezone('UTC', to_timestamp(MAX(timestamp) + 1800)) AS session_end, COUNT(*)::BIGINT AS n
FROM numbered GROUP BY userId, s
"""

FEWEST_TYPES_PER_HOUR_CHECK_SQL = """
WITH c AS (SELECT date_trunc('hour', timezone('UTC', to_timestamp(timestamp))) AS window_start, eventType, COUNT(*)::BIGINT AS n
           FROM user_events GROUP BY 1, 2),
r AS (SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n, eventType)::INTEGER AS rank, eventType, n FROM c)
SELECT * FROM r WHERE rank <= 3
"""

EXACT_DISTINCT_USERS_PER_TYPE_CHECK_SQL = """
SELECT eventType, COUNT(DISTINCT userId)::DOUBLE AS approx_users, COUNT(DISTINCT userId)::BIGINT AS exact_users
FROM user_events GROUP BY eventType
"""

PURCHASE_FUNNEL_CHECK_SQL = r"""
WITH e AS (SELECT userId, timestamp AS t, lower(regexp_replace(eventType, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS kind FROM user_events),
v AS (SELECT userId, MIN(t) FILTER (WHERE kind = 'view') AS viewed FROM e GROUP BY userId),
c AS (SELECT v.userId, ANY_VALUE(viewed) AS viewed, MIN(t) AS clicked FROM v
      LEFT JOIN e ON e.userId = v.userId AND kind = 'click' AND t >= viewed GROUP BY v.userId),
p AS (SELECT c.userId, ANY_VALUE(viewed) AS viewed, ANY_VALUE(clicked) AS clicked, MIN(t) AS purchased FROM c
      LEFT JOIN e ON e.userId = c.userId AND kind = 'purchase' AND t >= clicked GROUP BY c.userId)
SELECT userId, make_timestamp(viewed * 1000000) AS viewed_at, make_timestamp(clicked * 1000000) AS clicked_at,
       make_timestamp(purchased * 1000000) AS purchased_at,
       (viewed IS NOT NULL)::INT + (clicked IS NOT NULL)::INT + (purchased IS NOT NULL)::INT AS steps
FROM p
"""
