"""Jobs about users who come back, and users to remind.

Both work on one small row per user and week or day, which every task sums up
before the shuffle, so a user with a large share of the events costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import java_trim
from tributary.functions.time import from_epoch_seconds
from tributary.plans.activity import events
from tributary.session import output_dir
from tributary.streaming.runner import SEEN, finish, latest_rows, read_batches, start_windows
from tributary.tables import read_table_stream

DAY_SECONDS = 86_400
# A Monday shortly before the first epoch second, in days from the epoch.
FIRST_MONDAY = -3


def weekly_retention(events_df: DataFrame) -> DataFrame:
    """Per week of first events and each week from then on: how many of its users were active.

    Weeks start on Monday, 00:00 UTC, and run up to the last week with any event.
    """
    week = F.floor((F.col("timestamp") - FIRST_MONDAY * DAY_SECONDS) / (7 * DAY_SECONDS)).cast("int")
    active = events_df.where(F.col("timestamp").isNotNull()).select("userId", week.alias("week")).distinct()
    users = active.groupBy("userId").agg(F.sort_array(F.collect_list("week")).alias("weeks"))
    cohorts = (
        users.select(F.col("weeks")[0].alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("active"), F.max("week").alias("last"))
    )
    # One row per week of first events is left, so one task can find the last week of all.
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    rows = cohorts.select("cohort", "active", F.col("active")[F.col("cohort")].alias("n_users"), last.alias("last"))
    rows = rows.select("cohort", "active", "n_users", F.explode(F.sequence("cohort", "last")).alias("week"))
    n_active = F.coalesce(F.try_element_at("active", "week"), F.lit(0))
    return rows.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("cohort") * 7 + FIRST_MONDAY).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_later"),
        "n_users",
        n_active.alias("n_active"),
        (n_active / F.col("n_users")).alias("share"),
    )


def weekly_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in each week: how many were active again in every later week."""
    return weekly_retention(events(spark, tables_dir, ["userId", "timestamp"]))


# --- reminders ------------------------------------------------------------------------------


def reminder_days(events_df: DataFrame) -> DataFrame:
    """Per user and day: the click that calls for a reminder, if there is one, and when it is due.

    Only the last click of a day can go 24 hours without another.  Whether it does
    shows in the last purchase of its day and in the first click and purchase of the
    next, so each event counts for its own day and for the one before.  Four
    times per user and day are all that a stream has to remember.
    """
    kind, at = F.lower(java_trim("eventType")), F.col("timestamp")
    day = F.floor(at / DAY_SECONDS)
    days = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day - 1).alias("day"), F.lit(False).alias("own")))
    rows = events_df.where(at.isNotNull()).select("userId", "timestamp", kind.alias("kind"), F.inline(days))
    is_click, is_purchase = F.col("kind") == "click", F.col("kind") == "purchase"
    # Other events only move the clock, for which one row each is enough.
    rows = rows.where(F.col("own") | is_click | is_purchase)
    found = rows.groupBy("userId", "day").agg(
        F.max(F.when(F.col("own") & is_click, at)).alias("click"),
        F.max(F.when(F.col("own") & is_purchase, at)).alias("purchase"),
        F.min(F.when(~F.col("own"), at)).alias("next"),
        F.max(from_epoch_seconds("timestamp")).alias(SEEN),
    )
    due = F.col("click") + DAY_SECONDS
    quiet = (F.col("purchase").isNull() | (F.col("purchase") < F.col("click"))) & (F.col("next").isNull() | (F.col("next") >= due))
    return found.select(
        "userId",
        "day",
        F.when(quiet, from_epoch_seconds("click")).alias("clicked_at"),
        F.when(quiet, from_epoch_seconds(due)).alias("window_end"),
        SEEN,
    )


def start_reminders(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Start keeping the list of reminders under ``folder``; returns the running query."""
    return start_windows(reminder_days(stream), ["userId", "day"], folder, trigger)


def due_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """The reminders that are due by now, also while the stream goes on.

    The newest row of a user's day counts, so a late event withdraws a reminder.
    """
    newest = latest_rows(read_batches(spark, f"{folder}/windows"), ["userId", "day"])
    return newest.where("ended").select("userId", "clicked_at", F.col("window_end").alias("due_at"))


def purchase_reminders_job(
    spark: SparkSession, tables_dir: str, source: DataFrame | None = None, folder: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Stream: users who clicked and then neither bought nor clicked again for 24 hours.

    ``source`` is any stream of events.  A later run with the same ``folder`` goes on
    from where this one stopped.
    """
    stream = read_table_stream(spark, tables_dir, "user_events") if source is None else source
    folder = folder or output_dir(spark, "purchase_reminders")
    finish(start_reminders(stream, folder, trigger))
    return due_reminders(spark, folder)


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

WEEKLY_RETENTION_CHECK_SQL = """
WITH e AS (SELECT DISTINCT userId, date_trunc('week', make_timestamp(timestamp * 1000000))::DATE AS week FROM user_events),
f AS (SELECT userId, MIN(week) AS cohort_week FROM e GROUP BY userId),
c AS (SELECT cohort_week, COUNT(*) AS n_users FROM f GROUP BY cohort_week),
g AS (SELECT c.*, k::INT AS weeks_later FROM c, range(0, 5000) AS r(k) WHERE cohort_week + (7 * k)::INT <= (SELECT MAX(week) FROM e))
SELECT g.cohort_week, weeks_later, n_users, COUNT(e.userId)::BIGINT AS n_active, COUNT(e.userId) / n_users AS share
FROM g LEFT JOIN (e JOIN f USING (userId)) ON f.cohort_week = g.cohort_week AND e.week = g.cohort_week + 7 * weeks_later
GROUP BY g.cohort_week, weeks_later, n_users
"""

REMINDERS_CHECK_SQL = r"""
WITH e AS (SELECT DISTINCT userId, timestamp AS t, lower(regexp_replace(eventType, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS kind FROM user_events),
a AS (SELECT * FROM e WHERE kind IN ('click', 'purchase')),
n AS (SELECT *, MIN(t) FILTER (WHERE kind = 'purchase') OVER (PARTITION BY userId ORDER BY t RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS bought,
             MIN(t) FILTER (WHERE kind = 'click') OVER (PARTITION BY userId ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 86399 FOLLOWING) AS clicked
      FROM a)
SELECT userId, make_timestamp(t * 1000000) AS clicked_at, make_timestamp((t + 86400) * 1000000) AS due_at
FROM n WHERE kind = 'click' AND bought IS NULL AND clicked IS NULL AND t + 86400 <= (SELECT MAX(timestamp) FROM user_events)
"""
