"""Tracing money and reminding users, against plain Python versions and across restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tributary.plans import engagement, money_trails
from tributary.session import configure

START = datetime(2025, 6, 2)


def reached_by_every_chain(transfers, start):
    """All chains, one transfer at a time: the earliest arrival and the shortest chain for each account."""
    found, length = {}, 0
    ends = {(start, datetime.min)}
    seen = set(ends)
    while ends:
        length += 1
        ends = {(b, t) for at, since in ends for a, b, t in transfers if a == at and t >= since} - seen
        seen |= ends
        for account, at in ends:
            first, n = found.get(account, (at, length))
            found[account] = (min(first, at), n)
    found.pop(start, None)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_trace_funds_equals_following_every_chain(spark, seed):
    configure(spark)
    draw = random.Random(seed)
    names = [f"a{i}" for i in range(25)]
    transfers = [(*draw.choices(names, k=2), START + timedelta(minutes=draw.randrange(60))) for _ in range(60)]
    transfers += transfers[:5]
    df = spark.createDataFrame(transfers, "from_account string, to_account string, event_time timestamp")
    rows = money_trails.trace_funds(df, "a0").collect()
    assert {r.account: (r.first_reached_at, r.n_transfers) for r in rows} == reached_by_every_chain(transfers, "a0")
    assert len(rows) == len({r.account for r in rows})


def test_trace_funds_arrives_sooner_over_more_transfers(spark):
    configure(spark)
    at = [START + timedelta(hours=h) for h in range(6)]
    transfers = [("s", "a", at[0]), ("a", "b", at[1]), ("s", "b", at[5]), ("b", "c", at[2]), ("x", "y", at[0]), ("c", "s", at[3]), ("a", "d", at[0])]
    df = spark.createDataFrame(transfers, "from_account string, to_account string, event_time timestamp")
    rows = {r.account: (r.first_reached_at, r.n_transfers) for r in money_trails.trace_funds(df, "s").collect()}
    assert rows == {"a": (at[0], 1), "b": (at[1], 1), "c": (at[2], 3), "d": (at[0], 2)}
    assert money_trails.trace_funds(df, "nobody").count() == 0


def test_split_payments_at_the_edges_of_a_day_and_of_the_limit(spark):
    configure(spark)
    day = timedelta(days=1)
    rows = [
        ("a", START, 600), ("a", START + day, 500),  # exactly 24 hours apart
        ("b", START, 600), ("b", START + day - timedelta(seconds=1), 500),
        ("c", START, 500), ("c", START, 500),  # exactly the limit
        ("d", START, 501), ("d", START, 500), ("d", START, 5000), ("d", START, -10),
        (None, START, 900), (None, START, 900),
    ]
    df = spark.createDataFrame(rows, "from_account string, posting_time timestamp_ntz, amount long")
    df = df.withColumn("amount", df["amount"].cast("decimal(18,2)"))
    got = {(r.from_account, r.posting_time, r.n_payments, int(r.total)) for r in money_trails.split_payments(df).collect()}
    assert got == {("b", START + day - timedelta(seconds=1), 2, 1100), ("d", START, 2, 1001)}


def test_reminders_fall_due_and_are_withdrawn_while_the_stream_goes_on(spark, tmp_path):
    configure(spark)
    hour, day = 3600, 86_400
    source, folder = str(tmp_path / "events"), str(tmp_path / "list")
    schema = "userId long, eventType string, timestamp long"

    def after(*events):
        spark.createDataFrame(list(events), schema).coalesce(1).write.mode("append").parquet(source)
        # Each call stops the query and goes on from its checkpoint.
        stream = spark.readStream.schema(schema).parquet(source)
        rows = engagement.purchase_reminders_job(spark, "", source=stream, folder=folder).collect()
        return sorted((r.userId, int((r.clicked_at - datetime(1970, 1, 1)).total_seconds())) for r in rows)

    assert after((1, "click", day), (2, " Click", day + hour)) == []
    # Another user's login moves the time on, and 24 hours later the reminder is due.
    assert after((3, "login", 2 * day)) == [(1, day)]
    assert after((3, "login", 3 * day)) == [(1, day), (2, day + hour)]
    # A late purchase withdraws a reminder; an event exactly 24 hours after a click does not.
    assert after((1, "purchase", day + 5), (2, "purchase", 2 * day + hour)) == [(2, day + hour)]
    # A late click, whose time has passed as well, takes the place of the earlier one.
    assert after((2, "click", day + 2 * hour)) == []
    assert after((4, "click", 2 * day), (4, "click", 2 * day)) == [(4, 2 * day)]


def test_retention_counts_weeks_without_returning_users(spark):
    monday = 4 * 86_400
    week = 7 * 86_400
    events = [(1, monday), (1, monday), (1, monday + 2 * week), (2, monday + week - 1), (3, monday + 2 * week), (4, monday - 1)]
    rows = engagement.weekly_retention(spark.createDataFrame(events, "userId long, timestamp long")).collect()
    got = {(str(r.cohort_week), r.weeks_later): (r.n_users, r.n_active, r.share) for r in rows}
    assert got == {
        ("1969-12-29", 0): (1, 1, 1.0), ("1969-12-29", 1): (1, 0, 0.0), ("1969-12-29", 2): (1, 0, 0.0), ("1969-12-29", 3): (1, 0, 0.0),
        ("1970-01-05", 0): (2, 2, 1.0), ("1970-01-05", 1): (2, 0, 0.0), ("1970-01-05", 2): (2, 1, 0.5),
        ("1970-01-19", 0): (1, 1, 1.0),
    }
