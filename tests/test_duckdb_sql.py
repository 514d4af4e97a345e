"""Each job compared with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tributary.plans import (
    accounts,
    activity,
    customer_history,
)

CASES = [
    (accounts.account_totals_job, accounts.TOTAL_PER_ACCOUNT_CHECK_SQL),
    (accounts.high_value_account_totals_job, accounts.HIGH_VALUE_TOTAL_PER_ACCOUNT_CHECK_SQL),
    (accounts.high_value_transactions_job, accounts.HIGH_VALUE_ROWS_CHECK_SQL),
    (accounts.amount_summary_job, accounts.AMOUNT_SUMMARY_CHECK_SQL),
    (accounts.account_amount_stats_job, accounts.AMOUNT_STATS_PER_ACCOUNT_CHECK_SQL),
    (accounts.daily_account_sums_job, accounts.DAILY_SUM_PER_ACCOUNT_CHECK_SQL),
    (accounts.amount_parity_counts_job, accounts.PARITY_COUNTS_CHECK_SQL),
    (accounts.amounts_with_rate_job, accounts.AMOUNTS_WITH_RATE_CHECK_SQL),
    (accounts.largest_txn_job, accounts.LARGEST_TRANSACTION_CHECK_SQL),
    (accounts.account_transaction_lists_job, accounts.AMOUNT_LIST_PER_ACCOUNT_CHECK_SQL),
    (accounts.account_batches_job, accounts.BATCHES_PER_ACCOUNT_CHECK_SQL),
    (accounts.top_k_transactions_job, accounts.TOP_TEN_AMOUNTS_CHECK_SQL),
    (accounts.bottom_k_transactions_job, accounts.BOTTOM_TEN_AMOUNTS_CHECK_SQL),
    (accounts.top_k_per_account_job, accounts.TWO_SMALLEST_PER_ACCOUNT_CHECK_SQL),
    (accounts.running_total_per_window_job, accounts.RUNNING_TOTAL_PER_MINUTE_CHECK_SQL),
    (accounts.running_history_per_window_job, accounts.RUNNING_HISTORY_PER_MINUTE_CHECK_SQL),
    (accounts.txns_with_holder_name_job, accounts.HOLDER_NAME_PER_TRANSACTION_CHECK_SQL),
    (accounts.txns_above_currency_limit_job, accounts.ABOVE_CURRENCY_LIMIT_CHECK_SQL),
    (accounts.cogroup_holders_txns_job, accounts.HOLDERS_AND_TRANSACTIONS_BY_ACCOUNT_CHECK_SQL),
    (accounts.contactable_holders_job, accounts.CONTACTABLE_HOLDERS_CHECK_SQL),
    (activity.event_type_frequencies_job, activity.EVENT_TYPE_COUNTS_CHECK_SQL),
    (activity.distinct_user_actions_job, activity.DISTINCT_USER_TYPE_PAIRS_CHECK_SQL),
    (activity.event_type_groups_job, activity.ACTION_LABEL_COUNTS_CHECK_SQL),
    (activity.latest_event_job, activity.LATEST_EVENT_CHECK_SQL),
    (activity.latest_event_per_user_job, activity.LATEST_EVENT_PER_USER_CHECK_SQL),
    (activity.events_with_window_job, activity.EVENTS_WITH_HOUR_CHECK_SQL),
    (activity.hourly_event_counts_job, activity.HOURLY_COUNTS_CHECK_SQL),
    (activity.hourly_type_counts_job, activity.HOURLY_TYPE_COUNTS_CHECK_SQL),
    (activity.sliding_event_counts_job, activity.THREE_HOUR_SLIDING_COUNTS_CHECK_SQL),
    (activity.user_sessions_job, activity.SESSIONS_PER_USER_CHECK_SQL),
    (activity.top_event_types_per_window_job, activity.FEWEST_TYPES_PER_HOUR_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck.sql(sql))
