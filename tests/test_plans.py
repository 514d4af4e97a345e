"""Plan shape: Python runs only where a job needs it, scans are pruned and
filtered, and per-key limits are applied before the shuffle."""

from __future__ import annotations

import re

import pytest

from tributary.plans import account_overview, accounts, activity, customers, holders, ledger, messages, prose, transfers

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_where_needed(spark, tables):
    assert any(n in _plan(holders.greet_holders_job(spark, tables)) for n in PYTHON_NODES)
    decoded = transfers.decode_transfers(spark.read.parquet(f"{tables}/transfer_records.parquet"))
    assert "ArrowEvalPython" in _plan(decoded)


def test_scan_is_pruned_and_filter_pushed(spark, tables):
    plan = _plan(accounts.high_value_transactions_job(spark, tables))
    assert "GreaterThan(amount,1000.0)" in plan
    plan = _plan(accounts.amount_summary_job(spark, tables))
    assert re.search(r"ReadSchema: struct<amount:double>", plan)


def test_per_key_top_limits_before_the_shuffle(spark, tables):
    for job in (accounts.top_k_per_account_job, messages.latest_transaction_per_account_job):
        df = job(spark, tables)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert re.search(r"WindowGroupLimit .*Partial", plan) and re.search(r"WindowGroupLimit .*Final", plan)


def test_no_cross_products(spark, tables):
    for job in (activity.approx_distinct_users_job, accounts.amounts_with_rate_job, accounts.cogroup_holders_txns_job):
        df = job(spark, tables)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _all_jobs():
    import importlib
    import pkgutil

    import tributary.plans as plans

    jobs = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tributary.plans.{info.name}")
        jobs += [getattr(module, n) for n in sorted(dir(module)) if n.endswith("_job") and not n.startswith("_")]
    return jobs


# Jobs whose results come from Python steps: a service call and per-key streaming state.
PYTHON_JOBS = {"greet_holders_job", "stream_running_total_job", "stream_running_history_job"}


@pytest.mark.parametrize("job", [j for j in _all_jobs() if j.__name__ not in PYTHON_JOBS], ids=lambda j: j.__name__)
def test_every_other_job_stays_on_the_jvm(spark, job):
    from tests.conftest import data_dir

    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_small_side_tables_are_broadcast(spark, tables):
    for job in (accounts.txns_with_holder_name_job, accounts.txns_above_currency_limit_job):
        df = job(spark, tables)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _shuffled_sides(plan: str) -> list[str]:
    """What lies right below each shuffle by key: partial aggregates or raw rows."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange hashpartitioning" in line]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sessions_shuffle_no_raw_rows(spark, tables, no_broadcast):
    sides = _shuffled_sides(_plan(activity.user_sessions_job(spark, tables)))
    assert sides and all("HashAggregate" in side for side in sides), sides


def test_batches_shuffle_raw_rows_once_before_the_final_grouping(spark, tables, no_broadcast):
    plan = _plan(accounts.account_batches_job(spark, tables))
    # Only raw rows carry the transaction's id; the counts per account and minute don't.
    raw = [side for side in _shuffled_sides(plan) if "transactionId" in side and "Aggregate" not in side]
    assert "SortMergeJoin" in plan and len(raw) == 1, plan


TWO_USES = [
    customers.normalize_customers_job,
    customers.quarantine_customers_job,
    customers.route_customers_job,
    ledger.validate_ledger_lines_job,
    ledger.publish_ledger_job,
    holders.export_holders_json_job,
    holders.export_holders_xml_job,
    prose.word_count_job,
    prose.word_count_nonword_split_job,
]


@pytest.mark.parametrize("job", TWO_USES, ids=lambda j: j.__name__)
def test_written_results_are_not_computed_again(spark, tables, job):
    files = job(spark, tables).inputFiles()
    assert files and not any(tables in f for f in files)


def test_account_overview_sorts_no_rows_to_add_them_up(spark, tables):
    """A task that sorts its rows before it adds them up needs memory for all of them."""
    plan = _plan(account_overview.account_overview_job(spark, tables))
    sorted_up = [line for line in plan.splitlines() if "SortAggregate(" in line]
    assert not [line for line in sorted_up if "sum(" in line or "first(" in line], plan
    assert "HashAggregate(" in plan
