"""What the sink-writing jobs actually write."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from tests.conftest import data_dir
from tributary.plans import customers, holders, ledger, messages, prose
from tributary.session import OUTPUT_DIR_CONF


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def _run(spark, job, sf, name):
    root = tempfile.mkdtemp(prefix="sink-")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    try:
        result = job(spark, sf).collect()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    (folder,) = glob.glob(os.path.join(root, name, "*"))
    return result, folder


def _lines(pattern):
    out = []
    for f in sorted(glob.glob(pattern)):
        if not f.endswith(".crc") and not os.path.basename(f).startswith("_"):
            out += open(f, encoding="utf-8").read().splitlines()
    return out


def test_route_outputs_one_file_per_route(spark, sf):
    rows, folder = _run(spark, customers.route_customers_job, sf, "route_customers")
    for route in ("valid", "invalid", "inactive"):
        files = [f for f in glob.glob(os.path.join(folder, f"route={route}", "part-*")) if not f.endswith(".crc")]
        assert len(files) == 1
        written = _lines(files[0])
        expected = [r for r in rows if r.route == route]
        assert len(written) == len(expected)
        if route != "valid":
            assert sorted(written) == sorted(r.line for r in expected)
    valid = _lines(os.path.join(folder, "route=valid", "part-*"))
    assert all(len(v.split(",")) == 5 for v in valid)


def test_word_count_lines(spark, sf):
    rows, folder = _run(spark, prose.word_count_job, sf, "word_count")
    assert sorted(_lines(os.path.join(folder, "part-*"))) == sorted(f"{r.word}: {r.n}" for r in rows)


def test_normalized_csv_text_has_header_per_file(spark, sf):
    rows, folder = _run(spark, customers.normalize_customers_job, sf, "normalize_customers")
    lines = []
    for f in glob.glob(os.path.join(folder, "part-*.csv")):
        content = open(f, encoding="utf-8").read().splitlines()
        assert content[0] == "customer_id,full_name,email,country,status"
        lines += content[1:]
    assert sorted(lines) == sorted(",".join([r.customer_id, r.full_name, r.email, r.country, r.status]) for r in rows)


def test_published_ledger_messages(spark, sf):
    rows, folder = _run(spark, ledger.publish_ledger_job, sf, "publish_ledger")
    by_id = {r.id: r for r in rows}
    records = spark.read.parquet(folder).collect()
    assert len(records) == len(rows)
    for m in records:
        value = json.loads(bytes(m.value).decode())
        r = by_id[value["id"]]
        assert json.loads(bytes(m.key).decode()) == {"id": None, "fromAccount": r.from_account, "toAccount": r.to_account}
        assert [(h.key, bytes(h.value).decode()) for h in m.headers] == [("region", r.region)]
        assert value["timestamp"] == r.event_time and value["type"] == r.type


def test_forwarded_json_values(spark, sf):
    rows, folder = _run(spark, messages.forward_high_value_json_job, sf, "forward_high_value_json")
    written = spark.read.parquet(os.path.join(folder, "topic")).collect()
    assert len(written) == len(rows)
    for w in written:
        value = json.loads(bytes(w.value).decode())
        source = {h.key: int(bytes(h.value)) for h in w.headers}
        assert set(value) == {"id", "fromAccount", "toAccount", "amount", "timestamp", "type"}
        assert value["amount"] > 1000 and value["timestamp"] in {r.event_ms for r in rows if r.offset == source["offset"]}
        assert bytes(w.key) == b"key"


def test_reject_outputs(spark, sf):
    rows, folder = _run(spark, messages.parse_ledger_messages_job, sf, "parse_ledger_messages")
    rejects = spark.read.parquet(os.path.join(folder, "outcome=rejected")).collect()
    assert len(rejects) == sum(1 for r in rows if r.error is not None) and all(r.error for r in rejects)
    rows, folder = _run(spark, ledger.validate_ledger_lines_job, sf, "validate_ledger_lines")
    assert sorted(_lines(os.path.join(folder, "outcome=rejected", "part-*"))) == sorted(r.line for r in rows if not r.valid)
    assert sorted(_lines(os.path.join(folder, "outcome=valid", "part-*"))) == sorted(r.line for r in rows if r.valid)


def test_holder_exports_written(spark, sf):
    rows, folder = _run(spark, holders.export_holders_json_job, sf, "export_holders_json")
    assert sorted(_lines(os.path.join(folder, "part-*"))) == sorted(r.json for r in rows)


def test_quarantine_outputs(spark, sf):
    rows, folder = _run(spark, customers.quarantine_customers_job, sf, "quarantine_customers")
    assert sorted(_lines(os.path.join(folder, "route=invalid", "part-*"))) == sorted(r.raw_line for r in rows if r.route == "invalid")
    valid = [r for r in rows if r.route == "valid"]
    expected = sorted(",".join(r[c] for c in customers.CUSTOMER_COLUMNS) for r in valid)
    assert sorted(_lines(os.path.join(folder, "route=valid", "part-*"))) == expected


def test_skew_rejects_output(spark, sf):
    rows, folder = _run(spark, messages.message_time_skew_check_job, sf, "message_time_skew_check")
    rejected = spark.read.parquet(os.path.join(folder, "route=too_early")).count()
    assert rejected == sum(1 for r in rows if r.route == "too_early")


def test_forwarded_binary_values_equal_source(spark, sf):
    from tributary.plans import transfers

    rows, folder = _run(spark, transfers.forward_high_value_binary_job, sf, "forward_high_value_binary")
    written = {(r.partition, r.offset): r for r in spark.read.parquet(os.path.join(folder, "topic")).collect()}
    source = {(r.partition, r.offset): bytes(r.value) for r in spark.read.parquet(os.path.join(sf, "transfer_records.parquet")).collect()}
    assert len(written) == len(rows)
    for pos, w in written.items():
        assert w.key is None and bytes(w.value) == source[pos]


def test_reject_counts_reconcile(spark, sf):
    rows, folder = _run(spark, ledger.load_ledger_job, sf, "load_ledger")
    counts = spark.read.json(os.path.join(folder, "rejects")).first().asDict()
    lines = spark.read.parquet(os.path.join(sf, "ledger_files.parquet"))
    non_header = lines.filter("line != 'postingDate,type,fromAccount,toAccount,amount'").count()
    assert len(rows) + counts["invalid_line"] + counts["bad_time"] + counts["bad_amount"] == non_header

    from tributary.plans import transfers

    rows, folder = _run(spark, transfers.forward_high_value_binary_job, sf, "forward_high_value_binary")
    counts = spark.read.json(os.path.join(folder, "rejects")).first().asDict()
    assert counts["undecodable"] >= 0
