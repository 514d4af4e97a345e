"""Jobs whose results SQL cannot state exactly: checked against brute-force
Python, exact round trips and the laws each job promises."""

from __future__ import annotations

import csv
import io
import json
import os
import re
import struct
import tempfile
import uuid
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.transfer_codec import decode_transfer, encode_transfer
from tributary.plans import accounts, activity, customers, holders, ledger, transfers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(spark, request):
    """The sf0.01 tables and the small copy with nulls, repeated rows and keys."""
    return data_dir(request.param)


# --- customers --------------------------------------------------------------------------------


def _lines_df(spark, lines, path="f.csv"):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string")


def test_clean_customers_keeps_active_rows_with_a_valid_email(spark):
    # Customers made up for the test.
    lines = [
        "first line of the file, always skipped",
        "k-77,Oona,Lindqvist,oona@fjord.test,NO,ACTIVE",
        "k-78,Teo,Marsh,teo.fjord.test,NO,ACTIVE",
        'k-79,"Ana ""Nix"", 2nd",Roe,ana-r@hill.test,PT,aCtIvE',
        "k-80,Ugo,Pane,ugo@hill.test,IT,PENDING",
        "",
        "k-81,Ivy,Stone,ivy@hill.test,IE,ACTIVE ",
        "k-82,Raj,Vale,raj@hill.test,IN,ACTIVE,",
    ]
    got = sorted((r.customer_id, r.first_name) for r in customers.clean_customers(_lines_df(spark, lines)).collect())
    assert got == [("k-77", "Oona"), ("k-79", 'Ana "Nix", 2nd')]


def test_loading_customers_twice_appends_twice(spark, sf):
    table = f"customers_{uuid.uuid4().hex}"
    first = customers.load_customers_job(spark, sf, table=table).count()
    assert spark.table(table).count() == first > 0
    assert customers.load_customers_job(spark, sf, table=table).count() == first
    assert spark.table(table).count() == 2 * first


def test_clean_customers_job_matches_python_csv(spark, sf):
    pattern = re.compile(r"[A-Za-z0-9_.\-]+@[A-Za-z0-9_.\-]+\.[A-Za-z]{2,6}")
    lines = spark.read.parquet(os.path.join(sf, "customer_files.parquet")).collect()
    want = []
    for r in lines:
        if r.line_no == 1 or not r.line.strip(" \t\r\n\x0b\x0c\x00"):
            continue
        fields = next(csv.reader(io.StringIO(r.line), escapechar=None))
        if len(fields) != 6:
            continue
        if fields[5].upper() == "ACTIVE" and pattern.fullmatch(fields[3]):
            want.append((r.file_path, r.line_no, *fields))
    got = [tuple(r) for r in customers.clean_customers_job(spark, sf).collect()]
    assert sorted(got) == sorted(want)


def test_enrich_customer_line(spark):
    # A customer made up for the test.
    lines = ["k-90,Noor,Quill,,SE,suspended"]
    out = customers.enrich_customers(customers.six_field_customers(_lines_df(spark, lines)))
    assert out.first().line == "k-90,Noor Quill,,SE,suspended,ENRICHED"


def test_route_customers_is_a_partition_of_non_header_lines(spark, sf):
    routed = customers.route_customers_job(spark, sf)
    lines = spark.read.parquet(os.path.join(sf, "customer_files.parquet"))
    non_header = lines.filter(F.lower("line") != "customer_id,first_name,last_name,email,country,status")
    assert routed.count() == non_header.count()
    assert routed.select("file_path", "line_no").distinct().count() == routed.count()


# --- ledger ---------------------------------------------------------------------------------------


def test_ledger_line_rules(spark):
    # Made-up ledger lines for the test, valid and invalid.
    lines = [
        "postingDate,type,fromAccount,toAccount,amount",
        "2025-06-01 12:30:00,TRANSFER,A,B,10.00",
        "2025-06-01 12:30:00,TRANSFER,,B,10.00",
        "2025-06-01 12:30:00,DEPOSIT,,B,5",
        "2025-06-01 12:30:00,FEE,A,,1.5",
        "2025-06-01 12:30:00,deposit,,B,5",
        "2025-06-01 12:30:00,WITHDRAWAL,A,,",
        "",
    ]
    checked = ledger.validate_ledger_lines(_lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.valid for r in checked] == [True, False, True, True, False, False, False]
    loaded = ledger.load_ledger(_lines_df(spark, lines)).orderBy("line_no").collect()
    assert loaded[0].posting_time.hour == 12
    assert [str(r.amount) for r in loaded] == ["10.00", "5.00", "1.50"]
    assert loaded[1].from_account is None


def test_publish_ledger_messages_round_trip(spark, sf):
    published = ledger.publish_ledger_job(spark, sf)
    loaded = ledger.load_ledger(ledger.ledger_lines(spark, sf))
    assert published.count() == loaded.count()
    sample = published.limit(200).collect()
    for r in sample:
        key = json.loads(r.key)
        assert key == {"id": None, "fromAccount": r.from_account, "toAccount": r.to_account}
        assert r.region in ledger.REGIONS
    again = {r.id: r.region for r in ledger.publish_ledger_job(spark, sf).collect()}
    assert all(again[r.id] == r.region for r in sample)


# --- accounts --------------------------------------------------------------------------------------


def test_account_totals_from_avro_records(spark):
    """Amounts of both signs, zero, a single row, and ids that differ in case only; all made up."""
    from tributary.schemas import ACCOUNT_TRANSACTION
    from tributary.sources.files import write_records

    rows = [(f"r{i}", ("k", "K", "")[i % 3], (-1) ** i * i / 4, 0) for i in range(12)] + [("z", "zero", 0.0, -5)]
    folder = tempfile.mkdtemp(prefix="records-")
    write_records(spark.createDataFrame(rows, "transactionId string, accountId string, amount double, timestamp long"), folder + "/account_txns.parquet", ACCOUNT_TRANSACTION)
    out = accounts.account_totals_job(spark, folder, fmt="org.apache.spark.sql.avro.AvroFileFormat")
    want = {}
    for _, account, amount, _ in rows:
        want[account] = want.get(account, 0.0) + amount
    assert dict(map(tuple, out.collect())) == want


def test_approx_quantiles_within_rank_bound(spark, sf):
    amounts = sorted(r.amount for r in spark.read.parquet(os.path.join(sf, "account_txns.parquet")).collect())
    n = len(amounts)
    cuts = accounts.approx_amount_quantiles_job(spark, sf).orderBy("i").collect()
    assert cuts[0].value == amounts[0] and cuts[-1].value == amounts[-1]
    for c in cuts:
        target = 1 + c.i * (n - 1) / 4
        lo = amounts.index(c.value) + 1
        hi = n - amounts[::-1].index(c.value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert [c.value for c in cuts] == sorted(c.value for c in cuts)


def test_approx_distinct_users_within_bound(spark, sf):
    r = activity.approx_distinct_users_job(spark, sf).first()
    assert r.within and abs(r.approx_users - r.exact_users) <= 0.2 * r.exact_users
    for t in activity.approx_distinct_users_per_type_job(spark, sf).collect():
        if t.exact_users < 128:
            assert t.approx_users == t.exact_users
        assert abs(t.approx_users - t.exact_users) <= 0.2 * t.exact_users


def test_sample_per_type_is_stable_and_sized(spark, sf):
    first = sorted(map(tuple, activity.sample_events_per_type_job(spark, sf).collect()))
    assert first == sorted(map(tuple, activity.sample_events_per_type_job(spark, sf).collect()))
    events = spark.read.parquet(os.path.join(sf, "user_events.parquet"))
    sizes = {r.eventType: min(5, r.n) for r in events.groupBy("eventType").agg(F.count("*").alias("n")).collect()}
    got = {}
    for _, t, _ in first:
        got[t] = got.get(t, 0) + 1
    assert got == sizes
    all_rows = set(map(tuple, events.select("userId", "eventType", "timestamp").collect()))
    assert set(first) <= all_rows


# --- binary transfer records ------------------------------------------------------------------


def test_transfer_codec_matches_python(spark):
    import math
    import random

    from tributary.functions.records import decode_transfers, encode_transfers

    rnd = random.Random(9)
    specials = [0.0, -0.0, 1.0, -1.0, 5e-324, -5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
                float("inf"), float("-inf"), float("nan"), 100.0, 100.00000000000001, 0.1, 123.45]
    amounts = specials + [rnd.uniform(-1e6, 1e6) for _ in range(200)] + [rnd.choice([1, -1]) * 10 ** rnd.uniform(-320, 308) for _ in range(200)]
    names = ["", "A", "AC0000000001", "é€😀", "x" * 63, "y" * 64, "z" * 300]
    records = [(rnd.choice(names), rnd.choice(names), a) for a in amounts] + [("w" * 9000, "v", 1.5)]
    values = [encode_transfer(*r) for r in records]
    values += [v[:-1] for v in values[:20]] + [v + b"\x00" for v in values[:20]] + [b"\x00\x00\x00\x00\x01" + v for v in values[:20]]
    values += [b"", b"\x80", b"\x02\xff" + bytes(8), b"\x01" + bytes(8), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    decoded = {r.i: r._transfer for r in decode_transfers(df).collect()}
    for i, v in enumerate(values):
        want = decode_transfer(v)
        got = decoded[i]
        if want is None:
            assert got is None, (i, v)
            continue
        assert (got.from_account, got.to_account) == want[:2]
        assert (math.isnan(got.amount) and math.isnan(want[2])) or (got.amount == want[2] and math.copysign(1, got.amount) == math.copysign(1, want[2])), (i, got.amount, want[2])
    back = encode_transfers(spark.createDataFrame(records, "s string, d string, a double"), "s", "d", "a", "v")
    for r, v in zip(back.collect(), values):
        assert bytes(r.v) == v


def test_forward_high_value_binary_matches_python(spark, sf):
    msgs = spark.read.parquet(os.path.join(sf, "transfer_records.parquet")).collect()
    want = []
    for m in msgs:
        rec = decode_transfer(bytes(m.value) if m.value is not None else None)
        if rec and rec[2] > 100:
            want.append((m.partition, m.offset, *rec))
    got = [tuple(r) for r in transfers.forward_high_value_binary_job(spark, sf).collect()]
    assert sorted(got) == sorted(want)


# --- documents and exports ---------------------------------------------------------------------


def test_holder_json_and_xml_read_back(spark, sf):
    src = {r.id: r.asDict() for r in spark.read.parquet(os.path.join(sf, "holders.parquet")).collect()}
    for r in holders.export_holders_json_job(spark, sf).collect():
        assert json.loads(r.json) == {k: v for k, v in src[r.id].items() if v is not None}
    for r in holders.export_holders_xml_job(spark, sf).collect():
        el = ET.fromstring(r.xml)
        assert el.tag == "holder"
        back = {c.tag: c.text or "" for c in el}
        want = {k: (str(v) if k == "age" else v) for k, v in src[r.id].items() if v is not None}
        assert back == want


def test_double_bytes_are_little_endian():
    assert encode_transfer("", "", 1.0)[2:] == struct.pack("<d", 1.0)


def test_landing_files_round_trip_through_numbered_lines(spark, sf):
    from tributary.sources.files import read_numbered_lines

    table = spark.read.parquet(os.path.join(sf, "customer_files.parquet")).collect()
    folder = tempfile.mkdtemp(prefix="landing-")
    by_file = {}
    for r in table:
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    names = {}
    for i, (path, lines) in enumerate(sorted(by_file.items())):
        names[path] = f"f{i:04d}.csv"
        with open(os.path.join(folder, names[path]), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(lines)))
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in read_numbered_lines(spark, folder).collect())
    want = sorted((names[r.file_path], r.line_no, r.line) for r in table)
    assert got == want


class Recorder:
    """A customer service that keeps each request as a file, and fails for customers of one country."""

    def __init__(self, folder, refused):
        self.folder, self.refused = folder, refused
        self.cache_key = ("recorder", folder)

    def __call__(self):
        folder, refused = self.folder, self.refused

        def send(body):
            if json.loads(body)["country"] == refused:
                raise ConnectionError("refused")
            with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
                fh.write(body)

        return send


def test_clean_customers_posts_and_writes_every_row(spark, sf):
    import glob

    from tributary.session import OUTPUT_DIR_CONF

    fields = ["customer_id", "first_name", "last_name", "email", "country", "status"]
    requests, out_root = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="clean-out-")
    spark.conf.set(OUTPUT_DIR_CONF, out_root)
    try:
        rows = customers.clean_customers_job(spark, sf, sender=Recorder(requests, "FR")).collect()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    (job_dir,) = glob.glob(os.path.join(out_root, "clean_customers", "*"))
    want = sorted(tuple(r[c] for c in fields) for r in rows)
    posted = []
    for name in os.listdir(requests):
        with open(os.path.join(requests, name), encoding="utf-8") as fh:
            request = json.load(fh)
        posted.append(tuple(request[c] for c in fields))
    # A refused request is counted, and the job goes on.
    assert sorted(posted) == [r for r in want if r[4] != "FR"] and len(posted) < len(want)
    failures = spark.read.json(os.path.join(job_dir, "post_failures")).first()
    assert failures.failed_posts == len(want) - len(posted)
    written = spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", True).option("escape", '"').csv(os.path.join(job_dir, "csv"))
    assert sorted(map(tuple, written.collect())) == want


def test_quoted_fields_keep_control_characters(spark):
    lines = ['a,"b,c",d', 'x\x01y,"q\x01,r",', '"say ""hi"", you",,', "plain,,", '"open,end', ""]
    got = [r.f for r in spark.createDataFrame(list(enumerate(lines)), "i int, line string").orderBy("i").select(customers.quoted_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b,c", "d"], ["x\x01y", "q\x01,r", ""], ['say "hi", you', "", ""], ["plain", "", ""], ['"open', "end"], [""]]


def test_archived_transfers_come_back_exactly(spark, tables):
    """All decodable values are in the record files, bit for bit; all others are set aside unchanged."""
    folder = tempfile.mkdtemp(prefix="archive-")
    rows = transfers.archive_transfers_job(spark, tables, folder=folder).collect()
    messages = spark.read.parquet(os.path.join(tables, "transfer_records.parquet"))
    values = [bytes(r.value) if r.value is not None else None for r in messages.select("value").collect()]
    want = [d for d in map(decode_transfer, values) if d is not None]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))
    rejects = spark.read.parquet(os.path.join(folder, "rejects"))
    assert rejects.columns == messages.columns and rejects.count() == len(values) - len(want) > 0
    assert rejects.join(messages, messages.columns[:3]).count() == rejects.count()


def test_customer_versions_do_not_depend_on_the_blocks(spark, tables):
    """Blocks of three lines cut nearly every customer's lines apart."""
    from tributary.plans import customer_history as history

    rows = customers.warehouse_rows(customers.customer_lines(spark, tables), keep=customers.KEY)
    small, large = (sorted(map(tuple, history.customer_history(rows, n).collect())) for n in (3, history.BLOCK_LINES))
    assert small == large and len(small) > 0
    assert sum(r[7] for r in small) == rows.count()


def test_funnel_over_days(spark):
    """Steps that only count in order, within a second, over midnight and over several days; made-up users."""
    day = 86_400
    users = {
        1: [("view", 5), ("click", 5), ("purchase", 5)],
        2: [("purchase", 1), ("click", 2), (" VIEW\t", 3), ("click", day + 1), ("purchase", day), ("purchase", 5 * day)],
        3: [("click", 10), ("purchase", 20)],
        4: [("view", day - 1), ("click", day), ("view", 3 * day), ("purchase", 3 * day)],
        5: [("login", 1)],
    }
    want = {1: (5, 5, 5, 3), 2: (3, day + 1, 5 * day, 3), 3: (None, None, None, 0), 4: (day - 1, day, 3 * day, 3), 5: (None, None, None, 0)}
    df = spark.createDataFrame([(u, k, t) for u, events in users.items() for k, t in events * 2], "userId long, eventType string, timestamp long")
    found = activity.purchase_funnel(df).select("userId", *(F.unix_seconds(c) for c in ("viewed_at", "clicked_at", "purchased_at")), "steps")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
