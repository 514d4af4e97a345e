"""Sources and sinks: topic folders, listed files, record files, catalog tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tributary.schemas import CONTACT
from tributary.sources.files import read_listed_files, read_records, write_lines, write_records
from tributary.sources.tables import append_table
from tributary.sources.topics import message_columns, read_topic, write_topic, write_topic_stream


def _messages(spark):
    # Made-up topic messages for the test.
    rows = [
        ("t", 0, 0, dt.datetime(2025, 6, 1), b"k1", b'{"a":1}', [("region", b"east")]),
        ("t", 0, 1, dt.datetime(2025, 6, 1, 0, 0, 1), None, b"x", []),
    ]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, headers array<struct<key:string,value:binary>>"
    return spark.createDataFrame(rows, schema)


def test_topic_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="topic-") + "/t"
    src = _messages(spark)
    write_topic(src, topic="t", path=folder)
    back = read_topic(spark, path=folder)
    assert sorted(map(tuple, back.select("offset", "key", "value").collect())) == sorted(map(tuple, src.select("offset", "key", "value").collect()))
    out = tempfile.mkdtemp(prefix="topic-out-")
    stream = read_topic(spark, path=folder, stream=True).select(*message_columns(F.col("key"), F.col("value"), F.col("headers")))
    q = write_topic_stream(stream, out + "/ckpt", topic="copy", path=out + "/data")
    q.processAllAvailable()
    q.stop()
    assert spark.read.parquet(out + "/data").count() == 2


def test_read_listed_files(spark):
    """Each way to end a line, empty lines, a last line without an end, an empty file and one not in the list."""
    folder = tempfile.mkdtemp(prefix="listed-")
    texts = {"a [1].txt": b"one\n\n two \r\nthree\rfour", "b%20.txt": b"\n", "empty.txt": b"", "other.txt": b"no", "long.txt": "é\u2028\x0b\n".encode() * 25_000}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text)
    paths = spark.createDataFrame([(os.path.join(folder, n), n) for n in texts if n != "other.txt"], "path string, name string")
    found = read_listed_files(paths)
    assert found.columns == ["path", "name", "line_no", "line"]
    got = sorted((r.name, r.line_no, r.line) for r in found.where("name <> 'long.txt'").collect())
    assert got == [("a [1].txt", 1, "one"), ("a [1].txt", 2, ""), ("a [1].txt", 3, " two "), ("a [1].txt", 4, "three"), ("a [1].txt", 5, "four"), ("b%20.txt", 1, "")]
    long = found.where("name = 'long.txt'").agg(F.count_distinct("line_no").alias("n"), F.max("line_no").alias("last"), F.collect_set("line").alias("lines")).first()
    assert (long.n, long.last, long.lines) == (25_000, 25_000, ["é\u2028\x0b"])


def test_a_listed_file_that_is_missing_fails_the_job(spark):
    paths = spark.createDataFrame([(tempfile.mkdtemp(prefix="listed-") + "/none.txt",)], "path string")
    with pytest.raises(Exception, match="none.txt"):
        read_listed_files(paths).collect()


@pytest.mark.parametrize("header", [None, "a,b"])
def test_lines_are_written_as_given_with_their_extension(spark, header):
    folder = tempfile.mkdtemp(prefix="lines-") + "/out"
    lines = [' "x", y ', "a\\b", "tab\tend\t", "'"]
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), folder, shards=1, header=header, suffix=".jsonl")
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert name.endswith(".jsonl")
    with open(os.path.join(folder, name), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ([header] if header else []) + lines


def test_avro_records_with_required_fields(spark):
    folder = tempfile.mkdtemp(prefix="avro-")
    # Made-up contacts for the test.
    good = spark.createDataFrame([("1", "Ann", None, 30), ("2", "Bo", "", None)], "id string, name string, email string, age int")
    write_records(good, folder + "/ok", CONTACT)
    back = read_records(spark, folder + "/ok", CONTACT)
    assert sorted(map(tuple, back.collect())) == [("1", "Ann", None, 30), ("2", "Bo", "", None)]
    bad = spark.createDataFrame([(None, "X", None, None)], "id string, name string, email string, age int")
    with pytest.raises(Exception):
        write_records(bad, folder + "/bad", CONTACT)


def test_append_table_twice(spark):
    from tributary.schemas import WAREHOUSE_CUSTOMER

    folder = tempfile.mkdtemp(prefix="table-")
    rows = spark.createDataFrame([("1", "A B", "a@x.io", True)], "customer_id string, name string, email string, is_active boolean")
    name = "customers_append_check"
    append_table(rows, name, WAREHOUSE_CUSTOMER, path=folder + "/t")
    append_table(rows, name, WAREHOUSE_CUSTOMER, path=folder + "/t")
    assert spark.read.table(name).count() == 2
    spark.sql(f"DROP TABLE {name}")
