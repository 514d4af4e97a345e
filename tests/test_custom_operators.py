"""Python-function operators and small sources."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tributary.operators.custom import combine_with, compose, expand_with, map_with
from tributary.operators.rows import render_lines
from tributary.sources.files import literal_table, sequence_source
from tributary.sources.taps import tap


def test_map_with_equals_builtin_upper(spark):
    df = spark.createDataFrame([("ab",), ("Cd",)], "s string")
    out = map_with(df, "s", lambda s: s.str.upper(), "string", "u")
    assert [r.u for r in out.collect()] == [r.u for r in df.select(F.upper("s").alias("u")).collect()]


def test_expand_with_splits_words_and_sets_up_once(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "s string")

    def words(pdf, sep):
        return pd.DataFrame({"w": [w for line in pdf["s"] for w in line.split(sep) if w]})

    out = expand_with(df, words, "w string", setup=lambda: " ")
    assert sorted(r.w for r in out.collect()) == ["a", "b", "c"]


def test_combine_with_totals_characters_per_user(spark):
    # Made-up chat messages for the test.
    msgs = [("alice", "hello"), ("bob", "hi there"), ("alice", "how's"), ("bob", "good!!!"), ("alice", "x")]
    df = spark.createDataFrame(msgs, "user string, text string").repartition(3)

    def partial(pdf):
        return pdf.assign(chars=pdf["text"].str.len()).groupby("user", as_index=False)["chars"].sum()

    def merge(pdf):
        return pd.DataFrame({"user": [pdf["user"].iloc[0]], "chars": [int(pdf["chars"].sum())]})

    out = combine_with(df, ["user"], partial, merge, "user string, chars long", "user string, chars long")
    assert dict(map(tuple, out.collect())) == {"alice": 11, "bob": 15}


def test_compose_chains_steps(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    step = compose(lambda d: d.filter("v > 1"), lambda d: d.withColumn("w", F.col("v") * 10))
    assert [r.w for r in df.transform(step).collect()] == [20, 30]


def test_render_lines_and_sources(spark):
    counts = literal_table(spark, [("ab", 2), ("c", None)], "word string, n int")
    assert [r.line for r in render_lines(counts, "%s: %s", ["word", "n"]).collect()] == ["ab: 2", "c: null"]
    assert [r.value for r in sequence_source(spark, 3, 6).collect()] == [3, 4, 5]


def test_tap_counts_without_changing_rows(spark):
    df = spark.range(7)
    tapped, obs = tap(df, "seen")
    assert tapped.count() == 7
    assert obs.get["rows"] == 7


def test_folder_sender_paths():
    import pytest

    from tributary.sources.services import local_folder

    assert local_folder("file:/tmp/x") == "/tmp/x"
    assert local_folder("file:///tmp/x") == "/tmp/x"
    assert local_folder("/tmp/x") == "/tmp/x"
    with pytest.raises(ValueError):
        local_folder("hdfs://nn/x")


def test_read_numbered_lines_across_splits(spark):
    import os
    import tempfile

    from tributary.sources.files import read_numbered_lines

    folder = tempfile.mkdtemp(prefix="lines-")
    want = []
    for f, n in (("a.txt", 5), ("b.txt", 40000), ("c.txt", 0), ("d.txt", 3)):
        lines = [f"{f} line {i} " + "x" * (i % 37) for i in range(1, n + 1)]
        with open(os.path.join(folder, f), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if lines else ""))
        want += [(f, i, line) for i, line in enumerate(lines, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in got) == sorted(want)


def test_write_lines_keeps_lines_exact(spark):
    import glob
    import os
    import tempfile

    from tributary.sources.files import write_lines

    folder = tempfile.mkdtemp(prefix="lines-out-")
    df = spark.createDataFrame([("  padded  ",), ('a,"b"',), ("\ttab",)], "line string").coalesce(1)
    write_lines(df, folder + "/h", header="x,y", suffix=".csv")
    write_lines(df, folder + "/t")
    (h,) = glob.glob(folder + "/h/part-*.csv")
    assert open(h, encoding="utf-8").read() == 'x,y\n  padded  \na,"b"\n\ttab\n'
    (t,) = [f for f in glob.glob(folder + "/t/part-*") if not f.endswith(".crc")]
    assert open(t, encoding="utf-8").read() == '  padded  \na,"b"\n\ttab\n'
    assert os.path.exists(folder + "/h/_SUCCESS")


def test_write_csv_round_trips_untrimmed_fields(spark):
    import tempfile

    from tributary.sources.files import read_csv, write_csv

    folder = tempfile.mkdtemp(prefix="csv-out-") + "/c"
    rows = [("1", " CA", "a, b"), ("2", 'q"x', "  ")]
    df = spark.createDataFrame(rows, "id string, country string, name string")
    write_csv(df, folder)
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert read_csv(spark, folder, df.schema).count() == 2
