"""Find license notices in texts, also edited ones, in column functions only.

Every run of a few words of a text is looked up among those of the known
notices.  A run found at word p of the text and word q of a notice votes for the
diagonal p - q: an unchanged copy puts all its votes on one diagonal, and each
word added or lost moves the rest to a neighbouring one.  Diagonals close to each
other are therefore merged before a copy is judged by how much of the notice it
holds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents, written
from tributary.llm.license_notices import NOTICES, PHRASES
from tributary.operators.rows import with_column_once

GRAM_WORDS = 4
MAX_SHIFT = 3
MIN_SHARE = 0.8


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of letters, digits and all characters beyond ASCII."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _gram_hash(word: Column, i: Column, size: int) -> Column:
    return F.xxhash64(word, *(F.get("words", i + n) for n in range(1, size)))


def _gram(i: Column, size: Column | int) -> Column:
    return F.array_join(F.slice("words", i + 1, size), " ")


def notice_grams(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row for each run of words of each notice: ``notice, label, n, size, at, gram, hash``.

    Runs have ``GRAM_WORDS`` words, or all words of a shorter notice.
    """
    listed = F.array(*(F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for i, (label, text) in enumerate(notices)))
    rows = with_column_once(spark.range(1).select(F.inline(listed)), "words", plain_words(F.col("text")))
    rows = rows.withColumn("n", F.size("words")).withColumn("size", F.least("n", F.lit(GRAM_WORDS)))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("size"))).alias("at"))
    hashed = F.lit(None).cast("long")
    for size in range(1, GRAM_WORDS + 1):
        hashed = F.when(F.col("size") == size, _gram_hash(F.get("words", F.col("at")), F.col("at"), size)).otherwise(hashed)
    return rows.select("notice", "label", "n", "size", "at", _gram(F.col("at"), F.col("size")).alias("gram"), hashed.alias("hash"))


def _marks(grams: DataFrame) -> Column:
    """Places in ``words`` where a run of a notice stands, with its words."""
    known: dict[int, list[int]] = {}
    for row in grams.select("size", "hash").distinct().collect():
        known.setdefault(row["size"], []).append(row["hash"])
    return F.concat(*(_places(size, hashes) for size, hashes in sorted(known.items())))


def _places(size: int, hashes: list[int]) -> Column:
    """Places in ``words`` of the runs of ``size`` words with one of these hashes."""
    places = F.transform("words", lambda word, i: F.when(_gram_hash(word, i, size).isin(hashes), i))
    known = F.filter(places, lambda i: i.isNotNull())
    return F.transform(known, lambda i: F.struct(i.alias("place"), _gram(i, size).alias("gram")))


def _copies(marks: DataFrame, grams: DataFrame) -> DataFrame:
    """``number, label, start, end, share`` of each copy of a notice among ``number, place, gram``."""
    votes = marks.join(F.broadcast(grams.drop("hash")), "gram").withColumn("diagonal", F.col("place") - F.col("at"))
    diagonals = votes.groupBy("number", "notice", "label", "n", "size", "diagonal").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("at").alias("at")
    )
    along = Window.partitionBy("number", "notice").orderBy("diagonal")
    reach = F.least(F.lit(MAX_SHIFT), F.floor(F.col("n") / 8))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > reach, F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("number", "notice", "label", "n", "size", "copy")
        .agg(F.min("first").alias("start"), (F.max("last") + F.col("size")).alias("end"), F.flatten(F.collect_list("at")).alias("at"))
    )
    held = F.size(F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + F.col("size") - 1)))))
    share = held / F.greatest(F.col("n"), F.col("end") - F.col("start"))
    return merged.select("number", "label", "start", "end", share.alias("share")).where(F.col("share") >= MIN_SHARE)


def find_licenses(documents: DataFrame, notices: Sequence[tuple[str, str]] = PHRASES + NOTICES, text: str = "text") -> DataFrame:
    """``documents`` without the text column, with ``n_words`` and ``licenses``.

    ``licenses`` is an array of ``start, end, label, share``, ordered by place:
    words are numbered from 0, the end is exclusive, and ``share`` is how much of
    the notice the place holds, at least ``MIN_SHARE``.  A null or empty text has
    no words and no licenses.  Input columns named ``n_words`` or ``licenses`` are
    replaced.  ``notices`` is a list kept in the program, so its runs of words are
    sent to every task.
    """
    others = [c for c in documents.columns if c not in (text, "n_words", "licenses")]
    kept = F.struct(*(F.col(f"`{c}`") for c in others), F.lit(None).cast("int").alias("_"))
    rows = documents.select(kept.alias("document"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    grams = notice_grams(documents.sparkSession, notices)
    rows = with_column_once(rows, "words", plain_words(F.col("text")))
    rows = rows.select(F.monotonically_increasing_id().alias("number"), "document", F.size("words").cast("long").alias("n_words"), _marks(grams).alias("marks"))
    rows = written(rows, "license_marks")
    found = _copies(rows.where(F.size("marks") > 0).select("number", F.inline("marks")), grams)
    licenses = found.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "share"))).alias("licenses"))
    none = F.array().cast("array<struct<start:int,end:int,label:string,share:double>>")
    joined = rows.drop("marks").join(licenses, "number", "left")
    return joined.select(*(F.col(f"document.`{c}`") for c in others), "n_words", F.coalesce("licenses", none).alias("licenses"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses every document names or holds, where its license phrases stand, and how sure that is."""
    found = find_licenses(read_documents(spark, tables_dir, "doc_id", "text"))
    phrases = [label for label, _ in PHRASES]
    rows = found.withColumn("places", F.filter("licenses", lambda x: x["label"].isin(phrases)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["start"])).cast("long").alias("last_word"),
        labels("places").alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
