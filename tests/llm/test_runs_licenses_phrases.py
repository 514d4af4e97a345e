"""Periodic runs, license notices and phrases, against plain Python versions on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm import licenses, periods, phrases
from tributary.llm.license_notices import NOTICES, PHRASES

# Odd rows: nulls, empty and blank texts, repeated rows, and columns named like the operators' own.
SCHEMA = "doc_id long, text string, lang string, runs string, words string, licenses string, `a.b` int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, "a b " * 9, "en"), (1, "a b " * 9, "en"), (2, None, None), (3, "", "en"), (None, "All rights reserved.", None), (5, " \t\n", ""), (6, "x " * 30_000, "de")]
    return spark.createDataFrame([(i, t, lang, "r", "w", "l", 7) for i, t, lang in texts], SCHEMA).repartition(3)


def plain_runs(words, least):
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length, stretch = i - start + period, words[start : i + period]
                smallest = not any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, period))
                if length >= max(least, 2 * period) and smallest:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trying_every_period():
    random_ = random.Random(3)
    count = 0
    for _ in range(1500):
        words = random_.choices("abcde"[: random_.randint(1, 5)], k=random_.randint(0, 60))
        if words and random_.random() < 0.6:
            words = [words[i % random_.choice([3, 7, len(words)])] if random_.random() < 0.02 else words[i % 9 % len(words)] for i in range(len(words))]
        want = plain_runs(words, periods.MIN_WORDS)
        assert periods.find_runs(words) == want
        count += len(want)
    assert count > 500


def test_run_report_on_odd_rows(spark, odd):
    rows = {(r.doc_id, r.n_runs): r for r in periods.run_report(odd).collect()}
    assert len(rows) == 6 and periods.run_report(odd).count() == 7
    first = rows[1, 1]
    assert (first.start, first.length, first.period, first.exponent_milli) == (0, 18, 2, 9000)
    assert first.runs_sha256 == hashlib.sha256(b"0,18,2\n").hexdigest() and first.collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    for key in ((2, 0), (3, 0), (5, 0)):
        assert rows[key].start is None and rows[key].runs_sha256 == rows[key].collapsed_sha256 == nothing
    assert rows[6, 1].length == 30_000
    assert periods.with_runs(odd).columns == ["doc_id", "lang", "words", "licenses", "a.b", "runs", "collapsed"]
    assert periods.run_report(odd.limit(0)).collect() == []


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_license_phrases_equal_a_plain_search(spark):
    random_ = random.Random(4)
    parts = ["CC", "by", "cc-by", "General Public", "license", "all rights", "Reserved", "é", "K", "x,", "\n", "GNU"]
    texts = [" ".join(random_.choices(parts, k=random_.randint(0, 60))) for _ in range(300)] + [None, ""]
    found = licenses.find_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), PHRASES)
    got = {r.i: (r.n_words, [(x.start, x.end, x.label) for x in r.licenses]) for r in found.collect()}
    for i, text in enumerate(texts):
        words = plain_words(text)
        want = []
        for label, phrase in PHRASES:
            phrase = phrase.split()
            want += [(n, n + len(phrase), label) for n in range(len(words)) if words[n : n + len(phrase)] == phrase]
        assert got[i] == (len(words), sorted(want))


def test_edited_notices_are_found_and_other_texts_are_not(spark):
    random_ = random.Random(5)
    filler = lambda k: " ".join("".join(random_.choices("abcdefgh", k=5)) for _ in range(k))
    rows, want = [], []
    for number, (label, notice) in enumerate(NOTICES):
        words = notice.split()
        if len(words) >= 40:
            words[17:18] = ["altogether", "changed"]  # one word replaced by two moves the rest to the next diagonal
        rows += [(number, f"{filler(50)} {' '.join(words)} {filler(30)}"), (number + 100, filler(300))]
        want.append((number, label))
        # Half a notice is no license.
        if len(words) >= 40:
            rows.append((number + 200, " ".join(words[: len(words) // 2])))
    found = {r.i: [x.label for x in r.licenses] for r in licenses.find_licenses(spark.createDataFrame(rows, "i int, text string"), NOTICES).collect()}
    for number, label in want:
        assert label in found[number]
        assert found[number + 100] == []
        assert label == "apache-2.0" or found.get(number + 200, []) == []


def test_licenses_on_odd_rows(spark, odd):
    found = licenses.find_licenses(odd)
    assert found.columns == ["doc_id", "lang", "runs", "words", "a.b", "n_words", "licenses"]
    rows = found.collect()
    assert len(rows) == 7 and sorted(r.n_words for r in rows) == [0, 0, 0, 3, 18, 18, 30_000]
    assert [[x.label for x in r.licenses] for r in rows if r.licenses] == [["reserved"]]
    assert licenses.find_licenses(odd.limit(0)).collect() == []


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {part for p, a in known.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * known[part]}
        ranked = []
        for p, a in known.items():
            if p not in held:
                score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_counting_all_of_them(spark, top):
    """Words that are words of another language, languages named like words, and phrases that a sample misses."""
    random_ = random.Random(6)
    rows = []
    for _ in range(400):
        words = random_.choices(["en", "de", "a", "B", "ß", "of", "x-1", "zz", " "], weights=[9, 8, 7, 6, 5, 4, 3, 2, 1], k=random_.randint(0, 25))
        text = "".join(w + random_.choice([" ", "  ", "\t", " ", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((random_.choice(["en", "de", None, "und"]), text))
    rows += [("en", "only here " * 10), ("fr", None), ("fr", ""), (None, "...")]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, phrases.MIN_COUNT, top)


def test_a_missed_sample_and_a_full_table_change_nothing(spark):
    rows = [("en", f"one two three w{i % 7}") for i in range(60)] + [("en", "four five six")] * 10
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("text", F.upper("text"))
    whole = sorted(map(tuple, phrases.frequent_phrases(df, sample=1.0).drop("first", "last").collect()), key=str)
    assert whole == sorted(map(tuple, phrases.frequent_phrases(df, sample=0.0).drop("first", "last").collect()), key=str)
    assert len(whole) == 1 + 6 + 4 + 2  # all words, words, pairs, triples


def test_phrases_of_odd_rows(spark, odd):
    assert [(r.lang, r.phrase, r.a) for r in phrases.collocations(odd).orderBy("lang").collect()] == [("de", "x x x", 29_998), ("en", "a b a", 16), ("en", "b a b", 16)]
    assert phrases.collocations(odd.limit(0)).collect() == []
