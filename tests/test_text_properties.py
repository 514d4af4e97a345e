"""Property tests: Spark string rules against plain-Python versions of Java's rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.functions.text import java_trim, letter_words, nonword_split, split_drop_trailing

ALPHABET = st.sampled_from(list("ab,, \t\x01é-_9Z"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def java_split(s: str, sep_pattern: str) -> list[str]:
    """Java's String.split(regex): trailing empty strings removed; a leading
    empty string only when the input starts with a non-empty match."""
    if s == "":
        return [""]
    parts = re.split(sep_pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim_py(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


@settings(max_examples=5, deadline=None)
@given(LINES)
def test_string_rules_match_java(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select(
        split_drop_trailing("s").alias("a"),
        nonword_split("s").alias("b"),
        java_trim("s").alias("c"),
        letter_words("s").alias("d"),
    ).collect()
    for s, r in zip(lines, got):
        assert r.a == java_split(s, ","), s
        assert r.b == java_split(s, r"[^A-Za-z0-9_]+"), s
        assert r.c == java_trim_py(s), s
        assert r.d == re.findall(r"[^\W\d_]+", s), s
