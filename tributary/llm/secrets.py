"""Find credentials in texts, in column functions only.

Known shapes are found by pattern.  Other long strings are candidates, judged by
the Shannon entropy of a window that slides over them, against the limit of their
class of characters; strings on an allow-list of harmless values are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents
from tributary.llm.matches import listed, located, split_at_matches

ASSIGNMENT = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Kind, pattern, text that every match contains.
KNOWN_SHAPES = (
    ("assign", ASSIGNMENT, ""),
    ("access", r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", ""),
)
MIN_ASSIGNED = 6

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
WINDOW = 20
# Class of characters, what a string of the class looks like, least bits per character of its best window.
CLASSES = (
    ("hexadecimal", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.8),
    ("alphanumeric", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]+$", 3.6),
    ("base64", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$", 3.8),
    ("lower case with digits", r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*$", 3.5),
    ("upper case with digits", r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*$", 3.45),
    # Long words of ordinary language reach 3.6.
    ("letters", r"^[A-Za-z]+=*$", 3.75),
    # Names and addresses joined by signs; digits alone never get here.
    ("other", r"", 3.9),
)
# Values that documentation uses as examples, identifiers and paths.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|your[_-]|xxxx|0123456789|abcdefgh"
    r"|^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^/?(?:[a-z0-9_-]+/){2,}[a-z0-9_-]*$"
)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    The counts of the window's characters and the sum over ``n * log2(n)`` are
    changed for the character that enters and the one that leaves, never counted
    anew.  Strings shorter than the window give 0.
    """
    letters = F.split(value, "")
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    size = F.char_length(value)
    coded = F.struct(F.array_distinct(letters).alias("alphabet"), letters.alias("letters"))

    def over(text: Column) -> Column:
        codes = F.transform(text["letters"], lambda c: F.array_position(text["alphabet"], c).cast("int"))
        return F.struct(codes.alias("codes"), F.size(text["alphabet"]).alias("kinds"))

    def best(text: Column) -> Column:
        def count(counts: Column, code: Column) -> Column:
            return F.element_at(counts, code)

        def step(state: Column, i: Column) -> Column:
            enters = F.element_at(text["codes"], i)
            leaves = F.when(i > window, F.element_at(text["codes"], F.greatest(i - window, F.lit(1)))).otherwise(0)
            counts = F.transform(
                state["counts"],
                lambda n, k: n + F.when(k + 1 == enters, 1).otherwise(0) - F.when(k + 1 == leaves, 1).otherwise(0),
            )
            came, went = count(state["counts"], enters), count(state["counts"], F.greatest(leaves, F.lit(1)))
            change = F.when(enters == leaves, 0.0).otherwise(
                F.element_at(weight, came + 2)
                - F.element_at(weight, came + 1)
                + F.when(leaves > 0, F.element_at(weight, F.greatest(went, F.lit(1))) - F.element_at(weight, went + 1)).otherwise(0.0)
            )
            total = state["total"] + change
            entropy = F.when(i >= window, math.log2(window) - total / window).otherwise(0.0)
            return F.struct(
                counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best")
            )

        start = F.struct(F.array_repeat(F.lit(0), text["kinds"]).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(text["codes"])), start, step, lambda state: state["best"])

    once = F.transform(F.transform(F.array(coded), over), best)
    return F.when(size >= window, F.element_at(once, 1)).otherwise(0.0)


def _looks_random(value: Column) -> Column:
    """True if the string's best window reaches the limit of the first class that it fits."""
    limit = F.lit(None).cast("double")
    for _, shape, bits in reversed(CLASSES):
        limit = F.when(value.rlike(shape), bits).otherwise(limit)
    return limit.isNotNull() & ~value.rlike(ALLOWED) & (window_entropy(value) >= limit)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.char_length(F.regexp_extract(value, ASSIGNMENT, 2)) >= MIN_ASSIGNED
    return F.lit(True)


def with_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the column ``secrets``: an array of ``start, rank, end, kind, value``.

    Kinds are ``assign``, ``access``, ``hex`` and, for other random-looking strings
    that overlap none of these, ``entropy``.  Spans are ordered by start, then by
    kind in that order; they count code points.  A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    shapes = (*KNOWN_SHAPES, ("entropy", CANDIDATE, ""))
    for kind, pattern, hint in shapes:
        parts = split_at_matches(whole, pattern)
        if hint:
            parts = F.when(F.contains(whole, F.lit(hint)), parts).otherwise(F.array(whole))
        documents = documents.withColumn(f"_parts_{kind}", parts)

    def spans(rank: int, kind: str, good) -> Column:
        return F.transform(
            F.filter(located(F.col(f"_parts_{kind}")), good),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")
            ),
        )

    known = [
        spans(rank, kind, lambda m: _confirmed(kind, m["value"])) for rank, (kind, _, _) in enumerate(KNOWN_SHAPES)
    ]
    documents = documents.withColumn("secrets", F.array_sort(F.concat(*known)))
    random = spans(
        len(known),
        "entropy",
        lambda m: _looks_random(m["value"])
        & ~F.exists("secrets", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])),
    )
    return documents.withColumn("secrets", F.array_sort(F.concat("secrets", random))).drop(*(f"_parts_{kind}" for kind, _, _ in shapes))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = with_secrets(read_documents(spark, tables_dir, "doc_id", "text"))
    spans = F.col("secrets")
    counts = [
        F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind, _, _ in KNOWN_SHAPES
    ]
    known = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"))
