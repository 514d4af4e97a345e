"""Find and mask personal data in texts, in column functions only.

Patterns propose spans, checksums and digit counts confirm them, and words just
before a span raise its score.  Patterns start only where a run of their
characters starts, so long runs take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents
from tributary.llm.matches import CONTEXT_CHARACTERS, digits, listed, located, split_at_matches

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3


class Kind(NamedTuple):
    """A kind of personal data: ``hint`` is a text that every match contains."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


def passes_luhn(value: Column) -> Column:
    """True if the digits of ``value`` pass the Luhn checksum."""
    doubled = F.transform(
        F.reverse(digits(value)), lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """True if an account number with its four leading characters moved to the end leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(turned)), F.lit(0), step) == 1


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.size(digits(value)).between(least, most)


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        r"mail|contact|write to",
        "@",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server",
        ".",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        passes_luhn,
        0.7,
        r"card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count(value, 8, 15),
        0.6,
        r"phone|\btel|mobile|call|fax",
        "+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
        passes_mod_97,
        0.8,
        r"iban|account|bank",
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda value: F.lit(True),
        0.3,
        r"\bssn\b|social security",
        "-",
    ),
)


def _parts(text: Column, kind: Kind) -> Column:
    cut = split_at_matches(text, kind.pattern)
    return F.when(F.contains(text, F.lit(kind.hint)), cut).otherwise(F.array(text)) if kind.hint else cut


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(before).rlike(kind.context)
    return F.lit(kind.score) + F.when(near, min(CONTEXT_SCORE, 1 - kind.score)).otherwise(0.0)


def with_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the column ``personal_data``: an array of ``kind, start, end, score, value``.

    Spans are ordered by kind, in the order of ``KINDS``, then by start; they count
    code points and may overlap between kinds.  A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    for kind in KINDS:
        documents = documents.withColumn(f"_parts_{kind.name}", _parts(whole, kind))
    spans = []
    for kind in KINDS:
        good = F.filter(
            located(F.col(f"_parts_{kind.name}")),
            lambda m: kind.confirmed(m["value"]) & (_score(kind, m["before"]) >= MIN_SCORE),
        )
        spans.append(
            F.transform(
                good,
                lambda m: F.struct(
                    F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _score(kind, m["before"]).alias("score"), m["value"].alias("value")
                ),
            )
        )
    return documents.withColumn("personal_data", F.concat(*spans)).drop(*(f"_parts_{kind.name}" for kind in KINDS))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each confirmed span of the text replaced by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after the other, so of overlapping spans the kind that
    comes first in ``KINDS`` is named.  A null text stays null.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(text).alias("masked"))
    for kind in KINDS:

        def mask(part: Column, i: Column) -> Column:
            before = F.right(F.element_at("parts", F.greatest(i, F.lit(1))), F.lit(CONTEXT_CHARACTERS))
            good = kind.confirmed(part) & (_score(kind, before) >= MIN_SCORE)
            return F.when((i % 2 == 1) & good, F.lit(f"[{kind.name.upper()}]")).otherwise(part)

        joined = F.array_join(F.transform("parts", mask), "")
        rows = rows.withColumn("parts", _parts(F.col("masked"), kind)).withColumn(
            "masked", F.when(F.size("parts") > 1, joined).otherwise(F.col("masked"))
        )
    return rows.select(F.col("document").withField(f"`{text}`", F.col("masked")).alias("document")).select("document.*")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = with_personal_data(read_documents(spark, tables_dir, "doc_id", "text"))
    spans = F.col("personal_data")
    base = ("email", "ip", "card", "phone")
    counts = [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
