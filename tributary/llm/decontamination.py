"""Find benchmark questions in documents, also those asked again with other numbers and names.

Texts are turned into templates: numbers, names and units become placeholders.
Windows of template words are looked up by hash, and a document holds a question
if enough of the question's windows follow each other there, give or take a few
words between them, and every value of the question was replaced by the same
value throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import pieces, read_documents, runs, span_hashes, text_bytes, window_hashes, written
from tributary.tables import read_table

WINDOW = 8
# A window needs this many words that are not placeholders.
LITERAL_WORDS = 4
# A document holds a question if it has at least this share of its windows, in order.
MIN_SHARE = 0.5
# Between two windows that follow each other, so many words may have come in or gone, as with a longer name.
MAX_SHIFT = 4
# The filter of question windows that each task gets: 2 MB, whatever the number of questions.
FILTER_BITS = 24

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ton tons tonnes ounce ounces ml l liter liters litre "
    "litres gallon gallons cup cups s sec min h hr second seconds minute minutes hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros usd eur gbp percent degrees mph kmh w kw v a hz kb mb gb"
).split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_DIGIT = _table(b"0123456789")
_CAPITAL = _table(bytes(range(65, 91)))
_WORD = _DIGIT | _CAPITAL | _table(bytes(range(97, 123))) | _table(bytes(range(128, 256)))
_POINT = _table(b".,")
_SENTENCE_END = _table(b".!?:;\n\"")


def _hash_word(word: str) -> int:
    letters = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(letters, np.array([0]), np.array([len(letters)]))[0])


_UNIT_HASHES = np.array(sorted(map(_hash_word, UNITS)), np.uint64)


def _lower(letters: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the Western European letters that UTF-8 writes as C3 80 to C3 9E."""
    lower = letters + 32 * _CAPITAL[letters].astype(np.uint8)
    second = letters[1:]
    lower[1:] += 32 * ((letters[:-1] == 0xC3) & (second >= 0x80) & (second <= 0x9E)).astype(np.uint8)
    return lower


class Template(NamedTuple):
    """Template words, and for each the hash of what stood in the text."""

    words: np.ndarray
    values: np.ndarray


def template(text: bytes) -> Template:
    """Lower-cased words of the text with placeholders for numbers, names and units.

    A number has a digit; a unit is a known unit word right after a number; a name
    is a capitalised word, not all in capitals, that doesn't begin a sentence, and neighbouring names
    make one.  Punctuation is left out.
    """
    parts = [_template(piece) for piece in pieces(text)]
    return Template(*(np.concatenate(column) for column in zip(*parts)))


def _template(text: bytes) -> Template:
    letters = np.frombuffer(text, np.uint8)
    inside, digit = _WORD[letters], _DIGIT[letters]
    inside[1:-1] |= _POINT[letters[1:-1]] & digit[:-2] & digit[2:]
    starts, ends = runs(inside)
    values = span_hashes(_lower(letters), starts, ends)
    count = lambda marks: np.concatenate([[0], np.cumsum(marks)])
    digits, stops = count(digit), count(_SENTENCE_END[letters])
    number = digits[ends] > digits[starts]
    unit, name = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    unit[1:] = np.isin(values[1:], _UNIT_HASHES) & number[:-1]
    small = np.append(inside & ~_CAPITAL[letters], False)
    name[1:] = _CAPITAL[letters[starts[1:]]] & small[starts[1:] + 1] & (stops[starts[1:]] == stops[ends[:-1]]) & ~number[1:]
    words = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, values)))
    alone = np.ones(len(starts), bool)
    alone[1:] = ~(name[1:] & name[:-1])
    return Template(words[alone], values[alone])


class Windows(NamedTuple):
    """Hashes of windows and where in the template they begin; ``whole`` has the size of those taken word for word, else 0."""

    hashes: np.ndarray
    at: np.ndarray
    whole: np.ndarray


def template_windows(found: Template) -> Windows:
    """The windows with enough plain words."""
    if len(found.words) < WINDOW:
        return Windows(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    plain = np.concatenate([[0], np.cumsum(found.words > UNIT)])
    at = np.flatnonzero(plain[WINDOW:] - plain[:-WINDOW] >= LITERAL_WORDS)
    return Windows(window_hashes(found.words, WINDOW)[at], at, np.zeros(len(at), np.int64))


def whole_windows(found: Template, size: int) -> Windows:
    """All windows of ``size`` words, with the values that stand in the text instead of placeholders."""
    hashes = ~window_hashes(found.values, size) if len(found.values) >= size else np.empty(0, np.uint64)
    return Windows(hashes, np.arange(len(hashes)), np.full(len(hashes), size))


def question_windows(found: Template) -> Windows:
    """The windows by which a question is found: if none has enough plain words, the whole question as it stands."""
    windows = template_windows(found)
    if len(windows.at) or len(found.words) < LITERAL_WORDS:
        return windows
    return whole_windows(found, len(found.words))


def _window_rows(table: DataFrame, key: str, wanted=None, sizes: Sequence[int] = ()) -> DataFrame:
    """``key, text_key, window, position, windows, whole, slots, places`` for each window of each text that the filter lets through.

    ``slots`` are the values of the window's placeholders, ``places`` where in the template they stand.
    Texts searched with a filter are also looked through for whole questions of these ``sizes``.
    """

    def windows_of(found: Template) -> Windows:
        if wanted is None:
            return question_windows(found)
        parts = [template_windows(found), *(whole_windows(found, size) for size in sizes)]
        return Windows(*(np.concatenate(column) for column in zip(*parts)))

    def rows(batches):
        for batch in batches:
            which, hashes, positions, totals, wholes, slots, places = [], [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = template(text)
                window, at, whole = windows_of(found)
                total = len(window)
                if wanted is not None:
                    bit = window >> np.uint64(64 - FILTER_BITS)
                    kept = wanted.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                    window, at, whole = window[kept], at[kept], whole[kept]
                which += [i] * len(at)
                hashes.append(window)
                positions.append(at)
                totals += [total] * len(at)
                wholes.append(whole)
                for start, exact in zip(at, whole):
                    filled = start + np.flatnonzero(found.words[start : start + WINDOW] <= UNIT) if not exact else at[:0]
                    slots.append(found.values[filled].view(np.int64))
                    places.append(filled)
            yield pa.record_batch(
                {
                    key: batch.column(key).take(pa.array(which, pa.int64())),
                    "text_key": batch.column("text_key").take(pa.array(which, pa.int64())),
                    "window": pa.array(np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)),
                    "position": pa.array(np.concatenate([np.empty(0, np.int64), *positions])),
                    "windows": pa.array(totals, pa.int64()),
                    "whole": pa.array(np.concatenate([np.empty(0, np.int64), *wholes])),
                    "slots": pa.array(slots, pa.list_(pa.int64())),
                    "places": pa.array(places, pa.list_(pa.int64())),
                }
            )

    kind = table.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, text_key long, window long, position long, windows long, whole long, slots array<long>, places array<long>"
    texts = table.select(key, F.xxhash64("text").alias("text_key"), text_bytes().alias("text"))
    return texts.mapInArrow(rows, schema)


def _window_filter(questions: DataFrame) -> np.ndarray:
    """A bit for each value that the leading bits of a question's window take."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = (
        questions.groupBy(F.shiftright(bit, 3).cast("int").alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 7 as int))")).alias("bits"))
        .toPandas()
    )
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    found[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return found


def chains(matches: list[dict], least: float) -> list[list[dict]]:
    """The longest runs of at least so many matches that follow each other in the question and in the document.

    From one match to the next, the offset between the two texts changes by at
    most ``MAX_SHIFT``.  There is one run for each offset at which it can end.
    """
    best: dict[int, tuple[int, tuple]] = {}
    for _, same in groupby(sorted(matches, key=lambda m: m["item_position"]), key=lambda m: m["item_position"]):
        longer = {}
        for match in same:
            offset = match["position"] - match["item_position"]
            near = [offset + d for d in sorted(range(-MAX_SHIFT, MAX_SHIFT + 1), key=abs)]
            length, before = max((best[o] for o in near if o in best), key=lambda x: x[0], default=(0, None))
            longer[offset] = (length + 1, (match, before))
        best.update(longer)
    found = []
    for length, link in best.values():
        if length >= least:
            run = []
            while link:
                run.append(link[0])
                link = link[1]
            found.append(run[::-1])
    return found


def replaced_values(run: list[dict]) -> int | None:
    """How many values of the question have others in the document, or None if one was not replaced alike throughout.

    A value may have become several, as a name of two parts; what is seen at one
    place of the question counts as one replacement.
    """
    seen: dict[int, dict[int, set[int]]] = {}
    for match in run:
        for place, old, new in zip(match["places"], match["item_slots"], match["slots"]):
            seen.setdefault(old, {}).setdefault(place, set()).add(new)
    for places in seen.values():
        groups: list[set[int]] = []
        for values in places.values():
            apart = [g for g in groups if not g & values]
            groups = [*apart, values.union(*(g for g in groups if g & values))]
        if len(groups) > 1:
            return None
    return sum(any(values != {old} for values in places.values()) for old, places in seen.items())


def find_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, text_key, share, changed_values, position``, a row for each question a document holds.

    ``share`` is the part of the question's windows found in order, ``changed_values``
    how many of its values were replaced, ``position`` the template word where it
    begins (below 0 if the beginning is missing).  Questions of fewer than eight
    template words, or with hardly any plain words, are found only word for word: so
    short a template says nothing.  Those of fewer than four words are not looked
    for.  Null texts hold nothing; repeated rows count once.
    """
    questions = written(_window_rows(benchmark, "item_id"), "question_windows")
    wanted = documents.sparkSession.sparkContext.broadcast(_window_filter(questions))
    sizes = [row.whole for row in questions.select("whole").where("whole > 0").distinct().collect()]
    theirs = questions.select(
        "item_id", F.col("text_key").alias("item_key"), "window", F.col("position").alias("item_position"), "windows", F.col("slots").alias("item_slots"), "places"
    )
    match = F.struct("position", "item_position", "places", "item_slots", "slots")
    candidates = (
        _window_rows(documents, "doc_id", wanted, sizes).drop("windows", "whole", "places").join(theirs, "window")
        .groupBy("doc_id", "text_key", "item_id", "item_key")
        .agg(F.count_distinct("item_position").alias("found"), F.first("windows").alias("windows"), F.collect_set(match).alias("matches"))
        .where(F.col("found") >= MIN_SHARE * F.col("windows"))
    )

    def judge(batches):
        for batch in batches:
            rows, best = [], []
            for i, (windows, matches) in enumerate(zip(batch.column("windows").to_pylist(), batch.column("matches").to_pylist())):
                held = []
                for run in chains(matches, MIN_SHARE * windows):
                    changed = replaced_values(run)
                    if changed is not None:
                        held.append((len(run) / windows, -changed, run[0]["item_position"] - run[0]["position"]))
                if held:
                    rows.append(i)
                    best.append(max(held))
            share, kept, start = np.array(best, float).reshape(-1, 3).T
            yield pa.record_batch(
                {
                    **{c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "item_id", "text_key")},
                    "share": pa.array(share),
                    "changed_values": pa.array((-kept).astype(np.int32)),
                    "position": pa.array((-start).astype(np.int64)),
                }
            )

    kinds = (f"{c} {t.schema[c].dataType.simpleString()}" for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"{', '.join(kinds)}, text_key long, share double, changed_values int, position long"
    best = F.struct(F.col("share"), -F.col("changed_values"), -F.col("position"))
    return (
        candidates.select("doc_id", "item_id", "text_key", "windows", "matches").mapInArrow(judge, schema)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", "text_key", "best.share", (-F.col("best.col2")).alias("changed_values"), (-F.col("best.col3")).alias("position"))
    )


def without_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those whose text holds a benchmark question."""
    held = find_questions(documents, benchmark).select("text_key").distinct()
    marked = documents.select(F.xxhash64("text").alias("text_key"), F.struct("*").alias("document"))
    return marked.join(held, "text_key", "left_anti").select("document.*")


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that each document holds."""
    benchmark = read_table(spark, tables_dir, "benchmark", ["item_id", "text"])
    return find_questions(read_documents(spark, tables_dir, "doc_id", "text"), benchmark).drop("text_key")
