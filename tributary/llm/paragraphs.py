"""Find paragraphs that repeat, exactly or nearly, within and across documents.

A paragraph is a line of text.  Equal paragraphs are one text from the start.
MinHash values over runs of five words are cut into bands; texts that agree in a
band meet in a bucket, where each is compared with the bucket's hub by exact
Jaccard similarity.  Texts of a bucket that this leaves in different groups are
then compared with each other.  Components of similar texts are the groups of repeats.

In the text that is left, passages of fifty or more words that stand elsewhere
too are found word for word, wherever they begin and however they are cut into lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.corpus import gathered, read_documents, runs, span_hashes, text_bytes, window_hashes, word_hashes, word_marks, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shorter lines are stock phrases and headings, which may well stand in many documents.
MIN_WORDS = 10
HASHES = 30
RECALL = 0.999
# Texts of a bucket are compared in tiles of about so many texts and words.
TILE = 256
TILE_WORDS = 200_000
# The shortest repeated passage inside lines, and the runs of words by which lines that may hold one are found.
PASSAGE_WORDS = 50
ANCHOR_WORDS = 25


def bands_for(similarity: float = SIMILARITY, hashes: int = HASHES, recall: float = RECALL) -> tuple[int, int]:
    """Bands and values per band: the longest bands that still let pairs at the limit meet with this chance."""
    for rows in range(hashes, 0, -1):
        if 1 - (1 - similarity**rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    return hashes, 1


BANDS, BAND_ROWS = bands_for()
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_values(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines have enough words, their numbers of words, and a row of band values for each."""
    letters = np.frombuffer(b"\n".join(lines), np.uint8)
    starts, ends = runs(word_marks(letters))
    line = np.searchsorted(np.cumsum([len(text) + 1 for text in lines]), starts, side="right")
    words = np.bincount(line, minlength=len(lines))
    long = np.flatnonzero(words >= MIN_WORDS)
    if not len(long):
        return long, words[long], np.empty((0, BANDS), np.int32)
    windows = window_hashes(span_hashes(letters, starts, ends), SHINGLE_WORDS)
    within = (line[: len(windows)] == line[SHINGLE_WORDS - 1 :]) & (words[line[: len(windows)]] >= MIN_WORDS)
    windows, of = windows[within], line[: len(windows)][within]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    values = np.zeros((len(long), BANDS), np.uint64)
    for i in range(BANDS * BAND_ROWS):
        least = np.minimum.reduceat((windows * _FACTORS[i]) >> np.uint64(16), first)
        values[:, i // BAND_ROWS] = (values[:, i // BAND_ROWS] + least) * np.uint64(0x9E3779B97F4A7C15)
    return long, words[long], (values >> np.uint64(32)).astype(np.uint32).view(np.int32)


def numbered_lines(texts: list[bytes]):
    """Lists of lines of a few MB, each with an array of the text and the number in it of every line."""
    place: list[tuple[int, int]] = []

    def lines():
        for row, text in enumerate(texts):
            for number, line in enumerate(text.split(b"\n")):
                place.append((row, number))
                yield line

    for some in gathered(lines()):
        at = np.array(place[: len(some)])
        del place[: len(some)]
        yield some, at


def marked_paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id, paragraph, words, key, bands`` for each line with enough words; lines count from 0."""

    def mark(batches):
        for batch in batches:
            for some, at in numbered_lines(batch.column("text").to_pylist()):
                long, words, bands = band_values(some)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(at[long, 0])),
                        "paragraph": pa.array(at[long, 1].astype(np.int32)),
                        "words": pa.array(words.astype(np.int32)),
                        "key": pa.array(np.array([xxhash.xxh64_intdigest(some[i], 42) for i in long], np.uint64).view(np.int64)),
                        "bands": pa.array(list(bands), pa.list_(pa.int32())),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, paragraph int, words int, key long, bands array<int>"
    return documents.select("doc_id", text_bytes().alias("text")).mapInArrow(mark, schema)


def jaccard(left: bytes, right: bytes) -> float:
    """Share of the runs of five words that two lines have in common."""
    one, other = (np.unique(window_hashes(word_hashes(x), SHINGLE_WORDS)) for x in (left, right))
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / max(1, len(one) + len(other) - common)


def spanning_links(keys: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Links ``(key, key)`` that join whatever the symmetric matrix ``near`` joins, one for each key but the first of a group."""
    label = np.arange(len(keys))
    while True:
        least = np.minimum(label, np.where(near, label, len(keys)).min(axis=1, initial=len(keys)))
        if (least == label).all():
            moved = label != np.arange(len(keys))
            return np.stack([keys[moved], keys[label[moved]]], axis=1)
        label = least


def common_runs(texts: list[bytes], left: int) -> tuple[np.ndarray, np.ndarray]:
    """How many runs of five words each of the first ``left`` texts shares with each text, and how many each text has."""
    sets = [np.unique(window_hashes(word_hashes(text), SHINGLE_WORDS)) for text in texts]
    sizes = np.array([len(x) for x in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(texts)), sizes), times[code] > 1
    row, code = row[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((left, len(texts)), np.float32)
    width = 8192
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [start, start + width]))
        held = np.zeros((len(texts), width), np.float32)
        held[row[part], code[part] - start] = 1
        common += held[:left] @ held.T
    return common, sizes


def tile_links(left: list[dict], right: list[dict], band: int, similarity: float) -> np.ndarray:
    """Links between the similar texts of two tiles of a bucket, or within one tile if ``right`` is empty.

    Left out are pairs that are in one group already (``root``) or that meet in
    an earlier band, where they are compared.
    """
    members = left + right
    keys, roots = (np.array([m[c] for m in members], np.int64) for c in ("key", "root"))
    bands = np.array([m["bands"] for m in members], np.int32)
    open_pairs = roots[: len(left), None] != roots[None, :]
    if right:
        open_pairs[:, : len(left)] = False
    for earlier in range(band):
        open_pairs &= bands[: len(left), None, earlier] != bands[None, :, earlier]
    near = np.zeros((len(members), len(members)), bool)
    if open_pairs.any():
        common, sizes = common_runs([m["line"] for m in members], len(left))
        either = sizes[: len(left), None] + sizes[None, :] - common
        near[: len(left)] = open_pairs & (common / np.maximum(either, 1) >= similarity)
    return spanning_links(keys, near | near.T)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, key, is_hub`` for each text in each bucket that it shares with other texts.

    ``texts`` has ``key``, ``copies`` and ``bands``.  Texts that agree in a band share
    a bucket; most buckets hold one text, and are dropped by their counts alone.
    """
    number = F.shiftleft(F.col("band").cast("long"), 32) + F.col("value").cast("long").bitwiseAND(F.lit((1 << 32) - 1))
    rows = texts.select("key", "copies", F.posexplode("bands").alias("band", "value")).select("key", "copies", number.alias("bucket"))
    # The number of copies, then a hash that orders ties differently in each bucket.
    rank = F.shiftleft(F.least("copies", F.lit(1 << 22)), 40) + F.shiftrightunsigned(F.xxhash64("key", "bucket"), 24)
    shared = rows.groupBy("bucket").agg(F.count("*").alias("texts"), F.max(rank).alias("top")).where("texts > 1").select("bucket", "top")
    return rows.join(shared, "bucket").select("bucket", "key", (rank == F.col("top")).alias("is_hub"))


def links_within_buckets(members: DataFrame, texts: DataFrame, lines: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between similar texts that share a bucket but that ``links`` leaves in different groups.

    Texts of a bucket are laid in tiles, and large groups in tiles of their own, as
    no two tiles of one group need comparing.
    """
    roots = connected_components(links).select(F.col("node").alias("key"), "root")
    rooted = members.join(roots, "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    rooted = written(rooted.join(texts.select("key", "words"), "key"), "paragraph_members")
    tiles_for = lambda texts, words: F.ceil(F.greatest(texts / TILE, words / TILE_WORDS))
    groups = rooted.groupBy("bucket", "root").agg(F.count("*").alias("texts"), F.sum("words").alias("words"))
    groups = groups.withColumn("own_tiles", tiles_for(F.col("texts"), F.col("words")))
    small = F.col("own_tiles") == 1
    # In a bucket of two texts, one is the hub.
    mixed = (
        groups.groupBy("bucket")
        .agg(
            F.count("*").alias("groups"), F.sum("texts").alias("all_texts"),
            tiles_for(F.sum(F.when(small, F.col("texts"))), F.sum(F.when(small, F.col("words")))).alias("tiles"),
        )
        .where("groups > 1 and all_texts > 2")
    )
    laid = groups.join(mixed, "bucket").select("bucket", "root", F.when(~small, F.col("root")).alias("own"), F.when(small, F.col("tiles")).otherwise(F.col("own_tiles")).alias("tiles"))
    tile = F.struct("own", F.pmod(F.xxhash64(F.when(F.col("own").isNull(), F.col("root")).otherwise(F.col("key"))), "tiles").alias("number"))
    member = F.struct("key", "root", "bands", "line")
    tiles = written(
        rooted.drop("words").join(laid, ["bucket", "root"])
        .join(texts.select("key", "bands"), "key")
        .join(lines.select("key", F.col("line").cast("binary").alias("line")), "key")
        .groupBy("bucket", tile.alias("tile"))
        .agg(F.collect_list(member).alias("members")),
        "paragraph_tiles",
    )
    other = tiles.select("bucket", F.col("tile").alias("other_tile"), F.col("members").alias("others"))
    one_group = F.coalesce(F.col("tile.own") == F.col("other_tile.own"), F.lit(False))
    pairs = tiles.join(other, "bucket").where((F.col("tile") <= F.col("other_tile")) & ~one_group)
    others = F.when(F.col("tile") < F.col("other_tile"), F.col("others")).otherwise(F.array())

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                left, right, band = (batch.column(c)[i].as_py() for c in ("members", "others", "band"))
                found = tile_links(left, right, band, similarity)
                yield pa.record_batch({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return pairs.select(F.shiftright("bucket", 32).alias("band"), "members", others.alias("others")).mapInArrow(compare, "a long, b long")


def similar_texts(documents: DataFrame, marks: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` between the keys of different lines whose similarity reaches the limit.

    A bucket's hub is the text found most often: copies with small changes are
    closer to what they were copied from than to each other.  Ties fall
    differently in each band, so every pair has several chances to meet.  Variants
    that are close to each other but not to a hub are found in a second pass.
    """
    texts = written(marks.groupBy("key").agg(F.count("*").alias("copies"), F.first("words").alias("words"), F.first("bands").alias("bands")), "paragraph_texts")
    members = written(shared_buckets(texts), "paragraph_buckets")
    hubs = members.where("is_hub").select("bucket", F.col("key").alias("hub"))
    pairs = written(members.where("not is_hub").join(hubs, "bucket").select("key", "hub").distinct(), "pairs")
    wanted = pairs.select("key").unionAll(pairs.select("hub")).distinct()
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("key", F.xxhash64("line"))
    found = written(lines.join(wanted, "key").dropDuplicates(["key"]), "paragraph_lines")

    def verify(batches):
        for batch in batches:
            both = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())
            good = pa.array([jaccard(*pair) >= similarity for pair in both], pa.bool_())
            yield pa.record_batch({c: batch.column(c).filter(good) for c in ("a", "b")})

    links = written(
        pairs.join(found.select("key", F.col("line").cast("binary").alias("left")), "key")
        .join(found.select(F.col("key").alias("hub"), F.col("line").cast("binary").alias("right")), "hub")
        .select(F.col("key").alias("a"), F.col("hub").alias("b"), "left", "right")
        .mapInArrow(verify, "a long, b long"),
        "hub_links",
    )
    return links.unionAll(links_within_buckets(members, texts, found, links, similarity))


def _sliding(extreme: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = extreme(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return extreme(values[:-rest], values[rest:]) if rest else values


def placed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts its hash, the number of its text, and the number of its line among all lines of the texts."""
    letters = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = runs(word_marks(letters))
    text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right")
    return span_hashes(letters, starts, ends), text, np.searchsorted(np.flatnonzero(letters == ord("\n")), starts)


def anchors(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where chosen runs of words begin, and their hashes.

    Of all runs within any ``PASSAGE_WORDS`` words of a text, the one with the least
    hash is chosen, so texts that share such a passage share an anchor.
    """
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = window_hashes(words, ANCHOR_WORDS)
    near = PASSAGE_WORDS - ANCHOR_WORDS + 1
    least = _sliding(np.minimum, hashes, near)
    least[text[: len(least)] != text[PASSAGE_WORDS - 1 :]] = 0
    edge = np.zeros(near - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), near) == hashes)
    return chosen, hashes[chosen]


def repeated_passages(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """Passages of at least ``PASSAGE_WORDS`` words that stand more than once, but for those in long lines that are ``removed``.

    A passage may run over the ends of lines.  It is placed by the line and the word in it where it begins.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", text_bytes().alias("text"))

    def choose(batches):
        for batch in batches:
            row = 0
            for some in gathered(batch.column("text").to_pylist()):
                words, text, line = placed_words(some)
                chosen, hashes = anchors(words, text)
                first_line = np.cumsum([0] + [x.count(b"\n") + 1 for x in some])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row + text[chosen])),
                        "paragraph": pa.array((line - first_line[text])[chosen].astype(np.int32)),
                        "place": pa.array((chosen - np.searchsorted(text, text[chosen])).astype(np.int32)),
                        "anchor": pa.array(hashes.view(np.int64)),
                    }
                )
                row += len(some)

    # Shorter lines that are removed may be parts of a longer passage.
    gone = removed.where(F.col("words") >= PASSAGE_WORDS).select(F.col("doc_id").alias("gone_id"), F.col("paragraph").alias("gone"))
    chosen = texts.mapInArrow(choose, f"doc_id {kind}, paragraph int, place int, anchor long")
    kept = written(
        chosen.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("paragraph") == F.col("gone")), "left_anti"), "anchors"
    )
    shared = kept.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = kept.join(shared, "anchor").groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_list("place").alias("places"))

    def windows(batches):
        for batch in batches:
            for i, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("places"))):
                words, _, line = placed_words([text])
                if len(words) < PASSAGE_WORDS:
                    continue
                hashes = window_hashes(words, PASSAGE_WORDS)
                # Only windows around a shared anchor can stand elsewhere.
                start = np.unique(places.values.to_numpy()[:, None] - np.arange(PASSAGE_WORDS - ANCHOR_WORDS + 1))
                start = start[(start >= 0) & (start < len(hashes))]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(np.full(len(start), i))),
                        "start": pa.array(start.astype(np.int32)),
                        "paragraph": pa.array(line[start].astype(np.int32)),
                        "line_start": pa.array(np.searchsorted(line, line[start]).astype(np.int32)),
                        "window": pa.array(hashes[start].view(np.int64)),
                    }
                )

    held = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("doc_id", "text", "places")
    schema = f"doc_id {kind}, start int, paragraph int, line_start int, window long"
    found = written(held.mapInArrow(windows, schema).distinct(), "passage_windows")
    # Neighbouring windows that first stand in one text make one group.
    first = found.groupBy("window").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start")).alias("first"))
    in_first = Window.partitionBy("first.doc_id").orderBy("first.start")
    groups = first.where("times > 1").select(
        "window", "first",
        F.xxhash64("first.doc_id", F.col("first.start") - F.row_number().over(in_first)).alias("group_id"),
    )
    place = F.struct("doc_id", "start")
    placed = found.join(groups, "window").select(
        "doc_id", "start", "paragraph", "line_start", "group_id", (F.col("start") - F.col("first.start")).alias("shift"), (~place.eqNullSafe(F.col("first"))).alias("removed")
    )
    copy = ["doc_id", "group_id", "shift", "removed"]
    spans = (
        placed.withColumn("run", F.col("start") - F.row_number().over(Window.partitionBy(*copy).orderBy("start")))
        .groupBy(*copy, "run")
        .agg(F.min(F.struct("start", "paragraph", "line_start")).alias("at"), (F.count("*") + PASSAGE_WORDS - 1).cast("int").alias("words"))
        .select("doc_id", "at.paragraph", "words", "group_id", "removed", (F.col("at.start") - F.col("at.line_start")).alias("first_word"))
    )
    spans = written(spans, "passages")
    return spans.join(spans.groupBy("group_id").agg(F.count("*").alias("copies")), "group_id").select(
        "doc_id", "paragraph", "words", "group_id", "copies", "removed", "first_word"
    )


def repeats(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, paragraph, words, group_id, copies, removed, first_word`` for each paragraph that is found more than once.

    ``group_id`` names the group of equal and similar paragraphs, ``copies`` is its
    size.  All but the first one, by doc_id and place, are to be removed.  Passages
    that repeat in the text left then have rows of their own: ``words`` words from
    ``first_word`` of the paragraph on, which is 0 for a whole paragraph, and over its end if need be.  Null and empty texts
    have no paragraphs.
    """
    marks = written(marked_paragraphs(documents), "paragraphs")
    roots = connected_components(similar_texts(documents, marks, similarity)).select(F.col("node").alias("key"), "root")
    grouped = marks.drop("bands").join(roots, "key", "left").withColumn("group_id", F.coalesce("root", "key"))
    place = F.struct("doc_id", "paragraph")
    groups = grouped.groupBy("group_id").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    whole = grouped.join(groups, "group_id").select(
        "doc_id", "paragraph", "words", "group_id", "copies", (~place.eqNullSafe(F.col("first"))).alias("removed"), F.lit(0).alias("first_word")
    )
    whole = written(whole, "repeated_paragraphs")
    return whole.unionByName(repeated_passages(documents, whole.where("removed")))


def across_documents(repeated: DataFrame) -> DataFrame:
    """Of the rows of ``repeats``, the groups of passages of at least ``PASSAGE_WORDS`` words that stand in more than one document.

    Stock lines, and what a document repeats of itself, do not make it a copy of another.
    """
    doc = F.struct("doc_id")
    groups = repeated.groupBy("group_id").agg(F.max("words").alias("longest"), F.min(doc).alias("one"), F.max(doc).alias("other"))
    shared = groups.where((F.col("longest") >= PASSAGE_WORDS) & ~F.col("one").eqNullSafe(F.col("other")))
    return repeated.join(shared.select("group_id"), "group_id", "left_semi").select(*repeated.columns)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All long passages and paragraphs that repeat across the documents table."""
    return across_documents(repeats(read_documents(spark, tables_dir, "doc_id", "text")))
