"""Every operator on small tables built here, with odd rows, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import (
    context_tree,
    decontamination,
    packing,
    paragraphs,
    personal_data,
    quality_rules,
    secrets,
    sharding,
    simhash,
    text_scoring,
    word_vectors,
)

SCHEMA = "doc_id long, text string, parts string, text_key string, kept string"


def words(seed: int, count: int) -> str:
    random_ = random.Random(seed)
    return " ".join("".join(random_.choices("abcdefghij", k=random_.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, an empty and a long text, repeated rows, and columns named like the operators' own."""
    rows = [(1, words(1, 80)), (1, words(1, 80)), (2, None), (3, ""), (None, words(2, 60)), (4, words(3, 9000)), (5, " \n\t "), (6, words(1, 80))]
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (4, None), (None, 1)], "doc_id long, quality int")


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def operators(labels, benchmark):
    """Each operator, and how many rows it gives for the eight odd rows (None: not one for each)."""
    return {
        "secrets": (secrets.with_secrets, 8),
        "personal data": (personal_data.with_personal_data, 8),
        "masking": (personal_data.mask_personal_data, 8),
        "quality": (lambda d: quality_rules.with_verdicts(d, labels), 8),
        "low quality": (lambda d: quality_rules.without_low_quality(d, labels), None),
        "questions": (lambda d: decontamination.find_questions(d, benchmark), 0),
        "without questions": (lambda d: decontamination.without_questions(d, benchmark), 8),
        "near copies": (simhash.near_copies, 8),
        "one copy": (simhash.without_near_copies, 4),
        "sharding": (sharding.sharded, 8),
        "scoring": (lambda d: text_scoring.scored(d.withColumn("training", F.lit(True)), "training"), 8),
        "vectors": (lambda d: word_vectors.scored(d, word_vectors.train([])), 8),
        "packing": (lambda d: packing.packed_sequences(d, tokenizer()), None),
        "paragraphs": (paragraphs.repeats, 3),
    }


@pytest.mark.parametrize("name", operators(None, None))
def test_odd_rows_and_empty_tables(spark, odd, empty, labels, name):
    benchmark = spark.createDataFrame([(1, None), (2, "too short"), (3, words(99, 30))], "item_id long, text string")
    operator, count = operators(labels, benchmark)[name]
    rows = operator(odd).collect()
    assert count is None or len(rows) == count
    assert operator(empty).collect() == []
    if name in ("masking", "without questions", "one copy", "low quality"):
        assert operator(odd).columns == odd.columns


def test_masking_replaces_only_confirmed_spans(spark):
    # Addresses and numbers made up for the test; the second card number fails its checksum.
    text = "write to a.b@mail.test or 10.0.0.300, card 4111 1111 1111 1111 not 4111 1111 1111 1112, tel +44 20 7946 0958."
    row = personal_data.mask_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert row.text == "write to [EMAIL] or 10.0.0.300, card [CARD] not 4111 1111 1111 1112, tel [PHONE]."


def test_account_numbers_need_their_checksum(spark):
    # The usual published example of an account number, and one with a digit changed.
    df = spark.createDataFrame([("pay GB82 WEST 1234 5698 7654 32 now",), ("pay GB83 WEST 1234 5698 7654 32 now",)], "text string")
    found = [[s.kind for s in r.personal_data] for r in personal_data.with_personal_data(df).collect()]
    assert found == [["iban"], []]


def test_long_runs_are_scanned_in_linear_time(spark):
    # Runs made up for the test, each a hard case for a careless pattern.
    runs = ["a" * 300_000, "1" * 300_000, "+1" + "(" * 300_000, "0123456789abcdef" * 20_000, "a@" * 100_000, "1 " * 150_000]
    df = spark.createDataFrame([(r,) for r in runs], "text string")
    assert personal_data.with_personal_data(df).count() == len(runs)
    assert [len(r.secrets) for r in secrets.with_secrets(df).select("secrets").collect()][3] == 1


def test_window_entropy_equals_counting_anew(spark):
    random_ = random.Random(5)
    values = ["".join(random_.choices("abcdefghijklmnop0123", k=n)) for n in (5, 19, 20, 21, 60)] + ["a" * 40, ""]

    def entropy(text: str) -> float:
        counts = Counter(text).values()
        return -sum(c / len(text) * math.log2(c / len(text)) for c in counts)

    size = secrets.WINDOW
    want = [max((entropy(v[i : i + size]) for i in range(len(v) - size + 1)), default=0.0) for v in values]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = [r.e for r in df.select("i", secrets.window_entropy(F.col("v")).alias("e")).orderBy("i").collect()]
    assert got == pytest.approx(want, abs=1e-9)


def test_random_strings_are_secrets_unless_allowed(spark):
    # Strings made up for the test.
    found = "key Zk3v9QxT7bLm2RsW8yNc5HdJ end"
    allowed = "key EXAMPLE3v9QxT7bLm2RsW8yNc5 end"
    df = spark.createDataFrame([(1, found), (2, allowed)], "i int, text string")
    got = {r.i: [(s.kind, s.value) for s in r.secrets] for r in secrets.with_secrets(df).collect()}
    assert got == {1: [("entropy", "Zk3v9QxT7bLm2RsW8yNc5HdJ")], 2: []}


def test_random_values_right_after_an_equals_sign(spark):
    # Settings and an address made up for the test.
    value = "Zx8kQ2mN7vB4tR9wL1pY6sD3"
    texts = [f"DB_PASS={value}", f"A_RATHER_LONG_SETTING_NAME={value}", f"http://host.test/a?sig={value}&b=1", f"auth='{value}'"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [[s.value for s in r.secrets] for r in secrets.with_secrets(df).collect()] == [[value]] * 4


def test_random_strings_of_every_class_are_secrets(spark):
    # Strings made up for the test; the last three are ordinary names and a long word.
    found = ["k7x2qz9mw4tb8rvn3pjc6hsd", "JBSWY3DPEHPK4PXQ7MZT2LRV", "qXvTzKbWmRpLdHsYcNfGjEuA", "q7-xv+tz_kb/wm9rp3ld5hs2"]
    plain = ["a-walk-in-the-woods-in-2015", "AWS_SECRET_ACCESS_KEY_ID", "Rechtsschutzversicherungsgesellschaften"]
    df = spark.createDataFrame([(f"see {t} there",) for t in found + plain], "text string")
    got = [[s.value for s in r.secrets] for r in secrets.with_secrets(df).collect()]
    assert got == [[t] for t in found] + [[]] * 3


def test_near_copies_equal_all_pairs(spark):
    random_ = random.Random(3)
    texts = []
    for group in range(40):
        base = words(group, 120).split()
        for _ in range(random_.randint(1, 6)):
            copy = list(base)
            copy[random_.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    marks = [simhash.fingerprint(t.encode()) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (marks[i] ^ marks[j]).bit_count() <= simhash.RADIUS:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(df).collect()}
    assert got == {i: (marks[i], root[i]) for i in range(len(texts))}


def test_tile_links_join_everything_within_the_radius():
    random_ = np.random.default_rng(1)
    left = random_.integers(0, 1 << 12, 200, dtype=np.uint64)
    right = random_.integers(0, 1 << 12, 150, dtype=np.uint64)
    links = simhash.joined(left, right, 2)
    groups = {int(x): {int(x)} for x in [*left, *right]}
    for a, b in links:
        merged = groups[int(a)] | groups[int(b)]
        groups.update(dict.fromkeys(merged, merged))
    for a, b in itertools.product(left.tolist(), right.tolist()):
        assert (a ^ b).bit_count() > 2 or b in groups[a]


def test_asked_again_with_other_values(spark):
    # Questions made up for the test.
    question = "A baker called Tom Reed sells 12 loaves for 3 dollars each, then Tom Reed gives 12 loaves away before lunch today."
    again = question.replace("Tom Reed", "Ana").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = question.replace("12", "40", 1)
    docs = spark.createDataFrame([(1, f"intro\n{question}"), (2, f"{words(1, 50)}.\n{again}"), (3, mixed), (4, words(2, 90))], "doc_id long, text string")
    found = decontamination.find_questions(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {(r.doc_id, r.changed_values > 0) for r in found.collect()} == {(1, False), (2, True)}


def test_asked_again_with_longer_names_and_added_words(spark):
    # Questions made up for the test.
    start = "In the small village by the river a patient old baker called "
    end = " bakes fresh bread every morning and sells all of it before lunch today."
    question = f"{start}Tom Reed{end}"
    texts = [f"{start}Ludwig van Berg{end}", f"{start}Tom Reed nearly always{end}", f"{start}no one."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_questions(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {(r.doc_id, r.changed_values, r.position) for r in found.collect()} == {(0, 1, 0), (1, 0, 0)}


def test_packing_loses_nothing_and_wastes_little():
    lengths = np.random.default_rng(2).integers(1, 1025, 3000)
    sequence, offset = packing.pack(lengths)
    assert sequence.max() + 1 <= math.ceil(lengths.sum() / 1024) * 1.01
    for number in range(sequence.max() + 1):
        mine = np.flatnonzero(sequence == number)
        mine = mine[np.argsort(offset[mine])]
        ends = np.cumsum(lengths[mine])
        assert ends[-1] <= 1024 and (offset[mine] == np.append(0, ends[:-1])).all()


def test_token_ids_equal_the_tokenizers_own():
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer.from_file(tokenizer())
    with open(tokenizer(), "rb") as file:
        encoder = packing.Encoder(file.read())
    texts = ["", " ", "a  b   c \n d\t\t e ", "it's 3.5% <|endoftext|> Grüße  日本 🙂", "\n\n x\n ", words(4, 400), "end  ", "<|endoftext|><|endoftext|>", "a <|endoftext|>b<|endoftext"]
    for text in texts:
        want = np.array(own.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.ids(text) == want == encoder.ids(text)


def test_shards_are_as_even_as_whole_groups_allow(spark):
    random_ = random.Random(8)
    sizes = [random_.randint(1, 50) for _ in range(60)] + [400]
    keys = sorted(random_.randrange(-(1 << 62), 1 << 62) for _ in sizes)
    groups = spark.createDataFrame(list(zip(keys, sizes)), "key long, size long")

    def largest(limits: list[int]) -> int:
        return max(sum(s for k, s in zip(keys, sizes) if a <= k < b) for a, b in zip([-(1 << 63), *limits], [*limits, 1 << 63]))

    def fits(capacity: int, shards: int) -> bool:
        used, filled = 1, 0
        for size in sizes:
            if size > capacity:
                return False
            used, filled = (used, filled + size) if filled + size <= capacity else (used + 1, size)
        return used <= shards

    for shards in (1, 3, 8):
        cuts = sharding.minimax_cuts(groups, shards)
        assert len(cuts) < shards and largest(cuts) == next(c for c in range(1, 5000) if fits(c, shards))


def test_context_tree_equals_plain_recursion():
    """Code lengths against the mixture written out node by node."""
    text = [b"abab ", b"abba ", b"ab "]
    ends = np.cumsum([len(t) for t in text])
    found = context_tree.contexts(np.frombuffer(b"".join(text), np.uint8), np.append(0, ends[:-1]))
    keys, counts = np.unique(found, return_counts=True)
    levels = context_tree.levels(keys, counts.astype(float))
    nodes, where = np.unique(context_tree.parents(levels[-1].nodes), return_inverse=True)
    above = context_tree.top(nodes, *(np.bincount(where, x) for x in (levels[-1].total, levels[-1].ones, levels[-1].weighted)))

    seen = [(tuple(t[max(0, i - 5) : i][::-1]) + (0,) * (5 - min(i, 5)), format(t[i], "08b")) for t in text for i in range(len(t))]

    def node(context: tuple, prefix: str) -> tuple[float, float, float]:
        """Logarithms of the own and the mixed probability, and the chance of a 1."""
        bits = [b[len(prefix)] for c, b in seen if c[: len(context)] == context and b.startswith(prefix)]
        ones = bits.count("1")
        alone = math.lgamma(ones + 0.5) + math.lgamma(len(bits) - ones + 0.5) - math.log(math.pi) - math.lgamma(len(bits) + 1)
        if len(context) == 5:
            return alone, alone, (ones + 0.5) / (len(bits) + 1)
        longer = {c[: len(context) + 1] for c, b in seen if c[: len(context)] == context and b.startswith(prefix)}
        below = sum(node(c, prefix)[1] for c in longer)
        return alone, math.log((math.exp(alone) + math.exp(below)) / 2), (ones + 0.5) / (len(bits) + 1)

    def length(context: tuple, byte: str) -> float:
        total = 0.0
        for i in range(8):
            chance = None
            for depth in range(5, -1, -1):
                alone, mixed, own = node(context[:depth], byte[:i])
                share = 1.0 if chance is None else math.exp(alone - mixed) / 2
                chance = share * own + (1 - share) * (chance or 0.0)
            total -= math.log2(chance if byte[i] == "1" else 1 - chance)
        return total

    got = dict(zip(keys.tolist(), context_tree.code_lengths(keys, levels, above)))
    for key, (context, byte) in zip(found.tolist(), seen):
        assert got[key] == pytest.approx(length(context, byte), abs=1e-6)


def test_contexts_are_the_same_in_any_slices(monkeypatch):
    texts = [b"", b"One two", b"", b"a", b"three  \n four five six", b"xy"]
    want = [int.from_bytes((bytes(5) + text.lower() + b"\xff")[i : i + 6][4::-1] + (text.lower() + b"\xff")[i : i + 1], "big") for text in texts for i in range(len(text) + 1)]
    for size in (1, 2, 3, 7, 1000):
        monkeypatch.setattr(text_scoring, "SLICE_BYTES", size)
        parts = list(text_scoring.Block(texts).contexts())
        assert [begin for begin, _ in parts] == list(range(0, len(want), size))
        assert np.concatenate([found for _, found in parts]).tolist() == want


def test_scores_depend_on_the_order_of_words(spark):
    learned = [(i, "the cat sat on the mat and the dog ran to the cat", True) for i in range(20)]
    held_out = [(100, "the cat sat on the mat", False), (101, "mat the on sat cat the", False), (102, "qqq zzz", False)]
    df = spark.createDataFrame(learned + held_out, "doc_id long, text string, training boolean")
    rows = {r.doc_id: r for r in text_scoring.scored(df, "training").collect()}
    assert rows[100].base_score == pytest.approx(rows[101].base_score)
    assert rows[100].score > rows[101].score + 2
    assert rows[100].bits_per_byte < 1 < 5 < rows[102].bits_per_byte


def test_word_counts_score_as_stated(spark):
    docs = [(1, "The cat", True), (2, "the\ndog the", True), (3, "a cat", False), (4, None, False)]
    df = spark.createDataFrame(docs, "doc_id long, text string, training boolean")
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in text_scoring.scored(df, "training").collect()}
    scale = math.log10(7 + 4 + 1)
    assert got[3] == (3, 2, 7, pytest.approx(math.log10(2) + math.log10(3) - 3 * scale))
    assert got[4] == (1, 1, 7, pytest.approx(math.log10(3) - scale))
    assert got[2][:3] == (4, 4, 7)


def test_paragraphs_repeat_exactly_and_nearly(spark):
    passage = words(11, 70)
    near = passage.replace(passage.split()[35], "other", 1)
    docs = [(1, f"{words(12, 30)}\n{passage}"), (2, f"{passage}\n{words(13, 30)}"), (3, f"short line\n{near}"), (4, f"short line\n{words(14, 70)}")]
    got = paragraphs.repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.removed) for r in got) == [(1, 1, False), (2, 0, True), (3, 1, True)]
    assert len({r.group_id for r in got}) == 1


def test_passages_repeat_inside_different_lines(spark):
    passage = words(31, 50)
    lines = [f"{words(32, 90)} {passage} {words(33, 7)}", f"{words(34, 20)}\n{words(35, 3)} {passage} {words(36, 200)}", f"{words(37, 70)} {passage[:-9]}"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = paragraphs.repeats(df).collect()
    assert sorted((r.doc_id, r.paragraph, r.first_word, r.words, r.copies, r.removed) for r in got) == [(0, 0, 90, 50, 2, False), (1, 1, 3, 50, 2, True)]
    assert len({r.group_id for r in got}) == 1


def test_passages_are_found_over_the_ends_of_lines_and_only_across_documents(spark):
    passage, stock, own = words(81, 60).split(), words(82, 12), words(83, 55)
    cut = lambda size: "\n".join(" ".join(passage[i : i + size]) for i in range(0, 60, size))
    texts = [
        f"{words(84, 30)}\n{words(85, 4)} {cut(20)}", f"{cut(30)} {words(86, 9)}", f"{words(87, 40)}\n{cut(20)}",
        f"{stock}\n{words(88, 60)}", f"{words(89, 60)}\n{stock}", f"{own}\n{words(90, 8)} {own}",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = paragraphs.across_documents(paragraphs.repeats(df)).collect()
    assert sorted((r.doc_id, r.paragraph, r.first_word, r.words, r.removed) for r in got) == [(0, 1, 4, 60, False), (1, 0, 0, 60, True), (2, 1, 0, 60, True)]


def test_paragraph_groups_equal_comparing_all_pairs(spark):
    """Copies with one to nine words changed, of a few lines, some of them found in large numbers."""
    random_ = random.Random(41)
    lines = []
    for family in range(12):
        base = words(500 + family, random_.randint(15, 90)).split()
        for _ in range(random_.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(random_.randint(0, 9)):
                copy[random_.randrange(len(copy))] = random_.choice(["one", "two", "three"])
            lines += [" ".join(copy)] * random_.choice([1, 1, 1, 6])
    root = list(range(len(lines)))
    runs_of = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, lines)]
    for i, j in itertools.combinations(range(len(lines)), 2):
        if root[i] != root[j] and len(runs_of[i] & runs_of[j]) >= 0.8 * len(runs_of[i] | runs_of[j]):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    found = [r for r in paragraphs.repeats(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect() if r.words == len(lines[r.doc_id].split())]
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, set()).add(r.doc_id)
    want = {}
    for i, r in enumerate(root):
        want.setdefault(r, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_an_id_on_two_texts_loses_none_of_them(spark):
    one, other = words(61, 50), words(62, 50)
    rows = [(1, one), (2, one), (2, other), (None, one), (None, words(63, 50)), (7, other)]
    left = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, one), (2, other), (None, words(63, 50))], key=str)


def test_short_questions_are_found_word_for_word(spark):
    """Questions made up for the test: too short for a window, made of numbers, and too short to mean anything."""
    questions = ["Who was Ada Stone's dog?", "1 2 3 4 5 6 7 8 9 10 11 12", "Why not?"]
    texts = [f"{words(71, 20)} who was Ada Stone's dog {words(72, 9)}", f"{words(73, 9)}. Who was Ida Stone's dog?", " ".join(map(str, range(30))), "why not? " * 9, "2 3 4 5 6 7 8 9 10 11 12 13"]
    found = decontamination.find_questions(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.share, r.changed_values) for r in found.collect()) == [(0, 0, 1.0, 0), (2, 1, 1.0, 0)]


def test_variants_far_from_every_hub_are_still_joined(spark):
    """A family of variants of one line, each with a twin that alone is similar to it."""
    random_ = random.Random(21)
    base, lines = words(20, 120).split(), []
    for number, places in enumerate(itertools.combinations(range(0, 120, 5), 2)):
        variant = list(base)
        for place in places:
            variant[place] = f"v{number}x{place}"
        twin = list(variant)
        twin[random_.choice([p for p in range(12, 108, 5) if p - 2 not in places])] = f"t{number}"
        lines += [" ".join(variant), " ".join(twin)]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in paragraphs.repeats(df).collect()}
    assert [i for i in range(0, len(lines), 2) if i not in group or group[i] != group.get(i + 1)] == []


def test_bands_let_pairs_at_the_limit_meet():
    bands, rows = paragraphs.bands_for()
    assert bands * rows <= paragraphs.HASHES and 1 - (1 - 0.8**rows) ** bands >= paragraphs.RECALL


def test_classifiers_on_held_out_rows(spark):
    """Good rows are words, bad ones are strewn with symbols; a third is never learned from."""
    texts = [(i, words(i, 60) if i % 3 else re.sub(" ", "%% ", words(i, 60)), int(i % 3 > 0)) for i in range(240)]
    df = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    learned = lambda i: zlib.crc32(str(i).encode()) % 3 != 1
    known = df.where(~word_vectors.held_out())
    assert {r.doc_id for r in known.collect()} == {i for i, _, _ in texts if learned(i)}
    model = word_vectors.train(word_vectors.labelled_sample(df, known, "quality", 1000))
    scores = {r.doc_id: r.score for r in word_vectors.scored(df, model).collect()}
    kept = {r.doc_id: r.kept for r in quality_rules.with_verdicts(df.drop("quality"), known).collect()}
    for i, _, quality in texts:
        if not learned(i):
            assert (scores[i] >= 0.5) == kept[i] == bool(quality)


def test_rule_counts(spark, labels):
    text = "a b c # a b c\nsame line\nsame line\n\n$%"
    row = quality_rules.with_verdicts(spark.createDataFrame([(9, text)], "doc_id long, text string"), labels).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (12, 25, 3, 1, 6, True)
