"""Fingerprints, near-duplicates, repeated lines and the two text models."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from shopsight.llm import fuzzy_lines, language, quality, simhash, syncmers

from .test_vectors_and_urls import reachable


def prose(draw, n, letters="abcdefghij"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(2, 8))) for _ in range(n))


def plain_simhash(text):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    found = [x for x in found if x]
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(8)
    texts = [None, "", " \n", "One", "one", "one two", "É two Three", "x" * 3000]
    for _ in range(40):
        words = prose(draw, 400).split(" ")
        for _ in range(draw.choice((1, 1, 4))):
            texts.append(" ".join(words))
            words[draw.randrange(400)] = "changed"
    texts += [texts[20]] * 30
    rows = [(i, x, "c") for i, x in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    bits = [plain_simhash(x) for x in texts]
    links = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    label = reachable(range(len(bits)), links)
    assert got == {i: (f"{x:016x}", label[i]) for i, x in enumerate(bits)}
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == sorted(set(label.values()))
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    draw = random.Random(12)
    one, two, three, four = (prose(draw, 200) for _ in range(4))
    rows = [(7, one), (7, two), (None, three), (None, four), (None, one), (7, two), (9, three)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(7, one), (7, two), (9, three), (0, four)])


def test_dense_fingerprints_link_as_brute_force(spark):
    draw = random.Random(9)
    bits = sorted({sum(1 << b for b in draw.sample(range(20), 4)) - (1 << 63) * draw.randrange(2) for _ in range(400)})
    links = [(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits bigint")).collect()]
    near = [(a, b) for a in bits for b in bits if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert {tuple(sorted(x)) for x in links} <= set(near)
    assert reachable(bits, links) == reachable(bits, near)


def test_fingerprints_follow_edits(spark):
    draw = random.Random(10)
    texts = [None, "", "one", "two words", "日本語のテキストです"] + [prose(draw, n) for n in (30, 300, 3000, 300)] + ["same text of a few words"] * 3
    docs = spark.createDataFrame([(5 * i, x, "c") for i, x in enumerate(texts)], "doc_id bigint, text string, fingerprint string").repartition(4)
    got = {r.doc_id: r for r in syncmers.edit_sensitivity(docs).collect()}
    assert len(got) == len(texts)
    for i, x in enumerate(texts):
        x, after = x or "", texts[(i + 1) % len(texts)] or ""
        cut = len(x) // 4
        edited = x[: len(x) - cut] + after[:cut]
        r = got[5 * i]
        assert (r.n_chars, r.edited_sha256) == (len(x), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(x.split()) >= 30:
            assert r.near_edited > 0.35 > r.near_next
        if x == after:
            assert r.near_next == 1
    assert got[45].fingerprint == got[50].fingerprint
    assert syncmers.edit_sensitivity(docs.where("false")).count() == 0


def test_fingerprints_of_few_words_follow_edits(spark):
    draw = random.Random(19)
    rows = [(i, prose(draw, 3 + i % 8)) for i in range(160)]
    got = syncmers.edit_sensitivity(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 160 and all(r.near_edited > 0.2 and r.near_edited > r.near_next for r in got)


def test_fingerprints_show_short_passages_of_long_texts(spark):
    draw = random.Random(18)
    one, other, passage = (prose(draw, n).split(" ") for n in (20_000, 20_000, 100))
    changed, sharing = one[:9000] + passage + one[9100:], other[:4000] + passage + other[4100:]
    rows = [(" ".join(one), " ".join(changed)), (" ".join(changed), " ".join(sharing)), (" ".join(one), " ".join(other))]
    frame = spark.createDataFrame(rows, "x string, y string")
    marked = syncmers.with_fingerprint(syncmers.with_fingerprint(frame, "x", "a"), "y", "b")
    edited, shared, apart = (r[0] for r in marked.select(syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert 0.95 < edited < 1 and 0 < shared < 0.05 and apart == 0


def test_anchors_are_free_of_context(spark):
    text = prose(random.Random(11), 200)
    frame = spark.createDataFrame([(1, text), (2, "some new words before " + text)], "doc_id bigint, text string")
    one, two = (r.a for r in syncmers.with_anchors(frame, "text", "a").orderBy("doc_id").collect())
    assert len(one) > 40 and {(x.position + 4, x.hash) for x in one} <= {(x.position, x.hash) for x in two}


def test_one_line_of_each_group_stays(spark):
    draw = random.Random(12)
    first = prose(draw, 40)
    close, far = first.replace(" ", "  ", 1) + " end", prose(draw, 40)
    group = [" ".join(w if i != n else "zz" for i, w in enumerate(first.split(" "))) for n in range(30)]
    short = "Hi"
    rows = [(1, f"{first}\n\n{far}"), (2, f"{close}\n{short}\nown line of two"), (3, first), (4, None), (5, ""), (6, f" {far} \n{short}\n\n"), (None, first), (7, "\n".join(group))]
    docs = spark.createDataFrame([(*x, 9, "c") for x in rows], "doc_id bigint, text string, n_chars int, line string")
    got = {r.doc_id: (r.text, r.n_chars) for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    same = {None: (first, 9), 4: (None, 9), 5: ("", 9)}  # a row without an id keeps its lines and comes before all others
    assert got == same | {1: (f"\n{far}", len(far) + 1), 2: (f"{short}\nown line of two", 18), 3: ("", 0), 6: ("\n", 1), 7: ("", 0)}
    assert fuzzy_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_line_components_have_high_recall(spark):
    """Lines with one word changed in twelve are found again among unrelated ones."""
    draw = random.Random(13)
    rows = []
    for i in range(300):
        words = prose(draw, 14).split(" ")
        rows.append((i, " ".join(words)))
        words[draw.randrange(14)] = "xy"
        rows.append((1000 + i, " ".join(words)))
    kept = [r for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.text]
    texts = dict(rows)

    def jaccard(a, b):
        a, b = ({x[i : i + 5] for i in range(len(x) - 4)} for x in (a, b))
        return len(a & b) / len(a | b)

    close = {i for i in range(300) if jaccard(texts[i], texts[1000 + i]) >= 0.8}
    missed = {r.doc_id - 1000 for r in kept if r.doc_id >= 1000} & close
    assert {r.doc_id for r in kept} >= set(range(300)) and len(close) > 50 and len(missed) <= 0.05 * len(close)
    assert {r.doc_id - 1000 for r in kept if r.doc_id >= 1000} >= set(range(300)) - close


def jaccard(a, b):
    a, b = ({x[i : i + 5] for i in range(max(1, len(x) - 4))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_white_space_at_line_ends_does_not_count(spark):
    docs = spark.createDataFrame([(1, "Menu\n\t\r"), (2, "\tMenu\r\n\t\r"), (3, "\u00a0Menu")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(docs).collect()} == {1: "Menu\n\t\r", 2: "\t\r", 3: ""}


def test_similar_lines_are_found_within_boilerplate(spark):
    """Lines that share thirty words are not similar for that, but some have a near copy among them."""
    draw = random.Random(16)
    fixed = prose(draw, 30)
    rows = [(i, f"{fixed} {prose(draw, 9)}") for i in range(1500)]
    rows += [(5000 + i, x[: x.rindex(" ")] + " xy") for i, x in rows[:200]]
    kept = {r.doc_id for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.text}
    texts = dict(rows)
    assert jaccard(texts[0], texts[1]) < 0.8 and all(jaccard(texts[i], texts[5000 + i]) >= 0.8 for i in range(200))
    assert len(kept & set(range(1500))) >= 1490 and len([i for i in kept if i >= 5000]) <= 4


def test_short_lines_meet_their_near_copies(spark):
    """Lines of two to eight words are found again with one more character at their end."""
    draw = random.Random(17)
    rows = [(i, prose(draw, 2 + i % 7)) for i in range(700)]
    rows += [(1000 + i, x + "s") for i, x in rows]
    kept = {r.doc_id for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.text}
    texts = dict(rows)
    for words in range(2, 9):
        close = [i for i in range(words - 2, 700, 7) if jaccard(texts[i], texts[1000 + i]) >= 0.8]
        assert len(close) > 30 and sum(1000 + i in kept for i in close) <= 0.03 * len(close)


def test_quality_of_held_out_texts(spark):
    draw = random.Random(14)
    # Made up: prose is good, the same prose with marks after each word or one repeated word is bad.
    made = [(prose(draw, 60), 1) if i % 3 else (prose(draw, 60).replace(" ", "*** ") if i % 2 else "again " * 60, 0) for i in range(400)]
    docs = spark.createDataFrame([(i, x, "c") for i, (x, _) in enumerate(made)] + [(1000, None, "c"), (1001, "", "c")], "doc_id bigint, text string, quality_score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made[:200])] + [(1000, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    got = {r.doc_id: r.quality_score for r in quality.with_quality(docs, model).collect()}
    assert sum((got[i] >= 0.3) == bool(made[i][1]) for i in range(200, 400)) >= 194
    assert got[1000] == got[1001] and 0 <= got[1000] <= 1
    blank = quality.with_quality(docs, quality.learn_quality(docs, labels.where("false")), ["doc_id"])
    assert {r.quality_score for r in blank.collect()} == {0.5} and blank.columns == ["doc_id", "quality_score"]


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(15)
    letters = {"aa": "abcdefgh", "bb": "éfghijkl"}
    made = [(prose(draw, 80, letters[x]), x) for x in ("aa", "bb") for _ in range(80)]
    rows = [(i, x, y if i % 2 else None) for i, (x, y) in enumerate(made)] + [(900, None, "aa"), (901, " 12 ?!", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_language(docs)
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.with_language(docs, model).collect()}
    assert sum(got[i][0] == y for i, (_, y) in enumerate(made)) >= 158
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    mixed, _ = model.word_labels(pa.array([made[0][0] + " " + made[-1][0]]))
    named = [model.languages[i] for i in mixed.argmax(axis=1)]
    assert named[:80].count("aa") >= 76 and named[80:].count("bb") >= 76
    unknown = language.with_language(docs, language.learn_language(docs.where("false")))
    assert unknown.select(F.collect_set("lang_pred")).first()[0] == ["und"]


def test_scores_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality.with_quality(none, quality.fit_model(quality.terms(pa.array(["a b"])), np.array([1]))).count() == 0
    assert language.with_language(none, language.fit_model(["a", "b"], ["x", "y"])).count() == 0


def test_shingle_signatures_and_similarities(spark):
    draw = random.Random(21)
    lines = ["a", "abcde", "abcdef", "日本語のテキスト", "aaaaaaaaaa", "", "ab"] + [prose(draw, n) for n in (1, 3, 20)]
    lines = [x for x in lines if x]
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} or {x} for x in lines]
    table = spark.createDataFrame(list(enumerate(lines + lines)), "line_id bigint, line string")
    hashes = [r.hashes for r in fuzzy_lines.shingle_hashes(table, "line", "hashes").orderBy("line_id").collect()][: len(lines)]
    assert [len({*x}) for x in hashes] == [len(x) for x in sets]
    known = {}
    for line, own in zip(lines, hashes):
        assert len(own) == max(len(line) - 4, 1)
        for i, found in enumerate(own):
            assert known.setdefault(line[i : i + 5], found) == found
    pairs = spark.createDataFrame([(i, *x) for i, x in enumerate(zip(lines, lines[::-1]))], "a bigint, line_a string, line_b string")
    want = [len(a & b) / len(a | b) for a, b in zip(sets, sets[::-1])]
    assert np.allclose([r.similarity for r in fuzzy_lines.similarities(pairs).orderBy("a").collect()], want)
    equal = [r.bands for r in fuzzy_lines.bands(table).orderBy("line_id").collect()]
    assert equal[: len(lines)] == equal[len(lines) :] and all(len({*x}) == len(x) == 16 for x in equal)
    cells = [r.cells for r in fuzzy_lines.parities(table).orderBy("line_id").collect()]
    assert [x.n for x in cells] == [len(x) for x in sets + sets]
    for a, one in zip(sets, cells):
        for b, other in zip(sets, cells):
            assert sum(((x ^ y) % (1 << 64)).bit_count() for x, y in zip(one[1:], other[1:])) <= len(a ^ b)


def test_lines_are_compared_without_python_workers(spark, capsys):
    docs = spark.createDataFrame([(1, "one line of text"), (2, "one line of texts")], "doc_id bigint, text string")
    lines = docs.select(F.col("doc_id").alias("line_id"), F.col("text").alias("line"))
    pairs = lines.select(F.col("line").alias("line_a"), F.col("line").alias("line_b"))
    for plan in (fuzzy_lines.bands(lines), fuzzy_lines.parities(lines), fuzzy_lines.similarities(pairs)):
        plan.explain()
    shown = capsys.readouterr().out
    assert "Aggregate" in shown and not any(x in shown for x in ("Python", "Arrow", "Pandas"))


def test_long_lines_of_few_shingles_meet(spark):
    """Ruled lines of different lengths have the same shingles."""
    rows = [(i, mark * n) for i, (mark, n) in enumerate((mark, n) for mark in ("=", "-+", "* . ", "_") for n in (900, 2000, 5000))]
    kept = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in kept if r.text} == {0, 3, 6, 9}


def test_near_copies_with_more_words_meet(spark):
    """Lines of 11 words whose copies have five one-letter words more."""
    draw = random.Random(22)
    lines = [" ".join("".join(draw.choices("abcdefghijklmnop", k=9)) for _ in range(11)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(lines + [x + " a b c d e" for x in lines])), "doc_id bigint, text string")
    kept = {r.doc_id for r in fuzzy_lines.drop_repeated_lines(docs).collect() if r.text}
    assert kept == set(range(200))


def test_own_lines_stay_where_ids_repeat(spark):
    draw = random.Random(23)
    shared, one, two = (prose(draw, 12) for _ in range(3))
    rows = [(1, shared), (2, f"{shared}\n{one}"), (2, f"{two}\n{shared}"), (2, f"{two}\n{shared}")]
    kept = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([shared, one, two, two])


def test_line_components_equal_brute_force(spark):
    """A family of lines around the limit of similarity, and lines that only share its boilerplate."""
    draw = random.Random(24)
    base = prose(draw, 40).split(" ")
    lines = []
    for i in range(400):
        words = list(base)
        for _ in range(draw.choice((1, 3, 5, 12))):
            words[draw.randrange(40)] = prose(draw, 1, "klmnop")
        lines.append(" ".join(words))
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    links = [(i, j) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    label = reachable(range(400), links)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    kept = {r.doc_id for r in fuzzy_lines.drop_repeated_lines(docs).collect() if r.text}
    assert kept == set(label.values()) and 50 < len(kept) < 350
