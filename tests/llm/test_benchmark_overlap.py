"""Suffix array matches against plain string searches."""

import random
import re

import pytest

from shopsight.llm import benchmark_overlap
from shopsight.llm.benchmark_overlap import drop_contaminated, longest_matches, with_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlap(text, items, window):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for p in range(len(found) - size + 1):
                if found[p : p + size] == w[i : i + size]:
                    hit.update(range(p, p + size))
                    names.add(name)
    return len(found), len(hit), sorted(str(x) for x in names if x is not None)


def plain_longest(docs, item, least):
    w, best = words(item), None
    for doc, text in docs:
        found = words(text)
        for p in range(len(found)):
            for i in range(len(w)):
                n = 0
                while i + n < len(w) and p + n < len(found) and w[i + n] == found[p + n]:
                    n += 1
                if n >= min(least, len(w)):
                    key = (-n, doc, p, i)
                    best = min(best or key, key)
    return best


def corpus():
    """Texts made up of few words, so that passages repeat and overlap in many ways."""
    draw = random.Random(4)
    some = lambda n, kinds=6: " ".join(draw.choice(["a", "B", "cé", "d4", "日本", "The"][:kinds]) for _ in range(n))
    items = [(i, some(draw.randint(1, 30), draw.randint(1, 6))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "..."), (23, "one  two,THREE"), (24, items[0][1]), (None, "nameless item"), (3, "second row of three")]
    docs = [(i, some(draw.randint(0, 60), draw.randint(2, 6))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "x One-two.three y"), (53, "one two"), (54, items[5][1].upper() + " and " + items[5][1]), (55, "a " * 3000), (56, "NAMELESS item"), (54, "second row of three")]
    return docs, items


@pytest.mark.parametrize("block,shard", [(16 << 20, 8 << 20), (200, 200)])
def test_overlap_equals_plain_search(spark, monkeypatch, block, shard):
    monkeypatch.setattr(benchmark_overlap, "BLOCK", block)
    monkeypatch.setattr(benchmark_overlap, "SHARD", shard)
    docs, items = corpus()
    frame = spark.createDataFrame([(*x, "clash") for x in docs], "doc_id bigint, text string, n_hit string")
    tests = spark.createDataFrame([(*x, "clash") for x in items], "item_id bigint, text string, doc_id string").coalesce(1)
    want = sorted((i, *plain_overlap(text, items, 4)) for i, text in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in with_overlap(frame, tests, 4).collect()) == want
    clean = drop_contaminated(frame, tests, 4)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, text in docs if not plain_overlap(text, items, 4)[1])
    only = [x for x in items if x[0] not in (None, 3)]
    got = {int(r.item_id): (-r.n_words, r.doc_id, r.doc_start, r.item_start) for r in longest_matches(frame, tests.where("item_id <> 3"), 4).collect()}
    assert got == {i: best for i, text in only if (best := plain_longest(docs, text, 4))}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id bigint, text string")
    assert [tuple(r) for r in with_overlap(docs, docs.selectExpr("doc_id AS item_id", "text").where("false")).collect()] == [(1, 3, 0, [])]
    assert with_overlap(docs.where("false"), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert longest_matches(docs, docs.selectExpr("doc_id AS item_id", "text").where("false")).count() == 0
    with pytest.raises(ValueError):
        with_overlap(docs, docs, 0)


def test_long_shared_text(spark):
    text = " ".join(f"w{i % 9973}" for i in range(30_000))
    docs = spark.createDataFrame([(1, "start " + text), (2, text[:1000])], "doc_id bigint, text string")
    items = spark.createDataFrame([("long", text)], "item_id string, text string")
    assert {(r.doc_id, r.n_hit > 100) for r in with_overlap(docs, items).collect()} == {(1, True), (2, True)}
    assert [tuple(r) for r in longest_matches(docs, items).collect()] == [("long", 30_000, 0, 1, 1)]
