"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from shopsight.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def all_scores(docs, items, k):
    found = [(i, Counter(words(text))) for i, text in docs]
    found = [(i, c) for i, c in found if c]
    n_docs, length = len(found), sum(sum(c.values()) for _, c in found)
    holders = Counter(w for _, c in found for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
    out = []
    for name, text in items:
        scored = []
        for i, c in found:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // length
            score = sum(weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if c[w])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(name, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("block,batch", [(1 << 20, 10_000), (300, 50)])
def test_search_equals_scoring_everything(spark, monkeypatch, block, batch):
    monkeypatch.setattr(ranked_search, "QUERIES", block)
    draw = random.Random(9)
    kinds = [f"w{i}" for i in range(40)] + ["É", "日本語", "x9"]
    text = lambda n: " ".join(draw.choices(kinds, [1 / (i + 1) for i in range(len(kinds))], k=n)).upper()
    docs = [(i, text(draw.randint(1, 80))) for i in range(300)]
    docs += [(7, docs[7][1]), (None, docs[8][1]), (None, docs[8][1]), (400, None), (401, "--"), (402, "rare " * 20_000), (403, "rare word")]
    items = [(i, text(draw.randint(1, 30))) for i in range(9)] + [(20, None), (21, "?"), (22, "unseen"), (23, "rare Rare word"), (24, docs[3][1] * 3), (25, " ".join(f"only{i}" for i in range(700)) + " w1 rare")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        frame = spark.createDataFrame([(*x, 0) for x in docs], "doc_id bigint, text string, score int")
        got = ranked_search.ranked_search(frame, spark.createDataFrame([(*x, 0) for x in items], "item_id int, text string, doc_id int"), 5)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        order = lambda rows: sorted(rows, key=lambda r: r[:2])
        assert order(tuple(r) for r in got.collect()) == order(all_scores(docs, items, 5))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_search(docs, items.where("false")).count() == 0
    assert ranked_search.ranked_search(docs.where("false"), items).count() == 0
    with pytest.raises(ValueError):
        ranked_search.ranked_search(docs, items, 0)
