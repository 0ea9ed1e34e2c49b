"""Similarity join and URL rules against brute force."""

import numpy as np
import pytest

from shopsight.llm import url_rules, vector_join
from shopsight.llm.components import connected_components


def reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    draw = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    links += [tuple(x) for x in draw.integers(300, 420, (80, 2)).tolist()]
    frame = spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    want = reachable({x for pair in links for x in pair}, links)
    assert got == {n: want[n] for a, b in links if a != b for n in (a, b)}
    assert connected_components(frame.where("false"), "a", "b").count() == 0


@pytest.mark.parametrize("homes,guests", [(2048, 16384), (16, 32)])
def test_join_finds_the_links_of_brute_force(spark, monkeypatch, homes, guests):
    monkeypatch.setattr(vector_join, "HOMES", homes)
    monkeypatch.setattr(vector_join, "GUESTS", guests)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 8))
    rows = np.concatenate((base, base[:30] + draw.normal(size=(30, 8)) * 0.2, np.repeat(base[:1], 40, axis=0), base[1:2] + draw.normal(size=(50, 8)) * 0.15)).astype(np.float32)
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [float(x) for x in base[0][:4]]]
    data = [(i, [float(v) for v in x]) for i, x in enumerate(rows)] + [(1000 + i, x) for i, x in enumerate(odd)]
    frame = spark.createDataFrame([(*x, "x") for x in data], "vec_id bigint, embedding array<float>, rep string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.similar_vectors(frame).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(i, j) for i in range(len(rows)) for j in range(i) if near[i, j]]
    label = reachable(range(len(rows)), links)
    assert got == {i: (int(near[i].sum()) - 1, label[i], label[i] == i) for i in range(len(rows))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_join_of_no_vectors(spark):
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0


def judged(rows, url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        at = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:at]), rest[at:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, a) for a, h, p in rows if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *((max(fits)[1], max(fits)[2]) if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("block", "a.example.org", "/fr/x")]
    urls = ["http://Example.NET/en/1?x=/de/", "https://a.example.net/de/", "http://net", "http://net/", "http://badexample.com/de/", "http://b.example.com/de/#q", "http://example.com/de",
            "ftp://x.org/fr/", "https://a.example.org/fr/xy", "http://q?u=http://a.net/", "no scheme", "", None, "://", "http://..net//", "http://ÉX.net/é", "http://a.net/" + "x" * 50_000,
            "http://" + "a." * 2000 + "net/", "http://x.net/\n/en", "http://Example.NET/en/1?x=/de/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    table = spark.createDataFrame([*rules, ("block", None, "/")], "action string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(frame, table).collect()}
    assert got == {i: judged(rules, x) for i, x in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge_urls(frame, table.where("false"), "block").collect()} == {"block"}
    assert url_rules.judge_urls(frame.where("false"), table).count() == 0
