"""Vector, URL and graph operators against plain versions, on small rows."""

from urllib.parse import urljoin, urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglatency.llm import top_k, url_rules, vector_dedup
from loglatency.llm.components import components


def _vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        x = rng.normal(size=8)
        rows.append((i, (x / np.linalg.norm(x)).tolist(), i % 3 if i % 50 else None))
    rows += [(300 + i, (np.array(rows[i % 7][1]) + rng.normal(size=8) * 0.01).tolist(), i % 7 % 3) for i in range(60)]
    rows += [(400, rows[1][1], 1), (401, None, 1), (402, [float("nan")] * 8, 1), (403, [0.0] * 8, 1), (404, [], 1), (405, [1.0, None], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS task")


def test_top_k(spark):
    rows, table = _vectors(spark)
    sound = {i: np.floor(1024 * np.array(x)) for i, x, _ in rows if x and len(x) == 8 and np.isfinite(x).all()}
    want = []
    for q in (i for i in sound if i % 100 == 0):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = top_k.top_k(table, table.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_k.top_k(table.limit(0), table).count() == 0


def test_top_k_of_large_components(spark):
    """Scores beyond what a double holds exactly, beside ordinary ones."""
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6) * 10.0 ** (i % 7) for i in range(500)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>").repartition(3)
    whole = {i: [int(x) for x in np.floor(1024 * v)] for i, v in vectors.items()}
    want = []
    for q in range(0, 500, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_k.top_k(table, table.where("vec_id % 100 = 0")).collect())) == sorted(want)


@pytest.mark.parametrize("leaf, block", [(4096, 2000), (40, 7), (4096, 50)], ids=["whole", "split and cut", "cut"])
def test_near_identical_vectors(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(vector_dedup, "LEAF", leaf)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows, table = _vectors(spark)
    sound = {i: (np.array(x) / np.linalg.norm(x), y) for i, x, y in rows
             if x and len(x) == 8 and np.isfinite(x).all() and np.any(x) and y is not None}
    linked = {i: [j for j in sound if j != i and sound[i][1] == sound[j][1] and sound[i][0] @ sound[j][0] >= 0.98] for i in sound}
    got = {r.vec_id: r for r in vector_dedup.near_identical_vectors(table).collect()}
    assert len(got) == len(rows)
    assert {i: r.n_links for i, r in got.items()} == {i: len(linked.get(i, [])) for i, *_ in rows}
    component = {i: i for i, *_ in rows}
    for _ in range(10):
        for i, others in linked.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_urls(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [(1, "http://a.example.org/es/1", None), (2, "http://B.net/x?y#z", link % "http://a.example.org/es/1"),
            (3, "http://c.net/x", link % "http://b.net/x?y"), (4, "http://d.net", None), (5, None, None), (6, "no scheme", ""),
            (7, "https://e.net/1", link % "https://f.com/de/1"), (8, "http://g.com/fr/1", link % "https://e.net/1"),
            (9, "http://xexample.org/es/1", None)]
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("b.net", "/x", None, "block"),
        3: ("c.net", "/x", None, "block"), 4: ("d.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("e.net", "/1", None, "allow"), 8: ("g.com", "/fr/1", "com/fr/", "allow"), 9: ("xexample.org", "/es/1", "org/", "allow")}


def test_link_targets_are_resolved_like_a_browser_does(spark):
    pages = ["http://a.org/x/y.html?q=1", "https://a.org", "http://a.org/x/", "http://a.org/x/y/z"]
    links = ["next.html", "../up?a=1", "./", "..", "../../../far", "/abs/../b", "//other.org/x", "?only=1", "x?u=http://b.org/../c", "https://c.org/d#e",
             "a/./b/../c", "p?x=1&amp;y=2"]
    table = spark.createDataFrame([(p, k) for p in pages for k in links], "page string, link string")
    for r in table.withColumn("target", url_rules.link_target(F.col("page"), F.col("link"))).collect():
        want = urlsplit(urljoin(r.page, r.link.replace("&amp;", "&")))
        found = urlsplit(r.target)
        assert (found.netloc, found.path or "/", found.query) == (want.netloc, want.path or "/", want.query), r
    none = table.limit(1).select(*[url_rules.link_target(F.lit(pages[0]), F.lit(k)) for k in ("#top", "mailto:a@b.org", "")]).first()
    assert tuple(none) == (None, None, None)


def test_all_declared_links_share_decisions(spark):
    """Blocked pages reach their aliases by every kind of link, against a search over the pages' graph."""
    canonical, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    rows = [(1, "http://example.org/es/1?a=1&b=2", ""), (2, "http://b.net/1", canonical % "http://example.org/es/1?a=1&amp;b=2"),
            (3, "http://c.net/1", canonical % "http://c.net/one" + refresh % "http://b.net/1"), (4, "http://d.net/x/2", refresh % "//b.net/1"),
            (5, "http://d.net/x/3", canonical % "2"), (6, "http://d.net/4", canonical % "x/5"), (7, "http://d.net/x/y/6", canonical % "../3"),
            (8, "http://e.net/", canonical % "http://f.net/"), (9, "http://example.org/es/9", canonical % "http://g.com/fr/1"),
            (10, "http://h.net/", refresh % "http://example.org/es/9")]
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys((1, 2, 3, 4, 5, 7, 9), "block"), **dict.fromkeys((6, 8, 10), "allow")}


def test_no_vectors_and_no_pages(spark):
    assert vector_dedup.near_identical_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(149, 99), (7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 99 for i in range(100, 150)}}
