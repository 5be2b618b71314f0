"""Ranks of sites equal those of a dense matrix, and reach sites many links away.  Hosts and pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.url_trust import DAMPING, UrlRule, judge_urls, spread


def test_ranks_equal_the_solved_equation(spark):
    draw = np.random.default_rng(6)
    weights = draw.integers(1, 4, (30, 30)) * (draw.random((30, 30)) < 0.1)
    weights[3] = 0
    links = spark.createDataFrame([(str(a), str(b), float(weights[a, b])) for a, b in zip(*np.nonzero(weights))], "source string, target string, weight double")
    seeds = spark.createDataFrame([("0", 0.5), ("7", 0.5)], "site string, seed double")
    start = np.zeros(30)
    start[[0, 7]] = 0.5
    shares = weights / np.maximum(1, weights.sum(axis=1, keepdims=True))
    want = np.linalg.solve(np.eye(30) - DAMPING * shares.T, (1 - DAMPING) * start)
    found = {r.site: r["rank"] for r in spread(links, seeds).collect()}
    assert [found.get(str(i), 0.0) for i in range(30)] == pytest.approx(want.tolist(), abs=1e-5)
    assert spread(links.limit(0), seeds).count() == 2
    assert spread(links, seeds.limit(0)).count() == 0


def test_distrust_reaches_sites_many_links_away(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.test/", f'<a href="http://h{i + 1}.test/">next</a>') for i in range(13)]
                                  + [(13, "http://h13.test/", None), (14, "http://far.test/", None)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, [UrlRule("block", "h13.test")]).collect()}
    assert found == {i: "block" for i in range(14)} | {14: "allow"}
