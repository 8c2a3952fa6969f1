"""Link ranks against a dense solution of the same equations."""

import re

import numpy as np
import pytest

from tests import brute
from topicforge.plans import importance


def _graph(folder):
    """Titles of articles and the set of links between them, by plain walks."""
    articles, stands, texts = set(), {}, {}
    for r in sorted(brute.rows(folder, "page_records"), key=lambda r: r["rec_offset"]):
        page = brute.xml_root(r["record"], "page")
        if page is None or page.findtext("title") is None:
            continue
        title, redirect, text = page.findtext("title"), page.find("redirect"), page.find("revision/text")
        to = None if redirect is None else redirect.get("title", "")
        if title not in stands or stands[title] is not None and to is None:
            stands[title] = to
        if page.findtext("ns") == "0" and redirect is None:
            articles.add(title)
            texts.setdefault(title, []).append("" if text is None else "".join(text.itertext()))
    links = set()
    for title, own in texts.items():
        for target in (t for text in own for t in re.findall(r"\[\[([^\[\]|#]*)(?:[|#](?:(?!\]\]).)*)?(?=\]\])", text, re.S)):
            at = target.replace("_", " ").strip()
            at, seen = at[:1].upper() + at[1:], set()
            while stands.get(at) is not None and at not in seen:
                seen.add(at)
                at = stands[at]
            if at in articles and at != title:
                links.add((title, at))
    return sorted(articles), links


def _solve(nodes, links):
    place, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b in links:
        step[place[b], place[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def test_articles_of_the_dump(spark, tables):
    nodes, links = _graph(tables)
    want = _solve(nodes, links)
    got = {r.title: r for r in importance.article_importance(spark, tables).collect()}
    assert got.keys() == want.keys() and links
    assert {t: r.importance for t, r in got.items()} == pytest.approx(want, rel=1e-6)
    assert sum(r.importance for r in got.values()) == pytest.approx(1)
    assert {t: r.links_in for t, r in got.items()} == {t: sum(b == t for _, b in links) for t in nodes}


def test_loops_and_dead_ends(spark):
    links = [(1, 2), (2, 1), (1, 3), (4, 3), (5, 3), (5, 1)]
    nodes = spark.range(1, 7)
    got = importance.ranks(nodes, spark.createDataFrame(links, "source long, target long")).collect()
    assert {r.id: r["rank"] for r in got} == pytest.approx(_solve(range(1, 7), links), rel=1e-8)
    assert importance.ranks(nodes.limit(0), spark.createDataFrame([], "source long, target long")).count() == 0


def test_link_targets(spark):
    """Made-up markup: labels, sections, a caption with a link in it, open brackets."""
    text = "[[ a_b ]] [[c|see]] [[D#part|x]] [[File:x.jpg|a [[e]] b]] [[f]x]] [[#top]] [[c]] [[never closed|"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(importance.link_targets("text")).collect()
    assert set(row[0][0]) == {"A b", "C", "D", "File:x.jpg", "E", ""} and row[1][0] is None
