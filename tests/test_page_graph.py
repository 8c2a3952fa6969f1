"""Redirects and the category tree against plain walks over the same pages."""

import xml.etree.ElementTree as ET

from tests import brute
from topicforge.plans import page_graph


def _pages(folder):
    pages = []
    for r in sorted(brute.rows(folder, "page_records"), key=lambda r: r["rec_offset"]):
        page = brute.xml_root(r["record"], "page")
        if page is None:
            continue
        redirect, text = page.find("redirect"), page.find("revision/text")
        names = [brute.clean(name) for name in brute.category_names("" if text is None else "".join(text.itertext()))]
        pages.append({"at": r["rec_offset"], "id": page.findtext("id"), "title": page.findtext("title"),
                      "ns": page.findtext("ns"), "to": None if redirect is None else redirect.get("title", ""),
                      "categories": set(names)})
    return pages


def _walk(pages):
    stands = {}
    for page in pages:
        if page["title"] not in stands or stands[page["title"]] is not None and page["to"] is None:
            stands[page["title"]] = page["to"]
    out = {}
    for page in (p for p in pages if p["to"] is not None):
        at, hops = page["to"], 1
        while stands.get(at) is not None and hops <= len(stands) + 1:
            at, hops = stands[at], hops + 1
        loop = hops > len(stands) + 1
        outcome = "loop" if loop else "page" if at in stands else "missing"
        out[page["at"]] = page["title"], None if loop else at, None if loop else hops, outcome
    return out


def test_redirects_of_the_dump(spark, tables):
    got = page_graph.resolve_redirects(spark, tables).collect()
    want = _walk(_pages(tables))
    assert len(got) == len(want) and {r.rec_offset: tuple(r)[1:] for r in got} == want


def test_chains_loops_and_shared_titles(spark):
    """Made-up pages: a chain of 40, two loops with a way in, and repeated titles."""
    rows = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("c40", None), ("a", "b"), ("b", "c"), ("c", "a"),
            ("in", "a"), ("self", "self"), ("two", "c40"), ("two", None), ("to two", "two"), ("three", "gone"),
            ("three", "c39"), ("to three", "three"), ("blank", "")]
    pages = [{"at": i, "title": t, "to": to} for i, (t, to) in enumerate(rows)]
    frame = spark.createDataFrame([(p["at"], p["title"], p["to"] is not None, p["to"]) for p in pages],
                                  "rec_offset long, title string, is_redirect boolean, redirect_to string")
    assert {r.rec_offset: tuple(r)[1:] for r in page_graph.resolved_redirects(frame).collect()} == _walk(pages)
    assert page_graph.resolved_redirects(frame.limit(0)).count() == 0


def _tree(pages):
    direct, below, names = {}, {}, set()
    for page in pages:
        if page["ns"] == "0" and page["to"] is None:
            for name in page["categories"]:
                direct.setdefault(name, set()).add(page["id"])
        elif page["ns"] == "14":
            own = brute.clean(page["title"].removeprefix("Category:"))
            names.add(own)
            for name in page["categories"]:
                below.setdefault(name, set()).add(own)
    reach = {}
    for name in names | direct.keys() | below.keys():
        steps, front = {name: 0}, [name]
        for at in front:
            for sub in sorted(below.get(at, ())):
                if sub not in steps:
                    steps[sub] = steps[at] + 1
                    front.append(sub)
        reach[name] = steps
    counts = {name: (len(direct.get(name, ())), len(set().union(*(direct.get(x, ()) for x in steps))), len(steps) - 1)
              for name, steps in reach.items()}
    return counts, reach


def test_category_counts_match_a_plain_walk(spark, tables):
    got = page_graph.category_tree_counts(spark, tables).collect()
    want, _ = _tree(_pages(tables))
    assert len(got) == len(want) and {r.category: tuple(r)[1:] for r in got} == want


def test_broad_labels_match_a_plain_search(spark, sf):
    pages = _pages(sf)
    counts, reach = _tree(pages)
    filed = [p for p in pages if p["ns"] == "0" and p["to"] is None and p["categories"]]
    broad = [c for c, n in counts.items() if n[1] >= 0.01 * len({p["id"] for p in filed})]
    want = {}
    for page in filed:
        near = [(reach[b][c], counts[b][1], b) for b in broad for c in page["categories"] if c in reach[b]]
        steps, n, label = min(near, default=(None, None, None))
        want[page["at"]] = page["title"], label, steps, n
    assert {r.rec_offset: tuple(r)[1:] for r in page_graph.broad_category_labels(spark, sf).collect()} == want


def test_paths_in_a_graph_with_loops(spark):
    edges = {(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 7), (1, 1), (9, 4)}
    got = page_graph.shortest_paths(spark.createDataFrame([*edges], "above long, below long")).collect()
    want = {}
    for start in range(1, 10):
        steps, front = {start: 0}, [start]
        for at in front:
            for a, b in edges:
                if a == at and b not in steps:
                    steps[b] = steps[at] + 1
                    front.append(b)
        want |= {(start, end): n for end, n in steps.items() if n}
    assert {(r.above, r.below): r.steps for r in got} == want
