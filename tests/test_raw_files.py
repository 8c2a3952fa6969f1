"""Reading raw dump and JSON Lines files split over many tasks."""

import bz2
import gzip

import pytest

from tests import brute
from topicforge.sources.dumps import parse_abstract_records, parse_page_records, read_dump_records
from topicforge.sources.jsonl import read_documents


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _render(records, head, tail):
    return head + "\n".join(r["record"] for r in records) + "\n" + tail


@pytest.mark.parametrize("codec", ["plain", "gzip", "bzip2"])
def test_abstract_dump_file(spark, sf, scratch, small_splits, codec):
    records = brute.rows(sf, "abstract_records")
    good = [r for r in records if brute.xml_root(r["record"], "doc") is not None]
    text = _render(good, "<feed>\n", "</feed>\n")
    path = f"{scratch}/abstracts.xml"
    if codec == "gzip":
        path += ".gz"
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    elif codec == "bzip2":
        path += ".bz2"
        with bz2.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    raw = read_dump_records(spark, path, "doc")
    if codec != "gzip":
        assert raw.rdd.getNumPartitions() > 1
    got = sorted((r["title"], r["text"]) for r in parse_abstract_records(raw).collect())
    want = sorted(v for k, v in brute.articles(sf).items())
    assert got == want


def test_page_dump_file(spark, sf, scratch, small_splits):
    records = [r for r in brute.rows(sf, "page_records") if brute.xml_root(r["record"], "page") is not None]
    path = f"{scratch}/pages.xml"
    with open(path, "w", encoding="utf-8") as f:
        f.write(_render(records, "<mediawiki>\n  <siteinfo>x</siteinfo>\n", "</mediawiki>\n"))
    got = sorted((r["title"], r["text"]) for r in parse_page_records(read_dump_records(spark, path, "page")).collect())
    assert got == sorted((p["title"], p["text"]) for p in brute.pages(sf).values())


def test_documents_file(spark, sf, scratch, small_splits):
    lines = brute.rows(sf, "abstract_lines")
    path = f"{scratch}/docs.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(r["line"] for r in lines) + "\n")
    got = sorted((r["title"] or "", r["text"] or "") for r in read_documents(spark, path).collect())
    want = sorted((d["title"] or "", d["text"] or "") for d in brute.documents(sf).values())
    assert got == want


def test_prepare_corpus_from_dump_files(spark, sf, scratch):
    from topicforge.plans.dumps import prepare_corpus
    abstracts = brute.rows(sf, "abstract_records")
    pages = brute.rows(sf, "page_records")
    with open(f"{scratch}/a.xml", "w", encoding="utf-8") as f:
        f.write(_render(abstracts, "<feed>\n", "</feed>\n"))
    with open(f"{scratch}/p.xml", "w", encoding="utf-8") as f:
        f.write(_render(pages, "<mediawiki>\n", "</mediawiki>\n"))
    info = prepare_corpus(spark, f"{scratch}/a.xml", f"{scratch}/p.xml", f"{scratch}/out")
    assert info["wrote_abstracts"] and info["wrote_categories"]
    docs = spark.read.schema("title string, text string").json(f"{scratch}/out/abstracts")
    want = sorted((brute.clean(t), brute.clean(x)) for t, x in brute.articles(sf).values())
    assert sorted((r["title"], r["text"]) for r in docs.collect()) == want
    cats = spark.read.schema("title string, categories array<string>").json(f"{scratch}/out/categories")
    want_c = sorted((brute.clean(p["title"]), [brute.clean(c) for c in brute.category_names(p["text"])])
                    for p in brute.pages(sf).values() if brute.category_names(p["text"]))
    assert sorted((r["title"], r["categories"]) for r in cats.collect()) == want_c
    again = prepare_corpus(spark, f"{scratch}/a.xml", f"{scratch}/p.xml", f"{scratch}/out")
    assert not again["wrote_abstracts"] and not again["wrote_categories"]


def test_cut_off_record_does_not_take_its_neighbour(spark, scratch):
    from topicforge.sources.dumps import malformed_records
    # Made-up dump with one record cut off before its closing tag.
    text = ("<feed>\n<doc><title>Wikipedia: A</title><abstract>one</abstract></doc>\n"
            "<doc><title>Wikipedia: B</title><abstract>cut sh\n"
            "<doc><title>Wikipedia: C</title><abstract>three</abstract></doc>\n</feed>\n")
    with open(f"{scratch}/d.xml", "w", encoding="utf-8") as f:
        f.write(text)
    recs = read_dump_records(spark, f"{scratch}/d.xml", "doc")
    assert sorted(r["title"] for r in parse_abstract_records(recs).collect()) == ["A", "C"]
    assert [r["record"] for r in malformed_records(recs, "doc").collect()] == \
        ["<doc><title>Wikipedia: B</title><abstract>cut sh\n"]
