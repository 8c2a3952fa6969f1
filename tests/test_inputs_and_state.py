"""What a job keeps between runs belongs to one version of its input."""

import os
import shutil

import pytest

from topicforge.plans import categories, cli, dumps
from topicforge.session import input_path
from topicforge.streaming import jobs as streams


@pytest.fixture()
def replaced(data_root, scratch):
    """A folder whose tables can be exchanged for larger ones."""
    def use(size: str) -> str:
        for name in ("abstract_records", "category_lines"):
            shutil.copyfile(f"{data_root}/{size}/{name}.parquet", f"{scratch}/{name}.parquet")
        return scratch
    return use


def test_streams_start_over_on_a_replaced_table(spark, replaced):
    for size in ("sf0.001", "sf0.01"):
        folder = replaced(size)
        want = {r.category: r.n for r in categories.category_counts(spark, folder).collect()}
        assert {r.category: r.n for r in streams.stream_category_counts(spark, folder).collect()} == want
    assert streams.stream_top_categories(spark, folder).count() == 20
    assert streams.stream_top_categories(spark, folder, n=50).count() == 50


def test_corpus_files_follow_the_table(spark, replaced):
    for size in ("sf0.001", "sf0.01"):
        folder = replaced(size)
        n = dumps.prepare_abstract_corpus(spark, folder).count()
        path = input_path(spark, "corpus/abstracts", f"{folder}/abstract_records.parquet")
        assert spark.read.text(path).count() == n


def test_command_line_from_dumps_to_named_clusters(spark, sf, scratch, monkeypatch):
    rows = spark.read.parquet(f"{sf}/abstract_records.parquet").collect()
    with open(f"{scratch}/abstracts.xml", "w", encoding="utf-8") as file:
        file.write("<feed>\n" + "\n".join(r.record for r in rows) + "\n</feed>\n")
    pages = spark.read.parquet(f"{sf}/page_records.parquet").collect()
    with open(f"{scratch}/pages.xml", "w", encoding="utf-8") as file:
        file.write("<mediawiki>\n" + "\n".join(r.record for r in pages) + "\n</mediawiki>\n")
    cli.main(["prepare", "--abstracts", f"{scratch}/abstracts.xml", "--pages", f"{scratch}/pages.xml",
              "--out", f"{scratch}/corpus"])
    cli.main(["occurrence", "--documents", f"{scratch}/corpus/abstracts", "--k", "4",
              "--out", f"{scratch}/topics", "--model-dir", f"{scratch}/models"])
    labels = spark.read.parquet(f"{scratch}/topics/labels")
    assert labels.select("cluster").distinct().count() == 4
    assert labels.where("term in ('this', 'that', 'with')").count() == 0
    cli.main(["categories", "--pages", f"{scratch}/corpus/categories", "--out", f"{scratch}/profile"])
    assert spark.read.parquet(f"{scratch}/profile/profile").count() > 0
    assert os.path.isdir(f"{scratch}/models/kmeans")
