"""Edge cases built in the tests: empty inputs and degenerate rows."""

from pyspark.sql import functions as F

from topicforge.operators.categories import category_counts, category_summary, rank_categories, top_categories
from topicforge.operators.labels import attach_labels, dominant_topic, members
from topicforge.operators.ranking import rank_all
from topicforge.operators.sketches import heavy_hitters
from topicforge.operators.terms import vocabulary


def test_empty_category_pages(spark):
    pages = spark.createDataFrame([], "line_id long, title string, categories array<string>")
    assert category_counts(pages).count() == 0
    s = category_summary(pages).first()
    assert (s["n_categories"], s["n_pages"]) == (0, 0)
    assert rank_categories(category_counts(pages)).count() == 0
    assert top_categories(category_counts(pages)).count() == 0


def test_pages_without_categories_still_count_as_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, []), (3, [None]), (4, ["A", "A"])],
                                  "line_id long, categories array<string>")
    s = category_summary(pages).first()
    assert (s["n_categories"], s["n_pages"]) == (1, 4)
    assert {r["category"]: r["n"] for r in category_counts(pages).collect()} == {"A": 2}


def test_empty_inputs_to_sketch_rank_and_vocabulary(spark):
    occ = spark.createDataFrame([], "category string")
    assert heavy_hitters(occ, "category").count() == 0
    empty = spark.createDataFrame([], "term string, term_count long")
    assert rank_all(empty, [F.desc("term_count"), F.asc("term")], "term_id", base=0).count() == 0
    docs = spark.createDataFrame([([],), (None,)], "terms array<string>")
    assert vocabulary(docs).count() == 0
    assert vocabulary(docs, size=10).count() == 0


def test_dominant_topic_edge_mixtures(spark):
    df = spark.createDataFrame([(1, []), (2, [0.0, 0.0]), (3, [0.2, 0.4, 0.4]), (4, [1.0])],
                               "doc_id long, topic_distribution array<double>")
    got = {r["doc_id"]: (r["topic"], r["weight"]) for r in dominant_topic(df).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (1, 0.4), 4: (0, 1.0)}


def test_labels_and_members_with_missing_groups(spark):
    docs = spark.createDataFrame([(1, 0, "a"), (2, 1, None), (3, None, "c")],
                                 "doc_id long, cluster int, title string")
    labels = spark.createDataFrame([(0, ["x", "y"])], "cluster int, topic_words array<string>")
    got = {r["doc_id"]: r["topic_words"] for r in attach_labels(docs, labels).collect()}
    assert got == {1: ["x", "y"], 2: [], 3: []}
    m = {(r["cluster"], r["rank"]): r["doc_id"] for r in members(docs, "cluster", "doc_id", 20).collect()}
    assert m == {(0, 1): 1, (1, 1): 2}
