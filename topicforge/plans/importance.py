"""How important articles are, by the links between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.plans.dumps import page_records
from topicforge.plans.page_graph import follow_redirects
from topicforge.session import shared_dir
from topicforge.sources.dumps import parse_linked_pages

#: The target of ``[[TARGET]]``, ``[[TARGET#SECTION]]`` or ``[[TARGET|LABEL]]``.
LINK_PATTERN = r"\[\[([^\[\]|#]*)(?=[|#]|\]\])"
#: Steps of the iteration between two looks at how much still changes.
STEPS = 5


def link_targets(text: str) -> Column:
    """The distinct titles that a wiki text links to, written as titles are:
    underscores as spaces, trimmed, the first letter in upper case. A link that is
    never closed is none."""
    tail = F.substring_index(text, "]]", -1)
    closed = F.left(text, F.length(text) - F.length(tail))
    found = F.regexp_extract_all(closed, F.lit(LINK_PATTERN), 1)
    titles = F.transform(found, lambda t: F.regexp_replace(F.translate(t, "_", " "), r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.transform(titles, lambda t: F.concat(F.upper(F.left(t, F.lit(1))), F.substr(t, F.lit(2)))))


def _next_visits(nodes: DataFrame, links: DataFrame, visits: DataFrame) -> DataFrame:
    """``(id, visits)`` one step on. The merge joins keep the visits on the executors:
    copies sent to all of them would pass through the driver in every step."""
    passed = (links.join(visits.withColumnRenamed("id", "source").hint("merge"), "source")
              .groupBy(F.col("target").alias("id")).agg(F.sum(F.col("visits") * F.col("share")).alias("passed")))
    return nodes.select("id").join(passed.hint("merge"), "id", "left").select(
        "id", (1 + F.coalesce("passed", F.lit(0.0))).alias("visits"))


def ranks(nodes: DataFrame, links: DataFrame, follow: float = 0.85, precision: float = 1e-11) -> DataFrame:
    """``(id, rank)``: where a reader is found who follows a random link with
    probability ``follow`` and otherwise, or where there is none, goes to any node.

    ``nodes`` holds every ``id`` once, ``links (source, target)`` every link once.
    Readers who start afresh land anywhere alike, whatever made them do so. So the
    ranks are in proportion to the visits that follow from one fresh start at each node,
    and dead ends need no step of their own. Visits only grow from step to step; it ends
    when their sum grows by less than ``precision`` of itself.
    """
    shared_dir(nodes.sparkSession)
    share = links.groupBy("source").agg((follow / F.count(F.lit(1))).alias("share"))
    links = links.join(share, "source").select("source", "target", "share").checkpoint()
    visits = nodes.select("id", F.lit(1.0).alias("visits")).checkpoint()
    before, total = 0.0, float(visits.count())
    while total - before > precision * total:
        for _ in range(STEPS):
            visits = _next_visits(nodes, links, visits)
        visits = visits.checkpoint()
        before, total = total, visits.agg(F.sum("visits")).first()[0]
    return visits.select("id", (F.col("visits") / (total or 1.0)).alias("rank"))


def rank_articles(pages: DataFrame) -> DataFrame:
    """``(title, links_in, importance)`` of every article among ``pages``, as
    ``parse_linked_pages`` gives them. Articles of one title are one; links lead
    through redirects; those to the article itself or to no article don't count."""
    shared_dir(pages.sparkSession)
    pages = pages.where("title is not null").select(
        "rec_offset", "title", "is_redirect", "redirect_to",
        ((F.col("ns") == "0") & ~F.col("is_redirect")).alias("article"),
        F.when(~F.col("is_redirect"), link_targets("text")).alias("links")).checkpoint()
    # Numbers stand for titles while ranks are worked out.
    articles = (pages.where("article").select("title").distinct()
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    ends = follow_redirects(pages).select(F.col("title").alias("to"), "target", F.lit(True).alias("moved"))
    links = (pages.where("article").select("title", F.explode("links").alias("to")).distinct().join(ends, "to", "left")
             .select("title", F.when(F.col("moved"), F.col("target")).otherwise(F.col("to")).alias("to")))
    links = (links.join(articles.select("title", F.col("id").alias("source")), "title")
             .join(articles.select(F.col("title").alias("to"), F.col("id").alias("target")), "to")
             .where("source <> target").select("source", "target").distinct().checkpoint())
    links_in = links.groupBy(F.col("target").alias("id")).agg(F.count(F.lit(1)).alias("links_in"))
    return (articles.join(ranks(articles, links), "id").join(links_in, "id", "left")
            .select("title", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"),
                    F.col("rank").alias("importance")))


def article_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles of the page dump with their place in the link graph, to choose
    the best known ones as examples of a topic."""
    return rank_articles(parse_linked_pages(page_records(spark, data_dir)))
