"""Jobs over how the pages of a dump refer to each other: redirects and the tree
of categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import clean_categories, clean_text, strip_prefix
from topicforge.plans.dumps import page_records
from topicforge.session import shared_dir
from topicforge.sources.dumps import parse_linked_pages


def follow_redirects(pages: DataFrame) -> DataFrame:
    """``(title, target, hops)`` for every title that stands for a redirect: where
    it ends and after how many redirects. ``target`` is null if there is no end.

    ``pages`` holds ``(rec_offset, title, is_redirect, redirect_to)``. A title that
    several pages share stands for one that is no redirect, or else for the first
    redirect. Each turn doubles the number of redirects followed, so the turns grow
    with the logarithm of the longest chain. Once a turn ends no further chain, what
    is left runs in circles: every longer chain holds one of each shorter length.
    """
    shared_dir(pages.sparkSession)
    first = F.min(F.when(F.col("is_redirect"), F.struct("rec_offset", "redirect_to")))
    links = (pages.where("title is not null").groupBy("title")
             .agg(F.every("is_redirect").alias("redirects"), first.alias("first")).where("redirects")
             .select("title", F.col("first.redirect_to").alias("target"), F.lit(1).cast("long").alias("hops"),
                     F.lit(True).alias("open")).checkpoint())
    before, left = None, links.count()
    while left and left != before:
        further = links.select(F.col("title").alias("target"), F.col("target").alias("next"),
                               F.col("hops").alias("more"))
        # Chains that have ended stay as they are and aren't joined again.
        links = links.where("not open").unionAll(
            links.where("open").join(further, "target", "left").select(
                "title", F.coalesce("next", "target").alias("target"),
                (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                F.col("next").isNotNull().alias("open"))).checkpoint()
        before, left = left, links.where("open").count()
    return links.select("title", F.when(~F.col("open"), F.col("target")).alias("target"),
                        F.when(~F.col("open"), F.col("hops")).alias("hops"))


def resolved_redirects(pages: DataFrame) -> DataFrame:
    """``(rec_offset, title, target, hops, outcome)`` for every redirect page:
    ``outcome`` is ``page``, ``missing`` if the last title has no page, or ``loop``."""
    ends = follow_redirects(pages).select(F.col("title").alias("redirect_to"), "target", "hops",
                                          F.lit(True).alias("further"))
    real = pages.where("not is_redirect").select(F.col("title").alias("target"), F.lit(True).alias("found")).distinct()
    rows = pages.where("is_redirect").join(ends, "redirect_to", "left")
    loop = F.col("further").isNotNull() & F.col("target").isNull()
    rows = rows.select("rec_offset", "title", loop.alias("loop"),
                       F.when(~loop, F.coalesce("target", "redirect_to")).alias("target"),
                       F.when(~loop, F.coalesce("hops", F.lit(0)) + 1).cast("int").alias("hops"))
    outcome = F.when(F.col("loop"), "loop").when(F.col("found"), "page").otherwise("missing")
    return rows.join(real, "target", "left").select("rec_offset", "title", "target", "hops", outcome.alias("outcome"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every redirect of the page dump leads in the end."""
    shared_dir(spark)
    pages = parse_linked_pages(page_records(spark, data_dir))
    return resolved_redirects(pages.select("rec_offset", "title", "is_redirect", "redirect_to").checkpoint())


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``(above, below, steps)`` for every two different nodes of which one can be
    reached from the other over ``edges (above, below)``; loops do no harm. Each turn
    joins the paths found so far, so their length doubles. The result has a row for
    each such pair, as all counts over subtrees need."""
    shared_dir(edges.sparkSession)
    paths = (edges.where("above <> below").select("above", "below").distinct()
             .withColumn("steps", F.lit(1)).checkpoint())
    before = None
    while (now := paths.agg(F.count(F.lit(1)), F.sum("steps")).first()) != before:
        before = now
        on = paths.select(F.col("above").alias("below"), F.col("below").alias("end"), F.col("steps").alias("more"))
        longer = paths.join(on, "below").where("above <> end").select(
            "above", F.col("end").alias("below"), (F.col("steps") + F.col("more")).alias("steps"))
        paths = paths.unionAll(longer).groupBy("above", "below").agg(F.min("steps").alias("steps")).checkpoint()
    return paths


def _memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with their distinct cleaned ``categories``."""
    shared_dir(spark)
    pages = parse_linked_pages(page_records(spark, data_dir))
    return pages.select("rec_offset", F.coalesce("page_id", F.concat(F.lit("title "), "title")).alias("page"), "title",
                        "ns", "is_redirect", F.array_distinct(clean_categories("text")).alias("categories")).checkpoint()


def _articles(pages: DataFrame) -> DataFrame:
    return pages.where("ns = 0 and not is_redirect")


def _tree(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts for every category, and the paths from categories to those below."""
    own = clean_text(strip_prefix(F.col("title"), "Category:"))
    named = pages.where("ns = 14").select(own.alias("below"), "categories").where("below is not null")
    edges = named.select(F.explode("categories").alias("above"), "below")
    paths = shortest_paths(edges)
    direct = _articles(pages).select(F.explode("categories").alias("category"), "page").distinct().checkpoint()
    names = (named.select(F.col("below").alias("category")).unionAll(edges.select("above"))
             .unionAll(direct.select("category")).distinct())
    # An article reached in several ways is counted once, by ranges of both.
    under = (paths.select("above", F.col("below").alias("category")).join(direct, "category").select("above", "page")
             .unionAll(direct.select("category", "page")).distinct())
    counts = (names.join(direct.groupBy("category").agg(F.count(F.lit(1)).alias("n_direct")), "category", "left")
              .join(under.groupBy(F.col("above").alias("category")).agg(F.count(F.lit(1)).alias("n_articles")),
                    "category", "left")
              .join(paths.groupBy(F.col("above").alias("category")).agg(F.count(F.lit(1)).alias("n_below")),
                    "category", "left"))
    return counts.na.fill(0, ["n_direct", "n_articles", "n_below"]), paths


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, n_direct, n_articles, n_below)``: distinct articles in each
    category, those in it or anywhere below, and the categories below."""
    return _tree(_memberships(spark, data_dir))[0].select("category", "n_direct", "n_articles", "n_below")


def broad_labels(pages: DataFrame, share: float = 0.01) -> DataFrame:
    """``(rec_offset, title, label, steps, n_articles)`` for every article record with
    a category: the nearest category that covers at least ``share`` of the categorised
    articles; of equally near ones the smallest, then the first by name."""
    counts, paths = _tree(pages)
    filed = _articles(pages).where(F.size("categories") > 0)
    least = share * filed.select("page").distinct().count()
    broad = counts.where(F.col("n_articles") >= least).select("category", "n_articles").checkpoint()
    found = (broad.select("category", F.lit(0).alias("steps"), "n_articles", F.col("category").alias("label"))
             .unionAll(paths.join(broad.withColumnRenamed("category", "above"), "above")
                       .select("below", "steps", "n_articles", "above")))
    nearest = found.groupBy("category").agg(F.min(F.struct("steps", "n_articles", "label")).alias("nearest"))
    best = (filed.select("rec_offset", "title", F.explode("categories").alias("category"))
            .join(nearest, "category", "left").groupBy("rec_offset", "title").agg(F.min("nearest").alias("best")))
    return best.select("rec_offset", "title", "best.label", "best.steps", "best.n_articles")


def broad_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One broad category for every categorised article, as a label to train on."""
    return broad_labels(_memberships(spark, data_dir))
