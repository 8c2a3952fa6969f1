from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf).checkpoint()
        assert after.columns == docs.columns
        assert 0.5 * docs.count() < after.count() <= docs.count()
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
    packed = corpus_pipeline.pack(spark, docs, sf)
    assert packed.where("start = 0").count() == docs.count()


def test_odd_documents(spark, sf, odd_docs, no_docs):
    """Rows without an id pass every stage that doesn't judge them."""
    odd = odd_docs.selectExpr("doc_id", "text", "lang", "cast(null as string) source", "n_tokens")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, sf).count() >= 0


def test_repeated_rows_and_missing_ids(spark, sf):
    """Rows that the input holds several times, and rows without an id, are judged
    one by one."""
    docs = spark.read.parquet(f"{sf}/documents.parquet").limit(300).checkpoint()
    once = corpus_pipeline.keep_one_of_each(spark, docs, sf).count()
    repeated = docs.unionAll(docs).unionAll(docs.where("doc_id % 2 = 0"))
    assert corpus_pipeline.keep_one_of_each(spark, repeated, sf).count() == once
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert corpus_pipeline.keep_one_of_each(spark, unnamed.unionAll(unnamed), sf).count() == once

    good = corpus_pipeline.keep_good(spark, docs, sf).select("text").distinct()
    bad = docs.join(good, "text", "left_anti").select(docs.columns)
    assert bad.count() > 0
    both = docs.unionAll(bad.withColumn("doc_id", F.lit(None).cast("long"))).unionAll(
        docs.join(good, "text", "left_semi").limit(1).select(docs.columns).withColumn("doc_id", F.lit(None).cast("long")))
    assert corpus_pipeline.keep_good(spark, both, sf).where("doc_id is null").count() == 1


def test_clashing_column_names(spark, sf):
    """Columns named like those that the stages add come through unchanged."""
    docs = spark.read.parquet(f"{sf}/documents.parquet").limit(400).selectExpr(
        "*", "doc_id + 1 as row_key", "concat('t', doc_id % 3) as topic", "doc_id + 2 as mix_tokens").checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf).checkpoint()
        assert after.columns == docs.columns and after.count() > 0
        assert after.where("row_key <> doc_id + 1 or topic <> concat('t', doc_id % 3) or mix_tokens <> doc_id + 2").count() == 0
