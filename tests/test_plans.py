"""Plan checks: the jobs stay JVM-side, prune columns and avoid
single-task steps."""

from topicforge.plans import articles, categories, corpus, saved_vectors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_udf_in_table_jobs(spark, sf):
    for job in (corpus.document_terms, corpus.corpus_vocabulary, categories.category_profile,
                articles.occurrence_labels_for_articles, saved_vectors.assign_documents_to_saved_centres,
                saved_vectors.word_centre_similarity):
        p = plan(job(spark, sf))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_scan_reads_only_needed_columns(spark, sf):
    p = plan(articles.cluster_term_counts(spark, sf))
    assert "ReadSchema: struct<cluster:int,terms:array<string>>" in p


def test_top_n_per_group_is_limited_before_the_shuffle(spark, sf):
    df = articles.top_cluster_terms(spark, sf)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in optimized(df)


def test_stop_words_are_a_hash_set(spark, sf):
    assert "INSET" in optimized(corpus.document_terms(spark, sf)).upper()


def test_global_rank_has_no_single_partition_window_over_rows(spark, sf):
    # The only unpartitioned window sorts the per-partition offsets.
    p = optimized(categories.category_profile(spark, sf))
    assert p.count("Window [") <= 1
    assert "RepartitionByExpression" in p or "LogicalRDD" in p
