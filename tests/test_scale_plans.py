"""Plans and limits that matter on large inputs."""

from pyspark.sql import functions as F

from topicforge.operators import centres, labels, models
from topicforge.operators.terms import vocabulary
from topicforge.plans import compare, importance, saved_vectors, topics
from topicforge.plans.corpus import load_documents


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_labelling_never_shuffles_the_documents(spark):
    docs = spark.range(1000).select("id", (F.col("id") % 3).cast("int").alias("cluster"))
    table = spark.createDataFrame([(0, ["a"]), (1, ["b"])], "cluster int, topic_words array<string>")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = labels.attach_labels(docs, table.groupBy("cluster").agg(F.first("topic_words").alias("topic_words")))
        assert "hashpartitioning(cluster" not in _plan(named)
        assert "BroadcastHashJoin" in _plan(named)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert {(r.cluster, tuple(r.topic_words)) for r in named.collect()} == {(0, ("a",)), (1, ("b",)), (2, ())}


def test_terms_are_exploded_without_their_list(spark, sf):
    frame = saved_vectors.embedded_long_documents(spark, sf, 32)
    generate = [line for line in _plan(frame).splitlines() if "Generate explode" in line]
    assert generate and all("[line_id" in line and "_n_terms" in line.split("[", 1)[1]
                            and " terms#" not in line and " _terms#" not in line for line in generate), generate


def test_document_vectors_are_summed_without_sorting_occurrences(spark, sf):
    for carry in ((), ("title",)):
        plan = _plan(saved_vectors.embedded_long_documents(spark, sf, 32, carry=carry))
        assert "HashAggregate" in plan
        assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_occurrences_are_not_shuffled_with_their_vectors(spark, monkeypatch):
    """Spark alone would shuffle both sides when the vectors are a large table."""
    docs = spark.createDataFrame([(1, ["aa", "bb", "aa"]), (2, ["cc"])], "line_id long, terms array<string>")
    vectors = spark.createDataFrame([("aa", [3.0, 0.0]), ("bb", [0.0, 3.0])], "word string, vector array<double>")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = centres.embed_documents(docs, vectors, 2)
        assert "BroadcastHashJoin" in _plan(sent) and "hashpartitioning(_term" not in _plan(sent)
        monkeypatch.setattr(centres, "MAX_SENT_NUMBERS", 3)
        joined = centres.embed_documents(docs, vectors, 2)
        assert "Broadcast" not in _plan(joined)
        for frame in (sent, joined):
            assert {(r.line_id, *r.embedding, r.n_known) for r in frame.collect()} == {(1, 2.0, 1.0, 3), (2, 0.0, 0.0, 0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_topic_members_infer_no_mixture_again(spark, scratch):
    # Made-up documents of 30 terms.
    docs = spark.range(40).select(F.col("id").alias("line_id"), F.lit("t").alias("title"), F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(
            F.lit("word"), (i * (1 + F.col("id") % 2)).cast("string")))).alias("text"))
    run = topics.lda_topics(docs, [], k=2, max_iter=2, model_dir=scratch, perplexity=False)
    assert "UDF" not in _plan(run.members) and run.members.count() > 0


def test_scoring_splits_every_text_once(spark, scratch):
    # Made-up documents of 30 terms.
    docs = spark.range(40).select(F.col("id").alias("line_id"), F.lit("t").alias("title"), F.repeat(
        F.concat(F.lit("word"), (F.col("id") % 4).cast("string"), F.lit(" ")), F.lit(30)).alias("text"))
    topics.fit_all_models(docs, [], scratch, k_clusters=2, k_topics=2)
    scored = topics.score_with_saved(docs, scratch)
    assert "regexp_extract_all" not in _plan(scored) and scored.count() == 40


def test_methods_are_compared_on_vectors_trained_once(spark, sf, monkeypatch):
    fits, fit = [], topics.fit_vectors
    monkeypatch.setattr(topics, "fit_vectors", lambda *args: fits.append(1) or fit(*args))
    _, notes = compare.compare(spark, sf)
    assert len(fits) == 1 and all(note["seconds"] > 0 for note in notes.values())


def test_steps_between_articles_send_nothing_to_all_executors(spark):
    nodes = spark.range(50).select("id").checkpoint()
    links = nodes.select(F.col("id").alias("source"), ((F.col("id") + 1) % 50).alias("target"), F.lit(0.85).alias("share"))
    step = importance._next_visits(nodes, links, nodes.select("id", F.lit(1.0).alias("visits")))
    assert [row.visits for row in step.collect()] == [1.85] * 50
    assert "Broadcast" not in _plan(step)


def test_every_term_is_counted_in_a_large_vocabulary(spark):
    """300,000 distinct made-up terms, more than the model's own default."""
    docs = spark.range(300).select(F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.concat(
        F.lit("w"), (F.col("id") * 1000 + i).cast("string"))).alias("terms"))
    counted = models.count_model(vocabulary(docs)).transform(docs)
    sizes = counted.select(F.size("terms").alias("n"), F.size(F.unwrap_udt("features")["indices"]).alias("kept"))
    assert sizes.where("n != kept").count() == 0


def test_no_raw_text_is_shuffled_for_training(spark, sf):
    docs, stop = topics._corpus(spark, sf)
    assert "Exchange" not in _plan(models.terms_transformer(stop).transform(docs))


def test_word_vectors_are_trained_in_a_fixed_number_of_parts(spark, sf, monkeypatch):
    """Not one for each core, which would give other vectors on another cluster."""
    asked = []
    monkeypatch.setattr(models, "fit_word_vectors", lambda docs, num_partitions, seed: asked.append(
        (num_partitions, docs.rdd.getNumPartitions())) or models.count_model(vocabulary(docs)))
    topics.fit_features(load_documents(spark, sf), [], counts=False, vectors=True)
    assert asked == [(topics.WORD_VECTOR_PARTS, topics.WORD_VECTOR_PARTS)]
