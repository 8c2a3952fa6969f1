"""The operators of this package applied to the corpus tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the whole of
``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.llm import (alignment, exact_dedup, fingerprints, html_text, mixing, near_dedup, packing,
                            prefix_trie, quality, secret_scan, tokens, topk, toxicity)
from topicforge.session import shared_dir
from topicforge.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a
    context of 512 tokens: ``(doc_id, n_bytes, n_tokens, over_limit)``."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"),
                                 tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of the three general kinds,
    a digest of those spans to compare runs by, and all spans as text."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    general = ["assign", "access", "hex"]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in general),
        F.sha2(_listed(of(*general)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece
    lies, with a checksum of its token ids."""
    # Short texts fill a sequence too: there may be as many segments as tokens.
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                          packing.Limits(segments=packing.Limits.tokens))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, linked where the sets
    of five-word runs are at least 85 per cent alike."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for white space: which one of each group
    stays, and how many there are."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and how alike it stays to an edited
    copy and to an unrelated document."""
    return fingerprints.edit_trial(read_table(spark, data_dir, "documents"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure the scores:
    one in four, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.7, 0.3


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it passes."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return _judged(quality.score_quality(read_table(spark, data_dir, "documents"), labels), GOOD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it is marked so."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return _judged(toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels), TOXIC)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth embedding, by exact
    inner products of components in steps of 1/1024."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (read_table(spark, data_dir, "embeddings").where(finite)
             .select("vec_id", F.transform(value, lambda x: F.floor(x * 1024)).alias("embedding")))
    return topk.top_k(whole.where(F.col("vec_id") % 100 == 0), whole, k=10)


#: Columns to balance. None tempers the shares that the corpus has.
MIX = {"source": None, "lang": None, "topic": None}


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of four fifths of the corpus in which small sources, languages
    and topics weigh more: every document's chance and whether it is chosen."""
    shared_dir(spark)
    # Texts are looked through once; the rest needs only a hash of them.
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", mixing.topic_of("text").alias("topic"),
        mixing.count_tokens("text").alias("n_tokens"), F.xxhash64("text").alias("text")).checkpoint()
    return mixing.sampling(docs, MIX, tokens_col="n_tokens").select(
        "doc_id", "source", "lang", "topic", "n_tokens",
        F.col("mix_probability").alias("probability"), F.col("mix_chosen").alias("chosen"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversations that begin alike, with the text that holding
    shared turns once would save, and a digest of the conversations that end at
    each node to compare runs by."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return (nodes.join(prefix_trie.end_digests(ends), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer lie over each
    document, with a digest of the groups to compare runs by."""
    found = alignment.align_tokens(read_table(spark, data_dir, "documents"),
                                   tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
