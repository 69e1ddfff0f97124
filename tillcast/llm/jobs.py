"""Named jobs over a folder of tables, one for each operator.

Each takes ``(spark, base_dir)``, works on every row of the tables it reads and
returns one row for each document unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import byte_network, column_scan, context_tree, histogram_shards, jaccard_join, mixing, piece_codec, pseudonyms as pseudonym, quality_rules as rules, rank_profiles, term_pairs
from tillcast.llm.common import in_fold, labelled_sample, read_table

#: Score from which a text counts as having the label.
SURE = 0.7
#: Labelled documents that a classifier is fitted on, at most about.
FIT_ROWS = 6_000
PIECE_MODEL = "piece_bpe_32k.model"


def _scored(docs: DataFrame, held_out, score) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= SURE).cast("int")))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document by rank-order profiles, learned on three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    profiles = rank_profiles.pack_profiles(rank_profiles.learn_profiles(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), rank_profiles.identify(F.col("text"), profiles).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a factorization machine fitted on labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = term_pairs.fit_on(labelled_sample(docs.where(~held_out), read_table(spark, base_dir, "labels")
                                              .where(~held_out), "toxic", FIT_ROWS))
    return _scored(docs, held_out, term_pairs.toxicity_score(F.col("text"), model))


def fit_quality(spark: SparkSession, base_dir: str, docs: DataFrame) -> byte_network.ByteNetwork:
    """The quality network, fitted on labelled documents outside the held-out fold."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    return byte_network.fit_on(labelled_sample(docs.where(~held_out), read_table(spark, base_dir, "labels")
                                               .where(~held_out), "quality", FIT_ROWS))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is good prose, by a byte network fitted on labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    net = fit_quality(spark, base_dir, docs)
    return _scored(docs, in_fold(F.col("doc_id"), 4, 2), byte_network.quality_score(F.col("text"), net))


def document_pieces(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to.

    ``model_dir`` holds the tokenizer's files; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = piece_codec.read_model(spark, os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = read_table(spark, base_dir, "documents")
    coded = docs.select("doc_id", piece_codec.round_trip(F.col("text"), model).alias("p")).select("doc_id", "p.*")
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources the weights 3, 1, 2 in turn."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                                   F.col("mix_target").alias("target"),
                                   (F.col("mix_copies") * F.col("mix_size")).alias("taken"))


def pseudonyms(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Each document's text with personal values exchanged for pseudonyms under ``key`` or the secret key."""
    key = key or pseudonym.secret_key()
    docs = read_table(spark, base_dir, "documents")
    return (docs.select("doc_id", pseudonym.pseudonymise(F.col("text"), key).alias("p"))
            .select("doc_id", "p.n_values", "p.text"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of each document and whether it reads like the documents labelled good."""
    docs = read_table(spark, base_dir, "documents")
    good = read_table(spark, base_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return rules.judge(docs, rules.learn_ratios(docs, good))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, linked one to the next."""
    return jaccard_join.similar_groups(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, base_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest other vectors of each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return column_scan.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), 10)


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is under a context-tree model of six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    rated = context_tree.score(docs.select("doc_id", "text", (~in_fold(F.col("doc_id"), 7, 2)).alias("train")))
    return rated.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of each document, shards near equal in bytes, with a checksum of its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                                                           histogram_shards.text_bytes(F.col("text")).alias("size"))
    dealt = histogram_shards.deal(docs, shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
