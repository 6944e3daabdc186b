"""Jobs over a folder of corpus tables: ``job(spark, folder)`` returns the job's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, hidden_markov, imatch, jaccard_join, language, line_dedup, nearest, packing, sharding
from tallyspark.llm import substring_dedup, url_filter
from tallyspark.llm.tables import read_corpus


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``vocabulary`` is the path of a rank file; by default the multilingual one in the
    folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip_digests(read_corpus(spark, folder, "documents"), bpe.read_ranks(path))


def cleaned_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines found on over a tenth of its source's pages."""
    return line_dedup.drop_boilerplate(read_corpus(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by rule, or by its host's links where no rule fits."""
    return url_filter.judge_urls(read_corpus(spark, folder, "pages"),
                                 block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of near equal bytes."""
    shards = sharding.shard_documents(read_corpus(spark, folder, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages of earlier ones."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated(documents, window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as tokens, packed into sequences of 1024."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_corpus(spark, folder, "documents"), bpe.read_ranks(path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return jaccard_join.link_near_duplicates(read_corpus(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited version and with the next document."""
    return imatch.compare_with_edits(read_corpus(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never trained on."""
    documents = read_corpus(spark, folder, "documents")
    found = language.identify(documents.select("doc_id", "text"), language.fit(documents))
    return found.select("doc_id", F.coalesce(language.is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is; a seventh of the documents is never learned from."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = hidden_markov.score_texts(documents.withColumn("held_out", held_out), ~held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
