"""From raw documents to packed token sequences.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
columns of ``documents``; the last one returns the packed pieces. ``run`` writes every
stage's result as a table and reads it back, so a stage starts from files of known size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, jaccard_join, language, line_dedup, packing, substring_dedup
from tallyspark.llm.tables import read_corpus
from tallyspark.operators.materialize import written


def _recounted(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those where no language has a third of the words."""
    judged = language.identify(docs, language.fit(docs))
    return judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 1 / 3)).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand on over a tenth of a source's pages."""
    return _recounted(line_dedup.drop_boilerplate(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.link_near_duplicates(docs)
    dropped = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("dropped"))
    return docs.join(written(dropped.where("dropped").select("doc_id"), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that stand in an earlier document.

    A document that loses words is rewritten with single spaces; one that loses all goes.
    """
    kept = substring_dedup.remove_repeated(docs)
    cut = F.col("n_removed") > 0
    return _recounted(kept.where(~cut | (F.col("kept") != ""))
                      .withColumn("text", F.when(cut, F.col("kept")).otherwise(F.col("text"))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, bpe.read_ranks(vocabulary), with_ids=True)


STAGES = [
    ("known languages", keep_known_languages),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packed sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
