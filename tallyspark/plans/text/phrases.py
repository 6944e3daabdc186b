"""Jobs that weigh words against the whole corpus: key terms of a file, set phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import fold_case, letter_runs, tokenize_words
from tallyspark.operators.aggregate import count_by_key
from tallyspark.operators.materialize import written
from tallyspark.operators.sort import top_k_per_group
from tallyspark.operators.tokens import explode_tokens
from tallyspark.plans.text.jobs import lower_word_counts, prose


# ---------------------------------------------------------------- transforms

def key_terms(counts: DataFrame, n_files: int, k: int) -> DataFrame:
    """(file_name, rnk, word, cnt, files, score) from (file_name, word, cnt) rows.

    A word's score is its count in the file times the logarithm of how rare it is among
    ``n_files`` files, so a word found in every file scores 0.
    """
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("cnt") * F.log(F.lit(n_files) / F.col("files")), 6)
    weighed = counts.join(holders, "word").withColumn("score", score)
    order = [F.col("score").desc(), F.col("cnt").desc(), F.col("word").asc()]
    return top_k_per_group(weighed, ["file_name"], order, k).select("file_name", "rnk", "word", "cnt", "files", "score")


def neighbour_counts(lines: DataFrame, min_count: int) -> DataFrame:
    """(first_word, second_word, cnt): successive words of a line seen at least ``min_count`` times."""
    words = lines.select(tokenize_words(fold_case("line")).alias("words"))
    after = F.slice("words", F.lit(2), F.size("words"))
    pair = F.explode(F.filter(F.arrays_zip(F.col("words").alias("first_word"), after.alias("second_word")),
                              lambda p: p["second_word"].isNotNull()))
    return (words.select(pair.alias("pair")).groupBy("pair.first_word", "pair.second_word")
                 .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= min_count))


# ---------------------------------------------------------------------- jobs

def file_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(file_name, rnk, word, cnt, files, score): the ``k`` words that best set each file apart.

    Words are runs of letters and combining marks, lower-cased. Ties go to the more frequent
    word of the file, then to the word first in byte order.
    """
    lines = prose(spark, tables_dir)
    counts = written(count_by_key(explode_tokens(lines, letter_runs(fold_case("line")), keep=("file_name",)),
                                  ["file_name", "word"]), "file-word-counts")
    return key_terms(counts, lines.select("file_name").distinct().count(), k)


def word_pairs(spark: SparkSession, tables_dir: str, min_count: int = 25) -> DataFrame:
    """(first_word, second_word, cnt, lift): neighbouring words seen together at least ``min_count`` times.

    ``lift`` is how many times more often the pair occurs than if its words fell side by side
    by chance. Both words of a frequent pair are themselves frequent, so only frequent words
    are looked up, though every word counts towards the total.
    """
    lines = prose(spark, tables_dir)
    pairs = written(neighbour_counts(lines, min_count), "neighbour-counts")
    words = written(lower_word_counts(lines), "word-counts")
    total = F.lit(words.agg(F.sum("cnt")).head()[0]).cast("double")
    frequent = words.where(F.col("cnt") >= min_count)
    first = frequent.select(F.col("word").alias("first_word"), F.col("cnt").alias("first_cnt"))
    second = frequent.select(F.col("word").alias("second_word"), F.col("cnt").alias("second_cnt"))
    lift = F.col("cnt") * total / (F.col("first_cnt").cast("double") * F.col("second_cnt"))
    return (pairs.join(first, "first_word").join(second, "second_word")
                 .select("first_word", "second_word", "cnt", lift.alias("lift")))
