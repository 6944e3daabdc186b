"""Counting jobs over prose lines (table ``prose_lines``: line_id, file_name, line_no, line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import (ASCII_WHITESPACE_RUN, WORD_RUN, clean_whitespace, fold_case,
                                       is_blank, letters_only_line, tokenize_punct, tokenize_split,
                                       tokenize_words)
from tallyspark.operators.aggregate import count_by_key, count_distinct, count_having
from tallyspark.operators.filters import filter_keywords
from tallyspark.operators.sketches import approx_distinct_total, approx_top_items_table
from tallyspark.operators.sort import top_k
from tallyspark.operators.tokens import explode_tokens
from tallyspark.operators.materialize import written
from tallyspark.session import scratch_path
from tallyspark.sources import avro, text
from tallyspark.sources.tables import read_table

# Keywords counted by default, lower case.
DEFAULT_KEYWORDS = ("hadoop", "java")
DISTINCT_LABEL = "Distinct Words Count:"


def prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prose_lines")


# ---------------------------------------------------------------- transforms

def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, cnt): whitespace-split tokens as written, counted."""
    words = explode_tokens(lines, tokenize_split("line"), keep=tuple(by))
    return count_by_key(words, [*by, "word"])


def keyword_counts(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, cnt): tokens equal to a keyword once non-letters are deleted and case folded."""
    tokens = F.split(fold_case(letters_only_line("line")), ASCII_WHITESPACE_RUN)
    words = explode_tokens(lines, tokens, keep=tuple(by))
    matched = filter_keywords(words, "word", [k.lower() for k in keywords])
    return count_by_key(matched, [*by, "word"])


def lower_word_counts(lines: DataFrame) -> DataFrame:
    """(word, cnt) over lower-cased lines split at space, tab, LF, CR and form feed."""
    return count_by_key(explode_tokens(lines, tokenize_words(fold_case("line"))), "word")


def frequent_word_counts(lines: DataFrame, min_count: int = 25) -> DataFrame:
    words = explode_tokens(lines, tokenize_words(fold_case("line")))
    return count_having(words, "word", min_count)


def distinct_word_total(lines: DataFrame) -> DataFrame:
    """One row (label, cnt): the number of distinct whitespace-split tokens."""
    words = explode_tokens(lines, tokenize_split("line"))
    return count_distinct(words, "word").select(F.lit(DISTINCT_LABEL).alias("label"), "cnt")


def punct_word_counts(lines: DataFrame) -> DataFrame:
    """(word, cnt) after deleting CR, turning tabs to spaces and splitting at punctuation."""
    return count_by_key(explode_tokens(lines, tokenize_punct(clean_whitespace("line"))), "word")


def distinct_words_per_file(lines: DataFrame) -> DataFrame:
    """(file_name, cnt): distinct tokens of each file, 0 for a file without tokens."""
    words = lines.select("file_name", F.explode_outer(tokenize_split("line")).alias("word"))
    return words.groupBy("file_name").agg(F.count_distinct("word").alias("cnt"))


def token_table(lines: DataFrame) -> DataFrame:
    """(line_id, pos, word): every token with its 1-based position in its line."""
    return explode_tokens(lines, tokenize_split("line"), keep=("line_id",), position="pos")


def text_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, words, longest line and last line number."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(is_blank("line"), 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum(F.regexp_count(F.col("line"), F.lit(WORD_RUN))), F.lit(0)).cast("bigint")
         .alias("n_words"),
        F.max(F.length("line")).cast("int").alias("max_chars"),
        F.max("line_no").cast("int").alias("max_line_no"),
    )


def top_word_ranking(lines: DataFrame, k: int = 20) -> DataFrame:
    """(rnk, word, cnt): the k most frequent lower-cased words, ties by word."""
    ranked = top_k(lower_word_counts(lines), [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("rnk", "word", "cnt")


# ---------------------------------------------------------------------- jobs

def word_count(spark: SparkSession, tables_dir: str, output: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Count every whitespace-separated word, case and punctuation kept.

    Writes ``word<TAB>cnt`` lines in one total order by word; ``mode='overwrite'``
    replaces existing output, the default fails if ``output`` exists.
    """
    return _write_word_counts(prose(spark, tables_dir), output, mode)


def word_count_of_files(spark: SparkSession, folder: str, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """The word counts of every text file under a folder."""
    return _write_word_counts(text.scan_text(spark, folder), output, mode)


def _write_word_counts(lines: DataFrame, output: str | None, mode: str) -> DataFrame:
    spark = lines.sparkSession
    out = output or scratch_path(spark, "word_count")
    counts = written(word_counts(lines), "word-counts")
    text.sink_key_value(counts, "word", "cnt", out, mode)
    return counts


def word_count_sharded(spark: SparkSession, tables_dir: str, n: int = 2,
                       output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The word counts written as ``n`` files chosen by hash of the word, each sorted."""
    out = output or scratch_path(spark, "word_count_sharded")
    counts = written(word_counts(prose(spark, tables_dir)), "word-counts")
    text.sink_hash_shards(counts, "word", text.render("word", "cnt", sep="\t"), out, n, mode)
    return counts


def keyword_count(spark: SparkSession, tables_dir: str,
                  keywords: Sequence[str] = DEFAULT_KEYWORDS, output: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Occurrences of each keyword, ignoring case and non-letters inside words."""
    out = output or scratch_path(spark, "keyword_count")
    counts = written(keyword_counts(prose(spark, tables_dir), keywords), "word-counts")
    text.sink_hash_shards(counts, "word", text.render("word", "cnt", sep="\t"), out, 2, mode)
    return counts


def frequent_words(spark: SparkSession, tables_dir: str, min_count: int = 25,
                   output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Lower-cased words seen at least ``min_count`` times."""
    out = output or scratch_path(spark, "frequent_words")
    counts = written(frequent_word_counts(prose(spark, tables_dir), min_count), "word-counts")
    text.sink_hash_shards(counts, "word", text.render("word", "cnt", sep="\t"), out, 2, mode)
    return counts


def distinct_word_count(spark: SparkSession, tables_dir: str, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """The vocabulary size as one ``label<TAB>cnt`` line."""
    out = output or scratch_path(spark, "distinct_word_count")
    total = written(distinct_word_total(prose(spark, tables_dir)), "word-total")
    text.write_lines(total, text.render("label", "cnt", sep="\t"), out, mode)
    return total


def word_count_avro(spark: SparkSession, tables_dir: str, output: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """The word counts as Avro records (key string, value int), sorted by key."""
    out = output or scratch_path(spark, "word_count_avro")
    counts = word_counts(prose(spark, tables_dir)).orderBy("word")
    avro.sink_avro_pairs(counts, "word", "cnt", out, mode)
    return avro.read_avro(spark, out)


def word_count_punct(spark: SparkSession, tables_dir: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Words split at spaces and punctuation, written as sorted ``word,cnt`` lines."""
    out = output or scratch_path(spark, "word_count_punct")
    counts = written(punct_word_counts(prose(spark, tables_dir)), "word-counts")
    text.sink_delimited(counts.orderBy("word"), ["word", "cnt"], out, ",", mode)
    return counts


def load_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``, blank lines kept."""
    return text.scan_text(spark, folder)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, word, cnt) per text file."""
    return word_counts(prose(spark, tables_dir), by=("file_name",))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased words with their rank."""
    return top_word_ranking(prose(spark, tables_dir), k)


def explode_words(spark: SparkSession, tables_dir: str, output: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write the token table (line_id, pos, word) and return it as written."""
    out = output or scratch_path(spark, "explode_words")
    token_table(prose(spark, tables_dir)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def keyword_count_by_file(spark: SparkSession, tables_dir: str,
                          keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """(file_name, word, cnt): keyword matches per text file."""
    return keyword_counts(prose(spark, tables_dir), keywords, by=("file_name",))


def distinct_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, cnt): vocabulary size of each text file."""
    return distinct_words_per_file(prose(spark, tables_dir))


def text_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: n_lines, blank_lines, n_words, max_chars, max_line_no."""
    return text_profile(prose(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(approx_cnt): estimated vocabulary size from HLL sketches, one pass."""
    words = explode_tokens(prose(spark, tables_dir), tokenize_split("line"))
    return approx_distinct_total(words, "word", "approx_cnt")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(word, est_cnt): the most frequent lower-cased words from a bounded frequent-items sketch."""
    words = explode_tokens(prose(spark, tables_dir), tokenize_words(fold_case("line")))
    return approx_top_items_table(words, "word", k, item="word")
