"""Key terms of files and neighbouring words, against SQL and plain Python."""

from __future__ import annotations

import pytest

from tallyspark.plans import job_sql
from tallyspark.plans.text import phrases

from .conftest import assert_matches_sql, data_dir
from .helpers import prose_rows, write_tables


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", ("file_key_terms", "word_pairs"))
def test_job_matches_job_sql(spark, name, folder):
    tables = f"{data_dir()}/{folder}"
    assert_matches_sql(getattr(phrases, name)(spark, tables), job_sql("text", name), tables)


def test_words_of_every_file_score_nothing(spark, scratch):
    rows = prose_rows(["The whale, the WHALE!", ""], "a.txt") + prose_rows(["the rose"], "b.txt") + prose_rows(["12 --"], "c.txt")
    tables = write_tables(spark, scratch, prose_lines=rows)
    got = {(r.file_name, r.rnk): (r.word, r.cnt, r.files, r.score) for r in phrases.file_key_terms(spark, tables).collect()}
    assert got == {("a.txt", 1): ("whale", 2, 1, 2.197225), ("a.txt", 2): ("the", 2, 2, 0.81093),
                   ("b.txt", 1): ("rose", 1, 1, 1.098612), ("b.txt", 2): ("the", 1, 2, 0.405465)}


def test_pairs_stay_within_a_line(spark, scratch):
    tables = write_tables(spark, scratch, prose_lines=prose_rows(["New York new  york", "york", "a a a", ""]))
    got = {(r.first_word, r.second_word): (r.cnt, r.lift) for r in phrases.word_pairs(spark, tables, min_count=2).collect()}
    assert got == {("new", "york"): (2, pytest.approx(2 * 8 / (2 * 3))), ("a", "a"): (2, pytest.approx(2 * 8 / 9))}
    assert phrases.word_pairs(spark, write_tables(spark, f"{scratch}/none", prose_lines=[])).count() == 0
