"""Shared beginnings, hard negatives and text likelihoods against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hidden_markov, language, running
from tallyspark.llm.hard_negatives import mine_hard_negatives
from tallyspark.llm.nearest import nearest
from tallyspark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie_of(conversations):
    """The same nodes by comparing whole beginnings."""
    starts = {c[:d] for c in conversations.values() for d in range(len(c) + 1)}
    members = {s: sorted(i for i, c in conversations.items() if c[:len(s)] == s) for s in starts}
    rows = set()
    for s in starts:
        below = [t for t in starts if t[:len(s)] == s]
        saved = sum((len(members[t]) - 1) * len(t[-1][1].encode()) for t in below if t)
        ends = ",".join(str(i) for i in members[s] if len(conversations[i]) == len(s))
        rows.add((members[s][0], len(s), members[s[:-1]][0] if s else None, len(members[s]), sum(len(t) == len(s) + 1 for t in below),
                  sum(not any(u[:-1] == t for u in below if u) for t in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_prefixes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(running, "_ORDERS_PER_PART", 2)
    hi, yes, no = ("user", "hí"), ("bot", "yes"), ("bot", "")
    talks = {7: (hi, yes, hi, no), 3: (hi, yes), 9: (hi, yes), 1: (hi, no, hi), 20: (no,), 21: (hi, yes, hi, no), 30: (yes, yes, yes)}
    rows = [(i, t, *turn, "x") for i, talk in talks.items() for t, turn in enumerate(talk)]
    rows = [(i, None if t == 0 else t, role, text or None, x) for i, t, role, text, x in rows] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(2,), (3,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, silent).collect()} == trie_of(talks | {2: ()})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == trie_of(talks)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    pick = np.random.default_rng(6)
    rows = [(i, int(pick.integers(3)), pick.integers(-9, 10, 6).tolist()) for i in range(1500)]
    rows += [(2000 + i, i % 2, [5] * 6) for i in range(700)]
    odd = [(3000, None, [1] * 6), (3001, 1, None), (3002, 1, [None] * 6), (3003, 1, [1, 2]), (3004, 1, [])]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    got = {tuple(r) for r in mine_hard_negatives(table, table.where("id % 100 = 0 OR id > 2990")).collect()}
    want = set()
    ids, labels, vectors = (np.array(c) for c in zip(*rows))
    for a in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(int(ids[a]), int(ids[p]), r + 1, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(fits)}
    assert got == want and want
    assert mine_hard_negatives(table.where("id < 0"), table).count() == 0


def test_nearest_takes_vectors_of_its_own_length_and_breaks_ties_by_id(spark):
    rows = [(4, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (9, [1.0, 0.0, 0.0]), (8, [2.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in nearest(table, table.where("vec_id IN (3, 9)"), k=2).collect())
    assert got == [(3, 1, 2, 0.5), (3, 2, 4, 0.5), (9, 1, 8, 2.0)]
    assert nearest(table.where("vec_id < 0"), table).count() == 0


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_likelihoods_count_every_token(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 4)
    texts = ["The cat sat", "the dog sat É", None, "", "the the THE bird", "unseen words the", "cat " * 3000]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    counts = Counter(w for i, t in enumerate(texts) if i != 5 for w in tokens(t))
    total, different = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in hidden_markov.score_texts(documents, F.col("doc_id") != 5).collect()}
    for i, text in enumerate(texts):
        words, row = tokens(text), rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.row) == (len(words), sum(w in counts for w in words), total, "kept")
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words))
        assert row.score < 0
    assert hidden_markov.score_texts(documents.where("doc_id < 0"), F.lit(True)).count() == 0


@pytest.mark.parametrize("frequent", [1, 100])
def test_likelihoods_take_a_one_letter_word_as_one_word_after_any_white_space(spark, monkeypatch, frequent):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", frequent)
    texts = ["a b\ta\nb\x0ba\x0cb\ra", "b\ta a", "\tA\n", "c\ta"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for t in texts[:3] for w in tokens(t))
    total, different = sum(counts.values()), len(counts)
    for row in hidden_markov.score_texts(documents, F.col("doc_id") != 3).collect():
        words = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words))


def test_small_parts_of_the_training_texts_share_tasks(spark, monkeypatch):
    tasks, counts_of_task = spark.sparkContext.accumulator(0), hidden_markov._counts_of_task

    def counted(shared):
        def rows(batches):
            tasks.add(1)
            yield from counts_of_task(shared)(batches)
        return rows
    monkeypatch.setattr(hidden_markov, "_counts_of_task", counted)
    texts = spark.range(60).selectExpr("array(int(id % 3), 2) symbols").repartition(30)
    symbols = np.array([20, 20, 80])
    whole = hidden_markov.train(texts.repartition(1), symbols, states=2, rounds=1)
    assert tasks.value == 1
    parts = hidden_markov.train(texts, symbols, states=2, rounds=1)
    assert tasks.value <= 1 + spark.sparkContext.defaultParallelism
    assert np.allclose(whole.symbols, parts.symbols) and np.allclose(whole.moves, parts.moves)
    # Parts with many tokens keep tasks of their own.
    monkeypatch.setattr(hidden_markov, "_TASK_TOKENS", 4)
    before = tasks.value
    hidden_markov.train(texts, symbols, states=2, rounds=1)
    assert tasks.value == before + 30


def paths(states, length):
    return itertools.product(range(states), repeat=length)


def test_forward_recursion_and_expected_counts_equal_all_paths():
    pick = np.random.default_rng(8)

    def shares(*shape):
        values = pick.random(shape)
        return values / values.sum(axis=-1, keepdims=True)
    model = hidden_markov.Model(shares(2), shares(2, 2), shares(2, 5).T)
    texts = [[1, 4, 0], [2], [3, 3, 1, 2]]
    order = sorted(range(3), key=lambda i: -len(texts[i]))
    steps = [[(i, texts[i][t]) for i in order if len(texts[i]) > t] for t in range(4)]
    symbols, active = np.array([s for step in steps for _, s in step]), np.array([len(step) for step in steps])
    owner = np.array([i for step in steps for i, _ in step])
    _, scales = hidden_markov.forward(model, active, model.symbols[symbols])
    moves, by_state = np.zeros((2, 2)), np.zeros((5, 2))
    for i, text in enumerate(texts):
        weights = {p: model.first[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:]))
                   * math.prod(model.symbols[s, k] for s, k in zip(text, p)) for p in paths(2, len(text))}
        assert np.prod(scales[owner == i]) == pytest.approx(sum(weights.values()))
        for path, weight in weights.items():
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight / sum(weights.values())
            for s, k in zip(text, path):
                by_state[s, k] += weight / sum(weights.values())
    _, got_moves, got_symbols = hidden_markov.expected_counts(model, active, symbols)
    assert np.allclose(got_moves, moves, atol=1e-5) and np.allclose(got_symbols, by_state, atol=1e-5)


def test_long_lines_are_labelled_as_a_whole(monkeypatch):
    monkeypatch.setattr(language, "_PIECE", 3)
    pick, lengths = np.random.default_rng(1), np.array([1, 7, 3, 5])
    starts = np.cumsum(lengths) - lengths
    scores, moves = pick.normal(size=(lengths.sum(), 2)), pick.normal(size=(2, 2))
    found = language.forward_backward(scores, starts, lengths, moves)
    for start, n in zip(starts, lengths):
        expected = np.zeros((n, 2))
        for path in paths(2, int(n)):
            weight = math.exp(sum(scores[start + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            expected[np.arange(n), list(path)] += weight
        assert np.allclose(found[start:start + n], expected / expected.sum(axis=1, keepdims=True))
