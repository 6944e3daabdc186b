"""How likely texts are under a hidden Markov model learned from the corpus.

A text is written by walking through latent states, each with its own preference for words.
The Baum-Welch algorithm trains the states: every Spark task adds up expected counts over its
texts, and the sums give the next model. The scaled forward recursion then gives a text's
exact likelihood.

A model of bounded size covers a vocabulary of any size: states emit symbols. Each of the
most frequent words is a symbol of its own; the other words share one with those of the
same ending, and a word's share of its symbol follows from its count in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.words import span_hashes, text_slices, word_spans
from tallyspark.operators.materialize import written

STATES, ROUNDS = 8, 8
# Words with a symbol of their own, and symbols shared by the others.
FREQUENT_WORDS, ENDINGS = 1 << 16, 4093
# The hash that stands for the end of a text, and the tokens worked on at a time.
_END = np.int64(-1)
_SLICE_TOKENS = 1_000_000
# Training tokens of a task: its expected counts, up to 4 MB, are then little against what it reads.
_TASK_TOKENS = 1 << 25
_CARRIED = ("row", "others", "n_tokens", "logs", "shares")


@dataclass
class Vocabulary:
    """Symbols 0 to ENDINGS - 1 are endings; then comes one for each word of ``words``."""
    words: np.ndarray  # sorted hashes
    known: np.ndarray  # log10(count + 1) of each of them
    symbol_counts: np.ndarray
    shares: np.ndarray  # log10 of an ending's tokens, words and one unseen word; 0 for frequent words


@dataclass
class Model:
    """Probabilities of the first state, of each next state, and of each symbol by state."""
    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash and ending of every token, tokens per text); each text ends with an end token."""
    data, starts, ends, counts = word_spans(texts, lower=True)
    after = np.cumsum(counts)
    # A word of one byte ends in that byte alone, whatever stands before it.
    before_last = np.where(ends - starts > 1, data[ends - 2], 0)
    endings = (data[ends - 1].astype(np.int64) * 256 + before_last) % ENDINGS
    return (np.insert(span_hashes(data, starts, ends).view(np.int64), after, _END),
            np.insert(endings, after, 0), counts + 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words, endings, _ = _tokens(texts)
            words, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[at]), pa.array(n)], names=["word", "ending", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n): every different token of ``texts`` by its hash, with its count."""
    return (texts.select("text").mapInArrow(_counted, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words, and totals of the rest by ending: both of bounded size."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    # What is left of each ending once the frequent words are taken out.
    tokens, kinds, at = np.zeros(ENDINGS), np.zeros(ENDINGS), totals["ending"].to_numpy()
    tokens[at], kinds[at] = totals["n"].to_numpy(), totals["words"].to_numpy()
    tokens -= np.bincount(top["ending"].to_numpy(), n, ENDINGS)
    kinds -= np.bincount(top["ending"].to_numpy(), minlength=ENDINGS)
    order = words.argsort()
    return Vocabulary(words[order], np.log10(n[order] + 1.0), np.concatenate([tokens, n[order]]),
                      np.concatenate([np.log10(tokens + kinds + 1), np.zeros(len(n))]))


def _encoded(known: Vocabulary) -> Callable:
    """Per text: its symbols, and its words that have no symbol of their own."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text")):
                words, symbols, counts = _tokens(texts)
                at = np.searchsorted(known.words, words)
                frequent = np.zeros(len(words), bool)
                inside = at < len(known.words)
                frequent[inside] = known.words[at[inside]] == words[inside]
                logs = np.zeros(len(words))
                logs[frequent] = known.known[at[frequent]]
                symbols[frequent] = ENDINGS + at[frequent]
                starts = np.cumsum(counts) - counts
                n_rare = counts - np.add.reduceat(frequent.astype(np.int64), starts)
                lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(values))
                         for n, values in ((counts, symbols.astype(np.int32)), (n_rare, words[~frequent]))]
                kept = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("row"), kept.column("others"), pa.array(counts), pa.array(np.add.reduceat(logs, starts)),
                     pa.array(np.add.reduceat(known.shares[symbols], starts)), kept.column("training"), *lists],
                    names=[*_CARRIED, "training", "symbols", "rare"])
                start += len(texts)
    return rows


def _in_step(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side: (order, texts still going at each step, symbol and text of every token).

    Tokens are laid out step by step, longest text first, so that one step is one block.
    """
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + _SLICE_TOKENS, "right")) - 1)
        lengths = np.diff(ends[start:end + 1])
        order = np.argsort(-lengths, kind="stable")
        active = len(order) - np.searchsorted(lengths[order][::-1], np.arange(1, lengths.max() + 1))
        steps = np.repeat(np.arange(len(active)), active)
        texts = np.arange(len(steps)) - np.repeat(np.cumsum(active) - active, active)
        yield start + order, active, values[ends[start:end][order][texts] + steps], texts
        start = end


def forward(model: Model, active: np.ndarray, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(state probabilities given the tokens so far, probability of each token given those before).

    ``emitted`` holds each token's probability by state, laid out as by ``_in_step``.
    """
    ahead, scales = np.empty_like(emitted), np.empty(len(emitted), emitted.dtype)
    ones, moves, past, at = np.ones(emitted.shape[1], emitted.dtype), model.moves.astype(emitted.dtype), None, 0
    for n in active.tolist():
        now = ahead[at:at + n]
        if past is None:
            now[:] = model.first
        else:
            np.matmul(past[:n], moves, out=now)
        now *= emitted[at:at + n]
        np.matmul(now, ones, out=scales[at:at + n])
        now /= scales[at:at + n, None]
        past, at = now, at + n
    return ahead, scales


def expected_counts(model: Model, active: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected numbers of first states, of moves between states, and of symbols by state."""
    emitted = model.symbols[symbols].astype(np.float32)
    ahead, scales = forward(model, active, emitted)
    behind, back = np.ones_like(emitted), model.moves.T.astype(np.float32)
    emitted /= scales[:, None]
    starts = np.cumsum(active) - active
    for step in range(len(active) - 1, 0, -1):
        n, at, before = active[step], starts[step], starts[step - 1]
        now = emitted[at:at + n]
        now *= behind[at:at + n]
        np.matmul(now, back, out=behind[before:before + n])
    past = np.arange(active[0], len(symbols)) - np.repeat(active[:-1], active[1:])
    moves = model.moves * (ahead[past].T @ emitted[active[0]:])
    ahead *= behind
    by_state = np.stack([np.bincount(symbols, state, len(model.symbols)) for state in ahead.T], axis=1)
    return ahead[:active[0]].sum(axis=0, dtype=np.float64), moves, by_state


def _counts_of_task(shared) -> Callable:
    """Rows (part, s0, s1, ...): counts of symbols, of moves (-1 - state) and of first states (-1 - states)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        states = len(model.first)
        totals = [np.zeros(states), np.zeros((states, states)), np.zeros(model.symbols.shape)]
        for batch in batches:
            for _, active, symbols, _ in _in_step(batch.column("symbols")):
                for total, more in zip(totals, expected_counts(model, active, symbols)):
                    total += more
        first, moves, symbols = totals
        seen = np.flatnonzero(symbols.any(axis=1))
        parts = np.concatenate([seen, -1 - np.arange(states), [-1 - states]])
        values = np.concatenate([symbols[seen], moves, first[None]])
        yield pa.RecordBatch.from_arrays([pa.array(parts), *map(pa.array, np.ascontiguousarray(values.T))],
                                         names=["part", *(f"s{k}" for k in range(states))])
    return rows


def train(texts: DataFrame, symbol_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS, seed: int = 11) -> Model:
    """A model of the arrays ``symbols`` of all ``texts``.

    Every round reads all of them. Each task sends counts of nearly all symbols, however few texts
    it has, so small parts of ``texts`` are read by one task as long as all cores have work. States start as random variations of the overall word
    frequencies that are seldom left, and never lose all of their likeness to those.
    """
    context = texts.sparkSession.sparkContext
    overall = (symbol_counts + 1) / (symbol_counts + 1).sum()
    varied = overall[:, None] * np.exp(np.random.default_rng(seed).normal(size=(len(overall), states)))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), varied / varied.sum(axis=0))
    names = [f"s{k}" for k in range(states)]
    texts = texts.coalesce(max(context.defaultParallelism, int(symbol_counts.sum()) // _TASK_TOKENS))
    for _ in range(rounds):
        shared = context.broadcast(model)
        counted = texts.select("symbols").mapInArrow(_counts_of_task(shared), ", ".join(["part long", *(f"{n} double" for n in names)]))
        sums = written(counted.groupBy("part").agg(*[F.sum(n).alias(n) for n in names]), "expected-counts").toArrow()
        shared.unpersist()
        if not len(sums):
            return model
        parts, values = sums["part"].to_numpy(), np.column_stack([sums[n].to_numpy() for n in names])
        symbols = np.zeros(model.symbols.shape)
        symbols[parts[parts >= 0]] = values[parts >= 0]
        symbols += 10 * overall[:, None]
        own = values[np.argsort(-parts)][(parts >= 0).sum():] + 0.1
        model = Model(own[-1] / own[-1].sum(), own[:-1] / own[:-1].sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))
    return model


def _likelihoods(shared) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = np.zeros(len(batch))
            for order, active, symbols, texts in _in_step(batch.column("symbols")):
                _, scales = forward(model, active, model.symbols[symbols])
                found[order] = np.bincount(texts, np.log10(scales), len(order))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _CARRIED), pa.array(found)],
                                             names=[*_CARRIED, "likelihood"])
    return rows


def score_texts(documents: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Every document with its log10 probability, by a model of those where ``training`` is true.

    Instead of ``text``, the result has n_tokens, n_known, train_tokens, base_score and score;
    other columns stay, and columns of these names are replaced. Words are runs of characters
    other than ASCII white space, with A-Z folded; each text ends with one more token.
    ``n_known`` tokens occur in training texts, which have ``train_tokens`` in all.
    ``base_score`` takes every token by itself, with one added to each count; ``score`` is the
    model's. A null text is empty.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in documents.columns if c not in (*added, text)]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"), F.col(text).alias("text"))
    counts = written(word_counts(rows.where("training")), "token-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()
    known = vocabulary(counts)

    carried = T.StructType([T.StructField("row", T.LongType()), rows.schema["others"], T.StructField("n_tokens", T.LongType()),
                            T.StructField("logs", T.DoubleType()), T.StructField("shares", T.DoubleType())])
    symbols = T.StructType([*carried, T.StructField("training", T.BooleanType()), T.StructField("symbols", T.ArrayType(T.IntegerType())),
                            T.StructField("rare", T.ArrayType(T.LongType()))])
    # Texts of like length lie together, so that they are read in step.
    encoded = written(rows.mapInArrow(_encoded(known), symbols).sortWithinPartitions("n_tokens"), "encoded-texts")
    shared = documents.sparkSession.sparkContext.broadcast(train(encoded.where("training"), known.symbol_counts))

    # A word outside the frequent ones has a small share of all tokens, so no word is a hot key here.
    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = written(rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNull(), F.col("times"))).alias("unknown"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")), "rare-words")
    scored = (encoded.select(*_CARRIED, "symbols")
              .mapInArrow(_likelihoods(shared), T.StructType([*carried, T.StructField("likelihood", T.DoubleType())]))
              .join(rare, "row", "left").na.fill(0, ["unknown", "rare_logs"]))
    return scored.select(
        *[F.col(f"others.`{c}`").alias(c) for c in others], "n_tokens",
        (F.col("n_tokens") - F.col("unknown")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("rare_logs") - F.col("shares")).alias("score"))
