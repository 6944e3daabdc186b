"""Language of texts that may switch language, word by word.

A linear-chain conditional random field labels every word from its beginnings and endings,
its letter n-grams and small word lists, and from how languages follow each other. The
forward-backward algorithm gives each word's probabilities; a document's language is the
one with the largest share of its words.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import text_slices

UNDETERMINED = "und"
_FEATURES = 1 << 16
# Words of a chain that are worked on one after the other.
_PIECE = 256
_REMEMBERED_WORDS = 150_000
_WORDS_AT_ONCE = 5_000


def _letters(word: str) -> str:
    """A word as the field sees it: without digits and punctuation, in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


@dataclass
class Model:
    """Weights of a trained field; ``lists`` holds each label's common words."""
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lists: list[frozenset]

    def features(self, letters: str) -> list[int]:
        """Feature numbers of a word given by its letters, none for one without any."""
        if not letters:
            return []
        framed = f"<{letters}>".encode()
        # The first and last three bytes are among the runs of three.
        grams = {framed, framed[:2], framed[:4], framed[-2:], framed[-4:], *[framed[i:i + 3] for i in range(len(framed) - 2)]}
        return [crc32(g) % _FEATURES for g in grams] + [_FEATURES + k for k, known in enumerate(self.lists)
                                                       if letters in known]

    def emissions(self, features: list[list[int]]) -> np.ndarray:
        """Scores of each word for each label."""
        scores = np.zeros((len(features), len(self.labels)))
        filled = [i for i, f in enumerate(features) if f]
        if filled:
            starts = np.cumsum([0, *(len(features[i]) for i in filled)])[:-1]
            scores[filled] = np.add.reduceat(self.weights[np.fromiter(itertools.chain.from_iterable(features), np.int64)], starts)
        return scores


def _messages(local: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray,
              moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece of a long chain hears from the pieces before and after it.

    One matrix says how a whole piece turns the probabilities before it into those at its end.
    The matrices of all pieces are worked out side by side, then the pieces are gone through
    forwards and backwards.
    """
    through = np.where(first[:, None, None], np.eye(len(moves)), moves)
    for t in range(lengths.max()):
        on = np.flatnonzero(lengths > t)
        now = (through[on] if not t else through[on] @ moves) * local[starts[on] + t][:, None]
        through[on] = now / now.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((2, len(starts), len(moves)))
    for i in range(1, len(starts)):
        if not first[i]:
            before[i] = before[i - 1] @ through[i - 1]
            before[i] /= before[i].sum()
    for i in range(len(starts) - 1, 0, -1):
        if not first[i]:
            after[i - 1] = through[i] @ after[i]
            after[i - 1] /= after[i - 1].sum()
    return before, after


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word; chain i holds ``lengths[i]`` words from ``starts[i]`` on.

    Long chains are worked on as pieces side by side; messages between the pieces make the
    result that of the whole chain.
    """
    moves = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    count = -(-lengths // _PIECE)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(starts, count) + place * _PIECE
    lengths = np.minimum(_PIECE, np.repeat(lengths, count) - place * _PIECE)
    first, long = place == 0, np.repeat(count, count) > 1
    before, after = np.ones((2, len(starts), len(moves)))
    if long.any():
        before[long], after[long] = _messages(local, starts[long], lengths[long], first[long], moves)

    order = np.argsort(-lengths, kind="stable")
    starts, lengths, first, before = starts[order], lengths[order], first[order], before[order]
    ahead, behind = np.empty_like(local), np.ones_like(local)
    behind[starts + lengths - 1] = after[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else []
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = (ahead[at - 1] @ moves if t else np.where(first[:, None], 1, before @ moves)) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        now = (behind[at] * local[at]) @ moves.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[tuple[str, str]], rounds: int = 25, chain: int = 16, seed: int = 7) -> Model:
    """A model from (text, language) rows.

    Training chains put pieces of two random texts side by side, so that the field sees
    words of different languages follow each other.
    """
    labels = sorted({language for _, language in texts})
    number = {label: k for k, label in enumerate(labels)}
    counts = [Counter() for _ in labels]
    pieces = []
    for text, language in texts:
        words = [w for w in text.split() if any(map(str.isalpha, w))]
        counts[number[language]].update(set(map(_letters, words)))
        pieces += [(words[i:i + chain // 2], number[language]) for i in range(0, len(words) - chain // 2 + 1, chain // 2)]
    lists = [frozenset(w for w, _ in c.most_common(200)) for c in counts]
    model = Model(labels, np.zeros((_FEATURES + len(labels), len(labels))), np.zeros((len(labels),) * 2), lists)
    if len(pieces) < 2 or len(labels) < 2:
        return model
    random = np.random.default_rng(seed)
    order = random.permutation(len(pieces))[:len(pieces) // 2 * 2]
    words = [w for i in order for w in pieces[i][0]]
    truth = np.repeat([pieces[i][1] for i in order], chain // 2)
    features = [model.features(_letters(w)) for w in words]
    rows, flat = np.repeat(np.arange(len(words)), [len(f) for f in features]), np.concatenate(features)
    starts = np.arange(0, len(words), chain)
    lengths = np.full(len(starts), chain)
    gold = np.eye(len(labels))[truth]
    inner = np.ones(len(words), bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    seen = np.zeros_like(model.weights)
    for _ in range(rounds):
        scores = model.emissions(features)
        found = forward_backward(scores, starts, lengths, model.transitions)
        miss = (gold - found)[rows]
        slope = np.stack([np.bincount(flat, miss[:, k], len(model.weights)) for k in range(len(labels))], axis=1)
        slope = slope / len(starts) - 1e-5 * model.weights
        seen += slope**2
        model.weights += 0.3 * slope / np.sqrt(seen + 1e-12)
        # How often labels follow each other in the texts, against what the model expects.
        expected = found[after - 1].T @ found[after]
        observed = gold[after - 1].T @ gold[after]
        model.transitions += 0.5 * np.log((observed + 1) / (expected + 1))
    return model


class _Labeller:
    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.labels)))
        self.lettered = np.zeros(0, bool)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the expected number of words in each label (words without letters do not count)."""
        if len(self.row) > _REMEMBERED_WORDS:
            self.forget()
        lines = [(i, line.split()) for i, text in enumerate(texts) for line in (text or "").splitlines()]
        words = [w for _, line in lines for w in line]
        totals = np.zeros((len(texts), len(self.model.labels)))
        if not words:
            return totals
        # Forms of a word that differ in case or punctuation only have the same letters, and so the same scores.
        place = {w: i for i, w in enumerate(set(words))}
        letters = [_letters(w) for w in place]
        if fresh := list({w for w in letters if w not in self.row}):
            scores, lettered = [self.scores], [self.lettered]
            self.row.update(zip(fresh, range(len(self.row), len(self.row) + len(fresh))))
            # A word's features take many times the memory of its scores.
            for i in range(0, len(fresh), _WORDS_AT_ONCE):
                features = [self.model.features(w) for w in fresh[i:i + _WORDS_AT_ONCE]]
                scores.append(self.model.emissions(features))
                lettered.append(np.array([bool(f) for f in features]))
            self.scores, self.lettered = np.concatenate(scores), np.concatenate(lettered)
        rows = np.fromiter(map(self.row.__getitem__, letters), np.int64, len(letters))
        at = rows[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]
        sizes = np.array([len(line) for _, line in lines])
        lengths = sizes[sizes > 0]
        starts = np.cumsum(lengths) - lengths
        found = forward_backward(self.scores[at], starts, lengths, self.model.transitions) * self.lettered[at][:, None]
        owner = np.repeat([i for i, _ in lines], sizes)
        for k in range(totals.shape[1]):
            totals[:, k] = np.bincount(owner, found[:, k], len(texts))
        return totals


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add lang_pred (string) and score (double, 0 to 1) to every document.

    The score is the share of words in the predicted language. A null text, or one without
    a letter, is ``und`` with score 0. Columns of these names are replaced; the others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = _Labeller(shared.value)
        for texts in batches:
            yield judge(labeller, texts)

    def judge(labeller: _Labeller, texts: pa.Array) -> pa.Array:
        labels = [*labeller.model.labels, UNDETERMINED]
        totals = np.concatenate([np.zeros((0, len(labels) - 1)), *map(labeller.shares, text_slices(texts))])
        totals = np.column_stack([totals, np.zeros(len(totals))])
        words = totals.sum(axis=1)
        best = np.where(words > 0, totals.argmax(axis=1), len(labels) - 1)
        score = np.minimum(1.0, totals.max(axis=1) / np.maximum(words, 1e-9))
        return pa.StructArray.from_arrays([pa.array([labels[i] for i in best], pa.string()), pa.array(score)],
                                          names=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*kept, judged(F.col(text)).alias("_judged")).select(*kept, "_judged.*")


def is_held_out(key: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2


def _excerpts(text: Column, pieces: int, length: int) -> Column:
    """``pieces`` runs of ``length`` words, spread evenly over the whole text; a short text stays whole."""
    words = F.split(text, r"\s+")
    spread = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)),
                         lambda i: F.slice(words, (i * (F.size(words) - length) / max(1, pieces - 1)).cast("int") + 1, F.lit(length)))
    return F.array_join(F.when(F.size(words) > pieces * length, F.flatten(spread)).otherwise(words), " ")


def fit(documents: DataFrame, sample: int = 200, pieces: int = 12, piece_words: int = 8, key: str = "doc_id",
        text: str = "text", label: str = "lang") -> Model:
    """Train on at most ``sample`` documents of each language that are not held out.

    The sample is random but fixed: the documents of smallest key hash. From each, ``pieces``
    runs of ``piece_words`` words are drawn, from its beginning to its end. Prediction reads
    whole texts.
    """
    rows = (documents.where(F.col(text).isNotNull() & F.col(label).isNotNull() & F.col(key).isNotNull()
                            & ~is_held_out(F.col(key)))
            .select(F.xxhash64(key).alias("turn"), F.col(text).alias("text"), F.col(label).alias("label"))
            .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("turn", "text")))
            .where(F.col("place") <= sample)
            .select("turn", "label", _excerpts(F.col("text"), pieces, piece_words).alias("text"))
            .orderBy("turn", "label", "text").collect())
    return train([(r["text"], r["label"]) for r in rows])
