"""Language of each word in texts that may switch between languages, by a linear-chain
conditional random field, and the main language of each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.llm.batches import with_batch_columns
from pulsemetrics.llm.words import BASE, Words, mix, words_of

#: The field is fitted on at most so many documents of at most so many characters.
TRAINING_DOCS, TRAINING_CHARS = 2_000, 20_000
#: Weights are shared by features whose hashes agree in this many values.
FEATURE_VALUES = 1 << 17
#: Training sequences: words in each, sequences in a step, steps; words between two switches.
SEQUENCE_WORDS, SEQUENCES, STEPS, SWITCH_WORDS = 40, 400, 60, 15


def _feature(kind: int, value: np.ndarray) -> np.ndarray:
    return (mix(value.astype(np.uint64) + np.uint64(int(BASE) * (kind + 1) % 2**64)) % np.uint64(FEATURE_VALUES)).astype(np.int64)


@dataclass
class _Features:
    """Feature numbers: one per character for n-grams, with the first of each word, and a row
    per word for affixes and lexicon."""

    grams: np.ndarray
    firsts: np.ndarray
    others: np.ndarray


def _features(words: Words, lexicon: np.ndarray, owner: np.ndarray) -> _Features:
    """Trigrams around each character, prefix and suffix of three, and the language in whose
    lexicon the word is."""
    codes = np.frombuffer(words.joined.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(codes) != len(words.joined):  # lower case of a few letters is longer
        codes = np.frombuffer(words.joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.concatenate([[0, 0], codes, [0, 0, 0]]).astype(np.uint64)
    sizes = words.ends - words.starts
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(words.starts - firsts, sizes) + 2
    shift = np.uint64(21)
    left = np.where(at == np.repeat(words.starts + 2, sizes), 0, codes[at - 1])
    right = np.where(at == np.repeat(words.ends + 1, sizes), 0, codes[at + 1])
    grams = _feature(0, (left << shift << shift) | (codes[at] << shift) | right)
    head, tail = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
    for k in range(3):
        inside = k < sizes
        head = (head << shift) | np.where(inside, codes[words.starts + 2 + k], 0)
        tail = (tail << shift) | np.where(inside, codes[np.maximum(words.ends + 1 - k, 0)], 0)
    known = np.zeros(len(sizes), np.int64)
    if len(lexicon):
        spot = np.minimum(np.searchsorted(lexicon, words.hashes), len(lexicon) - 1)
        known = np.where(lexicon[spot] == words.hashes, owner[spot] + 1, 0)
    return _Features(grams, firsts, np.column_stack([_feature(1, head), _feature(2, tail), _feature(3, known)]))


def _emissions(features: _Features, weights: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    if not len(features.firsts):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features.grams], features.firsts) + weights[features.others].sum(axis=1)


@dataclass
class _States:
    """For each word and language: the weight of all paths up to the word, and of all after it."""

    ahead: np.ndarray
    after: np.ndarray
    factor: np.ndarray

    @property
    def posteriors(self) -> np.ndarray:
        """Probability of each language at each word."""
        both = self.ahead * self.after
        return both / both.sum(axis=1, keepdims=True)

    def expected_moves(self, moves: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """How often each language is expected to follow each, over the moves into words ``inner``."""
        arriving = self.factor[inner] * self.after[inner]
        total = ((self.ahead[inner - 1] @ moves) * arriving).sum(axis=1, keepdims=True)
        return moves * (self.ahead[inner - 1].T @ (arriving / total))


def _states(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> _States:
    """The forward-backward algorithm.

    ``moves`` has the factors of the transitions, and ``first`` tells which words begin a text.
    At those the past doesn't matter, so all texts form one chain. It is cut into pieces that
    are worked on side by side: once to learn how each piece passes its past on, then, from
    the true past of each, for the states.
    """
    n, size = scores.shape
    if not n:
        return _States(scores, scores, scores)
    width = int(np.ceil(np.sqrt(n)))
    rows = -(-n // width)
    factor = np.ones((rows * width, size))
    factor[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    starts = np.ones(rows * width, bool)
    starts[:n] = first

    def sweep(factors: np.ndarray, begins: np.ndarray, backwards: bool) -> np.ndarray:
        """The state after each step of a chain that starts evenly."""
        factors, begins = factors.reshape(rows, width, 1, size), begins.reshape(rows, width, 1, 1)

        def passed(state: np.ndarray, t: int) -> np.ndarray:
            if backwards:
                state = state * factors[:, t]
            state = np.where(begins[:, t], state.sum(axis=2, keepdims=True), state @ (moves.T if backwards else moves))
            if not backwards:
                state = state * factors[:, t]
            return state / state.sum(axis=(1, 2), keepdims=True)

        whole = np.broadcast_to(np.eye(size), (rows, size, size))
        for t in range(width):
            whole = passed(whole, t)
        begin = np.full((rows, 1, size), 1 / size)
        for r in range(1, rows):
            begin[r] = begin[r - 1] @ whole[r - 1]
            begin[r] /= begin[r].sum()
        out = np.empty((rows, width, size))
        for t in range(width):
            begin = passed(begin, t)
            out[:, t] = begin[:, 0]
        return out.reshape(rows * width, size)

    ahead = sweep(factor, starts, False)
    # Backwards, a step leads from the state after a word to the state before it.
    back = sweep(factor[::-1], starts[::-1], True)[::-1]
    after = np.concatenate([back[1:], np.full((1, size), 1 / size)])
    return _States(ahead[:n], after[:n], factor[:n])


@dataclass
class LanguageField:
    """A fitted field: languages, feature weights, transition scores and the lexicon."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    owner: np.ndarray

    def word_posteriors(self, words: Words) -> np.ndarray:
        first = np.zeros(len(words.hashes), bool)
        first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        scores = _emissions(_features(words, self.lexicon, self.owner), self.weights)
        return _states(scores, np.exp(self.moves), first).posteriors


def _lexicon(hashes: np.ndarray, label: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words seen at least five times, nine of ten times in one language, with that language."""
    word, at = np.unique(hashes, return_inverse=True)
    counts = np.column_stack([np.bincount(at, label == k, len(word)) for k in range(size)])
    total = counts.sum(axis=1)
    keep = (total >= 5) & (counts.max(axis=1) >= 0.9 * total)
    return word[keep], counts[keep].argmax(axis=1)


def _training_rows(docs: DataFrame) -> list[Row]:
    """About TRAINING_DOCS different texts of ``docs`` (text, lang), from all languages.

    Languages get equal numbers, and what a rare one can't fill goes to the others. Within a
    language the hash of the text decides, so the place in the table doesn't matter.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()
    left, quotas = TRAINING_DOCS, []
    for i, r in enumerate(sorted(counts, key=lambda r: r["n"])):
        quota = max(1, left // (len(counts) - i))
        left -= min(quota, r["n"])
        # Somewhat more are drawn than wanted, as the draw varies.
        quotas.append((r["lang"], quota, (1.2 * quota + 20) / r["n"]))
    if not quotas:
        return []
    shares = docs.sparkSession.createDataFrame(quotas, "lang string, quota long, share double")
    drawn = hashed.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(1 << 40)) < F.col("share") * (1 << 40))
    # Of a long text, a run from a place that follows from its hash.
    begin = 1 + F.pmod(F.xxhash64("hash"), F.greatest(F.lit(1), F.char_length("text") - TRAINING_CHARS + 1))
    drawn = drawn.withColumn("text", F.substring("text", begin.cast("int"), F.lit(TRAINING_CHARS)))
    drawn = drawn.groupBy("lang", "quota", "hash").agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 40)), "hash"))
    rows = drawn.withColumn("place", place).where("place <= quota").select("lang", "place", "text").collect()
    return sorted(rows, key=lambda r: (r["lang"], r["place"]))


def fit_field(docs: DataFrame) -> LanguageField:
    """Learns from ``docs`` (text, lang), a bounded sample of which goes to the driver.

    Documents give the language of all their words. Training sequences are spliced from runs
    of words of different documents, so that transitions learn how texts switch. Rows without
    text or lang teach nothing.
    """
    rows = _training_rows(docs.where("text is not null and lang is not null").select("text", "lang"))
    languages = sorted({r["lang"] for r in rows})
    size = max(1, len(languages))
    field = LanguageField(
        languages, np.zeros((FEATURE_VALUES, size)), np.zeros((size, size)), np.empty(0, np.uint64), np.empty(0, np.int64)
    )
    if len(languages) < 2:
        return field
    chunks = [*words_of([r["text"] for r in rows])]
    of_doc = np.array([languages.index(r["lang"]) for r in rows])
    label = np.concatenate([of_doc[w.first + w.text_of] for w in chunks])
    if not len(label):
        return field
    field.lexicon, field.owner = _lexicon(np.concatenate([w.hashes for w in chunks]), label, size)
    parts = [_features(w, field.lexicon, field.owner) for w in chunks]
    grams = np.concatenate([p.grams for p in parts])
    firsts = np.concatenate([p.firsts + shift for p, shift in zip(parts, np.cumsum([0, *(len(p.grams) for p in parts)]))])
    others = np.concatenate([p.others for p in parts])
    lengths = np.diff(np.r_[firsts, len(grams)])

    random = np.random.default_rng(5)
    by_label = [np.flatnonzero(label == k) for k in range(size)]
    squares, move_squares = np.full_like(field.weights, 1e-8), np.full_like(field.moves, 1e-8)
    first = np.arange(SEQUENCES * SEQUENCE_WORDS) % SEQUENCE_WORDS == 0
    for _ in range(STEPS):
        # Runs of words: a new language and place at every switch.
        switch = first | (random.random(len(first)) < 1 / SWITCH_WORDS)
        run = np.cumsum(switch) - 1
        present = [k for k in range(size) if len(by_label[k])]
        begin = np.array([random.choice(by_label[k]) for k in random.choice(present, run[-1] + 1)])
        word = np.minimum(begin[run] + np.arange(len(run)) - np.flatnonzero(switch)[run], len(label) - 1)
        truth = np.eye(size)[label[word]]
        n = lengths[word]
        starts = np.cumsum(n) - n
        spots = np.arange(n.sum()) + np.repeat(firsts[word] - starts, n)
        batch = _Features(grams[spots], starts, others[word])
        scores = _emissions(batch, field.weights)
        states = _states(scores, np.exp(field.moves), first)
        error = truth - states.posteriors
        flat = np.concatenate([batch.grams, batch.others.ravel()])
        push = np.concatenate([np.repeat(error, n, axis=0), np.repeat(error, 3, axis=0)])
        used, at = np.unique(flat, return_inverse=True)
        slope = np.column_stack([np.bincount(at, push[:, k]) for k in range(size)]) / SEQUENCES
        squares[used] += slope**2
        field.weights[used] += 0.2 * slope / np.sqrt(squares[used])
        inner = np.flatnonzero(~first)
        slope = (truth[inner - 1].T @ truth[inner] - states.expected_moves(np.exp(field.moves), inner)) / SEQUENCES
        move_squares += slope**2
        field.moves += 0.1 * slope / np.sqrt(move_squares)
    return field


def label_documents(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``docs`` with lang_pred, the language of most words, and score, its share of the words.

    Both sum the words' probabilities. lang_pred is und, with score 0, if the text is null or
    has no letter, or if the field has learned no language. Other columns pass through;
    columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        names, scores = [], []
        for words in words_of([t or "" for t in batch.column("text").to_pylist()]):
            p = model.word_posteriors(words)
            sums = np.column_stack([np.bincount(words.text_of, c, words.last - words.first) for c in p.T])
            best, total = sums.argmax(axis=1), sums.sum(axis=1)
            for k, n, top in zip(best, total, sums.max(axis=1)):
                names.append(model.languages[k] if n and model.languages else "und")
                scores.append(min(1.0, top / n) if n and model.languages else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    labelled = with_batch_columns(docs, compute, fields)
    return labelled.withColumns(
        {"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise("und"), "score": F.when(has_letter, F.col("score")).otherwise(0.0)}
    )
