"""Toxicity categories by a chain of linear classifiers over the words of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.llm.batches import with_batch_columns
from pulsemetrics.llm.words import mix, words_of
from pulsemetrics.session import materialize

#: Labelled documents that the chain is fitted on, at most; features, at most.
TRAINING_DOCS = 10_000
FEATURES = 200
#: Least association (G squared) of a word with a category that makes it a feature.
MIN_ASSOCIATION = 30.0
FOLDS = 5


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, by Newton's method; bias last."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1]) if start is None else start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-9)) @ x + np.diag(ridge), slope)
        w -= step * min(1, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-3:
            break
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -40, 40)))


@dataclass
class Chain:
    """Weights of each category in turn, over word features and the earlier probabilities."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]
    threshold: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.column_stack([x, _predict(x, w)])
        return x[:, len(self.features) :]


def _presence(texts: list[str], features: np.ndarray) -> Iterator[np.ndarray]:
    """Which features (sorted word hashes) each text has, as 0 and 1, some texts at a time."""
    for words in words_of(texts):
        at = np.minimum(np.searchsorted(features, words.hashes), max(0, len(features) - 1))
        x = np.zeros((words.last - words.first, len(features)))
        if len(features):
            found = features[at] == words.hashes
            x[words.text_of[found], at[found]] = 1
        yield x


def _characteristic_words(labelled: DataFrame, categories: list[str]) -> np.ndarray:
    """Hashes of the words that are most associated with a category, sorted."""
    sums = [f"in_{i}" for i in range(len(categories))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in categories])
            for words in words_of(batch.column("text").to_pylist()):
                once = np.unique(words.hashes ^ mix(words.text_of.astype(np.uint64)), return_index=True)[1]
                word, at = np.unique(words.hashes[once], return_inverse=True)
                inside = y[words.first + words.text_of[once]]
                columns = [word.view(np.int64), np.bincount(at), *(np.bincount(at, k) for k in inside.T)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["word", "n", *sums])

    total = labelled.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    words = labelled.mapInArrow(count, ", ".join(f"{c} long" for c in ["word", "n", *sums]))
    words = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ["n", *sums]))

    def part(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    scores = [F.lit(0.0)]
    for c, inside in zip(categories, sums):
        share = (total[c] or 0) / max(1, total["n"])
        if 0 < share < 1:
            hit, missed = F.col(inside), F.col("n") - F.col(inside)
            association = part(hit, F.col("n") * share) + part(missed, F.col("n") * (1 - share))
            scores.append(F.when(hit > F.col("n") * share, association).otherwise(0.0))
    best = words.withColumn("score", F.greatest(*scores, F.lit(0.0))).where(F.col("score") >= MIN_ASSOCIATION)
    rows = best.orderBy(F.desc("score"), "word").limit(FEATURES).select("word").collect()
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fits the chain on at most TRAINING_DOCS labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and a 0/1 column per category, in the order of the chain; the last
    one is the overall verdict. Later categories learn from out-of-fold probabilities of the
    earlier ones, so they see them as wrong as they are on new documents. Without labels, or
    if all are alike, the probabilities don't depend on the text; without positive ones, no
    document is toxic.
    """
    drawn = labels.where("doc_id is not null").dropna(subset=categories).select("doc_id", *categories)
    drawn = materialize(drawn.orderBy(F.xxhash64("doc_id"), *categories).limit(TRAINING_DOCS))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(drawn), "doc_id")
    features = _characteristic_words(labelled, categories)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for x in _presence(batch.column("text").to_pylist(), features) for f in map(np.flatnonzero, x)]
            names = ["doc_id", *categories]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(found, pa.list_(pa.int64()))], names=[*names, "found"]
            )

    schema = T.StructType([*labelled.drop("text").schema.fields, T.StructField("found", T.ArrayType(T.LongType()))])
    sample = sorted(labelled.mapInArrow(rows, schema).collect())
    x = np.zeros((len(sample), len(features)))
    for i, row in enumerate(sample):
        x[i, row["found"]] = 1
    y = np.array([[r[c] for c in categories] for r in sample], float).reshape(len(sample), len(categories))
    fold = np.arange(len(sample)) % FOLDS
    weights, known = [], x
    for k in range(len(categories)):
        weights.append(_fit(known, y[:, k]))
        held_out = np.zeros(len(sample))
        for f in range(FOLDS):
            held_out[fold == f] = _predict(known[fold == f], _fit(known[fold != f], y[fold != f, k], weights[k]))
        known = np.column_stack([known, held_out])
    return Chain(categories, features, weights, _best_threshold(known[:, -1], y[:, -1]))


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on verdicts have the best F1 score; without positives, no
    document gets a verdict."""
    if not y.any():
        return np.inf
    levels = np.unique(p)
    order = np.sort(p), np.sort(p[y == 1])
    said, right = (len(o) - np.searchsorted(o, levels) for o in order)
    best = np.argmax(2 * right / (said + y.sum()))
    return float((levels[best] + (levels[best - 1] if best else levels[best])) / 2)


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with <category>_probability for each category, and toxic, the verdict.

    A null or empty text has no features and is judged by the bias alone. Other columns pass
    through; columns with the new names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [chain.probabilities(x) for x in _presence(texts, chain.features)]
        p = np.concatenate([*found, np.empty((0, len(chain.categories)))])
        return [*(pa.array(np.ascontiguousarray(c)) for c in p.T), pa.array(p[:, -1] >= chain.threshold)]

    names = [T.StructField(f"{c}_probability", T.DoubleType()) for c in chain.categories]
    return with_batch_columns(docs, compute, [*names, T.StructField("toxic", T.BooleanType())])


#: Words that tell the categories of documents labelled toxic apart.
CATEGORY_WORDS = {
    "insult": ["clown", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "pathetic", "scum", "trash", "worthless"],
}


def category_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, insult, contempt, abuse) from ``labels`` (doc_id, toxic).

    A document labelled toxic also has each category of which it holds a word; abuse is the
    label itself. Rows without a label are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    positive = F.broadcast(known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS).select("doc_id"))
    words = docs.join(positive, "doc_id").groupBy("doc_id").agg(
        *(F.max(F.col("text").rlike(rf"(?i)\b({'|'.join(v)})\b")).cast("int").alias(k) for k, v in CATEGORY_WORDS.items())
    )
    return known.join(words, "doc_id", "left").select(
        "doc_id", *(F.coalesce(k, F.lit(0)).alias(k) for k in CATEGORY_WORDS), F.col("toxic").cast("int").alias("abuse")
    )
