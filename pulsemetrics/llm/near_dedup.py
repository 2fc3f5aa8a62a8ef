"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.llm.batches import stored, with_batch_columns
from pulsemetrics.llm.components import components
from pulsemetrics.llm.words import BASE, mix, shingles, words_of
from pulsemetrics.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Documents meet if all rows of a band agree. At a similarity of 0.8, one pair in 20,000
#: meets in no band.
BANDS, ROWS = 25, 5
#: Up to this size a bucket is compared in full; in larger ones, so many members at a time
#: are compared with all others.
SMALL_BUCKET, LEADERS = 16, 8
#: A sketch holds this many parts of a text's shingles. Pairs whose sketches agree in a smaller
#: share of parts aren't read: at a similarity of 0.8, the limit is over 4 standard deviations away.
PARTS, MIN_AGREEMENT = 1024, 0.76
#: In texts of few parts, one that covers another weighs much: up to so many, some are granted.
FEW_PARTS, GRANTED = 16, 2
#: Shingles are ordered by how often their hash modulo this number occurs.
COUNTED_VALUES = 1 << 20
#: Ids of candidates are broadcast up to this number (16 bytes each), else joined by shuffle.
BROADCAST_IDS = 2_000_000


def _waits(seed: np.ndarray, step: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Exponential waiting times that depend on the element and the step alone."""
    bits = mix(seed + BASE * (2 * step + 1).astype(np.uint64)) >> np.uint64(11)
    return -np.log((bits + 0.5) / 2.0**53) / rate


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """For each text ``size`` of its elements, so that two texts agree in a place with their
    probability Jaccard similarity. Texts without elements have zeros.

    Every element arrives in a Poisson process at the rate of its weight, each time at a
    random place, and a place keeps its first arrival. Arrivals are drawn up to a time by
    which most texts have filled all places; only the other texts go on.
    """
    total = np.bincount(text, weight, n_texts)
    until = size * (np.log(size) + 1) / np.where(total > 0, total, 1)
    first = np.full(n_texts * size, np.inf)
    owner = np.zeros(n_texts * size, np.uint64)
    step = np.zeros(len(text), np.int64)
    time = _waits(element, step, weight)
    while len(text):
        live = np.flatnonzero(time <= until[text])
        while len(live):
            draw = mix(element[live] ^ mix(BASE * (2 * step[live] + 2).astype(np.uint64)))
            place = text[live] * size + (draw % np.uint64(size)).astype(np.int64)
            np.minimum.at(first, place, time[live])
            won = first[place] == time[live]
            owner[place[won]] = element[live[won]]
            step[live] += 1
            time[live] += _waits(element[live], step[live], weight[live])
            live = live[time[live] <= until[text[live]]]
        open_texts = np.isinf(first.reshape(n_texts, size)).any(axis=1)
        until[open_texts] *= 1.5
        rest = open_texts[text]
        text, element, weight, step, time = (x[rest] for x in (text, element, weight, step, time))
    return owner.reshape(n_texts, size)


def _weighted(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles with the weight 1 + ln(occurrences)."""
    order = np.argsort(shingle ^ mix(text.astype(np.uint64)))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])][: len(text)])
    counts = np.diff(np.r_[new, len(text)])
    return text[new], shingle[new], 1 + np.log(counts)


def sketches(text: np.ndarray, element: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text PARTS / 16 numbers from which ``_may_be_similar`` estimates a similarity.

    A text's elements are dealt over the parts by their hash. Of each part's smallest element
    three bits are kept, and a fourth bit tells that there is one. Each run of four numbers
    holds these bits for 64 parts.
    """
    none = np.uint64(2**64 - 1)
    least = np.full(n_texts * PARTS, none)
    part = (element % np.uint64(PARTS)).astype(np.int64)
    np.minimum.at(least, text * PARTS + part, element // np.uint64(PARTS))
    least = least.reshape(n_texts, PARTS // 64, 1, 64)
    bits = [(least >> np.uint64(k)) & np.uint64(1) for k in range(3)]
    packed = np.packbits(np.concatenate([*bits, least != none], axis=2).astype(bool), axis=3, bitorder="little")
    return packed.view(np.int64).reshape(n_texts, PARTS // 16)


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two sketches agree in a share of MIN_AGREEMENT of the parts that either has."""
    agree, parts = [], []
    for i in range(0, PARTS // 16, 4):
        differ = " | ".join(f"({a}[{i + k}] ^ {b}[{i + k}])" for k in range(3))
        agree.append(f"bit_count({a}[{i + 3}] & {b}[{i + 3}] & ~({differ}))")
        parts.append(f"bit_count({a}[{i + 3}] | {b}[{i + 3}])")
    agree, parts = F.expr(" + ".join(agree)), F.expr(" + ".join(parts))
    granted = F.when(parts <= FEW_PARTS, GRANTED).otherwise(0)
    return agree + granted >= MIN_AGREEMENT * (parts + granted)


def band_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with two columns in place of text: ``bands``, a hash of each band of the text's
    signature, and ``sketch``.

    A text without words has no bands.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, filled, packed = [], [], [np.empty((0, PARTS // 16), np.int64)]
        for words in words_of(batch.column("text").to_pylist()):
            n = words.last - words.first
            text, element, weight = _weighted(*shingles(words, SHINGLE_WORDS))
            rows = signatures(text, element, weight, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(ROWS):
                key = mix(key * BASE + rows[:, :, k])
            keys.append(key.view(np.int64))
            filled.append(np.diff(words.bounds) > 0)
            packed.append(sketches(text, element, n))
        filled = np.concatenate([*filled, np.empty(0, bool)])
        flat = np.concatenate([*keys, np.empty((0, BANDS), np.int64)])[filled].ravel()
        starts = np.concatenate([[0], np.cumsum(filled) * BANDS]).astype(np.int32)
        packed = np.concatenate(packed)
        sketch_starts = np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1]
        return [
            pa.ListArray.from_arrays(starts, pa.array(flat)),
            pa.ListArray.from_arrays(sketch_starts, pa.array(packed.ravel())),
        ]

    fields = [T.StructField(name, T.ArrayType(T.LongType())) for name in ("bands", "sketch")]
    return with_batch_columns(docs, compute, fields, drop=["text"])


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose texts are at least MIN_SIMILARITY alike."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "doc_id", "left_semi")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        columns = [batch.column(c).to_pylist() for c in ("text_a", "text_b")]
        found = []
        for i in range(0, len(columns[0]), 100):
            sets = []
            for texts in (c[i : i + 100] for c in columns):
                groups = []
                for words in words_of(texts):
                    text, shingle = shingles(words, SHINGLE_WORDS)
                    groups += np.split(shingle, np.searchsorted(text, np.arange(1, words.last - words.first)))
                sets.append([np.unique(g) for g in groups])
            for x, y in zip(*sets):
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(common >= MIN_SIMILARITY * (len(x) + len(y) - common))
        return [pa.array(found, pa.bool_())]

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    judged = with_batch_columns(both, compute, [T.StructField("similar", T.BooleanType())], drop=["text_a", "text_b"])
    return judged.where("similar").drop("similar")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """(key, node, size, leader) for buckets of several members; leader is the smallest."""
    members = nodes.select(F.explode("bands").alias("key"), "node")
    buckets = members.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("leader"))
    return members.join(buckets.where("size > 1"), "key")


def _mixed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several classes, with their root."""
    known = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    buckets = known.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    return known.join(buckets.where("lo < hi").select("key"), "key")


def _distinct_shingles(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of texts in each chunk, and their distinct shingles with each one's text."""
    for words in words_of(texts):
        text, shingle, _ = _weighted(*shingles(words, SHINGLE_WORDS))
        yield words.last - words.first, text, shingle


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many distinct shingles of the texts fall on each hash modulo COUNTED_VALUES."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTED_VALUES, np.int64)
        for batch in batches:
            for _, _, shingle in _distinct_shingles(batch.column("text").to_pylist()):
                np.add.at(counts, (shingle % np.uint64(COUNTED_VALUES)).astype(np.int64), 1)
        value = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(counts[value])], names=["value", "n"])

    sums = texts.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTED_VALUES, np.int64)
    counts[sums["value"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """(node, n, key, short) for the rarest shingles (key) of each text of n shingles.

    Two similar texts have a key in common that is ``short`` in the one with fewer shingles.
    That follows from their common shingles, at least MIN_SIMILARITY of the larger text and
    2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) of the smaller one: before the first of them, in
    any order of all shingles, each text has only what it doesn't share. With rare shingles
    first, texts that share no more than a common passage rarely meet.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, shorts, keys, kept = [], [], [], []
        for n_texts, text, shingle in _distinct_shingles(batch.column("text").to_pylist()):
            often = shared.value[(shingle % np.uint64(COUNTED_VALUES)).astype(np.int64)]
            order = np.lexsort((shingle, often, text))
            text, shingle = text[order], shingle[order]
            n = np.bincount(text, minlength=n_texts)
            long = n - np.ceil(MIN_SIMILARITY * n - 1e-6).astype(np.int64) + 1
            short = n - np.ceil(2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) * n - 1e-6).astype(np.int64) + 1
            keep = np.arange(len(text)) - (np.cumsum(n) - n)[text] < long[text]
            sizes.append(n)
            shorts.append(short)
            keys.append(shingle[keep].view(np.int64))
            kept.append(np.bincount(text[keep], minlength=n_texts))
        none = np.empty(0, np.int64)
        starts = np.concatenate([[0], np.cumsum(np.concatenate([*kept, none]))]).astype(np.int32)
        return [
            pa.array(np.concatenate([*sizes, none])),
            pa.array(np.concatenate([*shorts, none])),
            pa.ListArray.from_arrays(starts, pa.array(np.concatenate([*keys, none]))),
        ]

    fields = [T.StructField("n", T.LongType()), T.StructField("n_short", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))]
    rare = with_batch_columns(texts, compute, fields, drop=["text"])
    return rare.select("node", "n", "n_short", F.posexplode("keys").alias("at", "key")).select(
        "node", "n", "key", (F.col("at") < F.col("n_short")).alias("short")
    )


def _missing_links(ids: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b) for all similar documents of different classes among ``ids`` (node)."""
    texts = docs.withColumnRenamed("doc_id", "node").join(ids, "node", "left_semi")
    rare = stored(_rare_shingles(texts), "near_dedup")
    known = rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    keys = known.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.max("short").alias("any_short"))
    met = known.join(keys.where("lo < hi and any_short").select("key"), "key").join(nodes.select("node", "sketch"), "node")
    met = stored(met, "near_dedup")
    shorter = met.where("short").select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "root", "sketch")))
    pairs = (
        shorter.join(met, "key")
        .where((F.col("root") != F.col("other_root")) & F.col("other_n").between(MIN_SIMILARITY * F.col("n") - 1e-6, F.col("n")))
        .where(_may_be_similar("sketch", "other_sketch"))
        .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
    )
    return _similar(stored(pairs.distinct(), "near_dedup"), docs)


def similar_classes(nodes: DataFrame, docs: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root): the classes that links between similar documents make.

    ``nodes`` has a node, its bands and sketch; ``docs`` has each node's text; ``links`` has pairs of
    nodes that belong together anyway. First, all members of a bucket are compared with its
    smallest. Where that leaves several classes in a bucket, small buckets are compared in
    full across classes. In large ones some members drawn at random are compared with all
    others of other classes, each time with new draws, until no large bucket gains a link.
    That joins groups of copies by few comparisons. What is then left in large buckets of
    several classes is compared wherever two documents share a rare shingle, which all similar
    ones do. Texts are read only for pairs whose sketches agree.
    """
    members = stored(_bucket_members(nodes), "near_dedup")
    pairs = members.where("node > leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    found = _similar(stored(pairs.distinct(), "near_dedup"), docs)
    roots = components(found.union(links))
    is_large = F.col("size") > SMALL_BUCKET
    mixed = stored(_mixed(members, roots).join(nodes.select("node", "sketch"), "node"), "near_dedup")
    for step in itertools.count(1):
        drawn = F.pmod(F.xxhash64("key", "node", F.lit(step)), "size") < LEADERS
        leaders = mixed.where(F.when(is_large, drawn).otherwise(F.lit(True)))
        pairs = (
            leaders.select("key", F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("sketch").alias("other_sketch"))
            .join(mixed, "key")
            .where((F.col("root") != F.col("other_root")) & _may_be_similar("sketch", "other_sketch"))
            .groupBy(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))
            .agg(F.max(is_large).alias("in_large"))
        )
        pairs = stored(pairs, "near_dedup")
        if pairs.isEmpty():
            break
        found = stored(_similar(pairs, docs), "near_dedup")
        gained = found.agg(F.count("*").alias("links"), F.max("in_large").alias("in_large")).first()
        if gained["links"]:
            roots = components(roots.union(found.select("a", "b")))
        # Small buckets have been compared in full.
        mixed = stored(_mixed(mixed.where(is_large).drop("root"), roots), "near_dedup")
        if not gained["in_large"]:
            break
    rest = stored(mixed.where(is_large).select("node").distinct(), "near_dedup")
    if rest.isEmpty():
        return roots
    return components(roots.union(_missing_links(rest, roots, nodes, docs)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) per row of ``docs``: class_id is the smallest doc_id of its class.

    Documents belong together if a chain of links joins them. Two documents are linked if
    their texts are equal or their sets of five-word shingles have a Jaccard similarity of at
    least 0.8. Case and signs between words don't matter. Texts without words are linked only
    to equal ones; a null text counts as empty. Rows that share a doc_id count as one
    document, and a row without a doc_id has no class.

    Copies are reduced to one document before any comparison.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    digests = [F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")]
    hashed = stored(band_keys(texts.select("*", *digests)), "near_dedup")
    # Written, so that Spark can split the join below where one text has very many copies.
    nodes = stored(
        hashed.groupBy("x", "y").agg(
            F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "near_dedup",
    )
    copies = stored(hashed.drop("bands", "sketch").join(nodes.select("x", "y", "node"), ["x", "y"]).select("doc_id", "node"), "near_dedup")
    # A doc_id with several texts links the nodes of all of them.
    several = copies.groupBy("doc_id").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    links = copies.join(several, "doc_id").where("node > least").select("node", "least")
    roots = similar_classes(nodes.select("node", "bands", "sketch"), texts, links)
    classes = (
        copies.join(roots, "node", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "node")).alias("class_id"))
    )
    return docs.select("doc_id").join(classes, "doc_id", "left")
