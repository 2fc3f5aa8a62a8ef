"""Token counts of documents without tokenizing them: each distinct pre-token is tokenized
once, and a document's count is the sum over its pre-token frequencies."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pulsemetrics.llm.batches import stored, with_batch_columns
from pulsemetrics.llm.pieces import as_characters, split_pieces

#: Size of the table of frequent pre-tokens that every task holds, and of the sample of
#: documents that it is drawn from. They decide where a pre-token is joined, not the counts.
FREQUENT_PIECES = 200_000
SAMPLED_DOCS = 20_000


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, re.Pattern | None]:
    """The tokenizer, and the pattern of special strings that it cuts out of texts."""
    tokenizer = Tokenizer.from_str(definition)
    added = [*tokenizer.get_added_tokens_decoder().values()]
    if tokenizer.normalizer is not None or "ByteLevel" not in repr(tokenizer.pre_tokenizer):
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    if any(t.lstrip or t.rstrip or t.single_word for t in added):
        raise ValueError("special strings that depend on the text around them are not supported")
    strings = sorted((re.escape(t.content) for t in added), key=len, reverse=True)
    return tokenizer, re.compile("|".join(strings)) if strings else None


def _frequencies(text: str, special: re.Pattern | None) -> tuple[Counter, int]:
    """How often each pre-token occurs in ``text``, and the number of special strings."""
    parts = special.split(text) if special else [text]
    pieces = Counter(split_pieces(parts[0]))
    for part in parts[1:]:
        pieces.update(split_pieces(part))
    return pieces, len(parts) - 1


def _count_tokens(pieces: DataFrame, definition: str) -> DataFrame:
    """``pieces`` with n_tokens, the number of tokens of each piece."""

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        model = _tokenizer(definition)[0].model
        texts = batch.column("piece").to_pylist()
        return [pa.array([len(model.tokenize(as_characters(t.encode()))) for t in texts], pa.int64())]

    return with_batch_columns(pieces, count, [T.StructField("n_tokens", T.LongType())])


def frequent_pieces(texts: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the pre-tokens found in most documents of a bounded sample."""
    share = min(1.0, SAMPLED_DOCS / max(1, texts.count()))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = _tokenizer(definition)[1]
        for batch in batches:
            found = Counter(
                p for t in batch.column("text").to_pylist() for p in _frequencies(t, special)[0]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                names=["piece", "n_docs"],
            )

    top = (
        texts.sample(share, seed=7)
        .mapInArrow(distinct, "piece string, n_docs long")
        .groupBy("piece")
        .agg(F.sum("n_docs").alias("n_docs"))
        .orderBy(F.desc("n_docs"), "piece")
        .limit(FREQUENT_PIECES)
        .select("piece")
    )
    return {r["piece"]: r["n_tokens"] for r in _count_tokens(top, definition).collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer. Counts are those
    of encoding the whole text without begin or end tokens; special strings in the text count
    as one token. A null text counts as empty. Rows that share a doc_id are counted apart.

    Frequent pre-tokens are looked up in a table of bounded size while a document is split.
    The others are kept as frequencies, tokenized once for all documents, and joined.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    table = spark.sparkContext.broadcast(frequent_pieces(texts.select("text"), definition))

    def split(batch: pa.RecordBatch) -> list[pa.Array]:
        special, known = _tokenizer(definition)[1], table.value
        sums, rare = [], []
        for text in batch.column("text").to_pylist():
            pieces, total = _frequencies(text, special)
            rest = []
            for piece, n in pieces.items():
                if (tokens := known.get(piece)) is None:
                    rest.append({"piece": piece, "n": n})
                else:
                    total += n * tokens
            sums.append(total)
            rare.append(rest)
        pair = pa.struct([("piece", pa.string()), ("n", pa.int64())])
        return [pa.array(sums, pa.int64()), pa.array(rare, pa.list_(pair))]

    fields = [
        T.StructField("known", T.LongType()),
        T.StructField("rare", T.ArrayType(T.StructType().add("piece", "string").add("n", "long"))),
    ]
    split_docs = stored(
        with_batch_columns(texts.withColumn("n_bytes", F.octet_length("text").cast("long")), split, fields)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id()),
        "token_counts",
    )
    rare = split_docs.select("row", F.inline("rare"))
    sums = (
        rare.join(_count_tokens(rare.select("piece").distinct(), definition), "piece")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("n_tokens")).alias("joined"))
    )
    n_tokens = F.col("known") + F.coalesce("joined", F.lit(0))
    return split_docs.join(sums, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )
