"""Removal of lines that many documents share: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STRIPPED = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(STRIPPED))
    # lower() is fast but also changes letters beyond A-Z, which only longer encodings hold.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower())
    )


def _digest(line: Column) -> Column:
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _is_long(line: Column, min_chars: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(STRIPPED))) >= min_chars


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(doc_id, dropped): per document the digests of the lines that it loses.

    Lines are exploded and counted by a 128-bit digest; a document counts once per line.
    Counting first reduces within tasks, so a line found everywhere stays cheap.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.filter(F.split("text", "\n"), lambda x: _is_long(x, min_chars)), _digest
                )
            )
        ).alias("line"),
    )
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    return (
        lines.join(common, "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped"))
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus n_lines and n_dropped.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold
    stays only in the document with the largest doc_id; all its repeats there stay too. The
    other lines stay in their order. A null or empty text has one empty line and becomes
    empty. Rows that share a doc_id count as one document, and rows without a doc_id keep
    all their lines. Other columns pass through; an n_lines or n_dropped column is replaced.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    dropped = shared_lines(docs, min_chars, min_docs).withColumnsRenamed(
        {"doc_id": "__doc_id", "dropped": "__dropped"}
    )
    lines = F.split("text", "\n")
    kept = F.when(
        F.col("__dropped").isNull(), lines
    ).otherwise(
        F.filter(
            lines,
            lambda x: ~(_is_long(x, min_chars) & F.array_contains(F.col("__dropped"), _digest(x))),
        )
    )
    joined = docs.join(dropped, docs["doc_id"] == dropped["__doc_id"], "left")
    return (
        joined.withColumn("__kept", kept)
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("__kept"))
        .withColumn("text", F.array_join("__kept", "\n"))
        .drop("__doc_id", "__dropped", "__kept")
    )
