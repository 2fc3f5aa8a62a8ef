"""Cleaning of a document corpus in stages, from raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; ``run`` applies them in turn
to the documents of a folder of tables. A null text counts as empty, empty tables give empty
results, and columns beyond those of COLUMNS are left out. Between stages the documents are written once to the
cluster's shared folder, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.llm import byte_bpe, decontamination, line_dedup, near_dedup, queries, toxicity
from pulsemetrics.llm.batches import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    chain = queries.toxicity_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.classify(docs.select(COLUMNS), chain).where("not toxic").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars follows the text."""
    kept = line_dedup.drop_shared_lines(docs.select(COLUMNS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id.

    Of rows that share a doc_id one stays; rows without a doc_id all stay.
    """
    classes = stored(near_dedup.near_duplicates(docs), "near_dedup")
    kept = docs.select(COLUMNS).join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    others = [c for c in COLUMNS if c != "doc_id"]
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").union(single.select("doc_id", "row.*")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select(COLUMNS).join(leaks.select("doc_id"), "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with token_ids, from which the text can be decoded again."""
    return byte_bpe.encode(docs.select(COLUMNS), queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass all stages, with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
