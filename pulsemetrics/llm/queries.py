"""The operators applied to a folder of Parquet tables, with production parameters.

Each function takes the session and the folder, and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.llm import (
    byte_bpe,
    decontamination,
    language,
    line_dedup,
    merkle,
    near_dedup,
    personal_data,
    sharding,
    token_counts,
    toxicity,
    url_reputation,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the number of lines, how many go as shared, and the digest of the rest."""
    kept = line_dedup.drop_shared_lines(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item that a document holds, as it is or with other values."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The toxicity classifiers, fitted on the labelled ones of ``docs``."""
    categories = [*toxicity.CATEGORY_WORDS, "abuse"]
    return toxicity.fit_chain(docs, toxicity.category_labels(docs, labels), categories)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of each toxicity category per document, and the verdict."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    chain = toxicity_chain(docs, _table(spark, tables, "labels"))
    return toxicity.classify(docs, chain).drop("text")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return vector_search.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL may be crawled: by rules, else by the pages seen on its host."""
    pages = _table(spark, tables, "pages")
    bad = url_reputation.has_junk_word(F.col("url")) | url_reputation.is_poor_page(F.col("html"))
    judged = url_reputation.judge_urls(pages, URL_RULES, bad)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document, learned from two thirds of the documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    field = language.fit_field(docs.where(~held_out).select("text", "lang"))
    labelled = language.label_documents(docs.select("doc_id", "text"), field)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts of the strict formats, and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents"))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened components of every embedding, on a grid of 1/64."""
    return whitening.whiten(_table(spark, tables, "embeddings"), components=32, scale=64)


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's leaf and proof, checked against a copy in which half of the documents
    have lost their line breaks."""
    docs = _table(spark, tables, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = merkle.build_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], observed={"text": text})
    folded = manifest.withColumn("folded_root", merkle.fold("observed_leaf", "path"))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest("path").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of each document, of 40 with nearly equal numbers of bytes.

    Documents are ordered by a hash of their text, so equal texts lie together.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.shard_by_size(sizes, 40, F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
