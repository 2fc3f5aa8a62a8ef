"""The stages of the corpus pipeline in turn, on a small corpus made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsemetrics.llm import byte_bpe, queries
from tests.llm.test_texts import folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, token_ids string"
NOTICE = "All rights to the texts on this page are reserved by us."
QUESTION = (
    "A farmer has 12 baskets with 30 apples in each of them and sells 45 apples at the market in the morning. "
    "How many apples does the farmer take home after the market closes in the evening?"
)


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(words))


def write_tables(spark, path, texts, labels, items):
    rows = [(i, t, "en", "web", len(t or ""), "replaced") for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    folder()
    clean = {i: prose(i) for i in range(100)}
    # Made-up insults, labelled as toxic.
    toxic = {i: f"{prose(i, 20)} you idiot {prose(i + 1000, 20)} stupid moron" for i in range(100, 150)}
    noticed = {i: f"{prose(i)}\n{NOTICE}\n{prose(i + 1000, 5)}" for i in range(200, 206)}
    edited = clean[3].split()
    edited[30] = "other"
    copies = {300: clean[1], 301: clean[1].upper(), 302: " ".join(edited)}
    leaks = {400: f"{prose(400)} {QUESTION} {prose(401)}", 401: QUESTION.replace("12", "14").replace("45", "51")}
    odd = {500: None, 501: "ñandú 😀"}
    texts = [*(clean | toxic | noticed | copies | leaks | odd).items(), (7, clean[7]), (7, clean[7]), (None, prose(900))]
    labels = [(i, 1, int(i in toxic)) for i in (*clean, *toxic) if i % 10]
    write_tables(spark, tmp_path, texts, labels, [(1, QUESTION), (2, None)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        before = [r["doc_id"] for r in docs.select("doc_id").collect()]
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        after = [r["doc_id"] for r in docs.select("doc_id").collect()]
        gone[name] = set(before) - set(after)
        if name == "line_dedup":
            kept = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert [i for i in noticed if NOTICE in kept[i]] == [205]
            assert kept[200] == noticed[200].replace(f"{NOTICE}\n", "")
        if name == "near_dedup":
            assert before.count(7) == 3 and after.count(7) == 1
    assert gone == {
        "toxicity": set(toxic), "line_dedup": set(), "near_dedup": set(copies), "decontamination": set(leaks), "byte_bpe": set(),
    }
    decoded = byte_bpe.decode(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert decoded.where(~F.col("decoded").cast("string").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0


@pytest.mark.parametrize("texts", [[], [(1, None), (2, ""), (None, None)]])
def test_pipeline_on_tables_without_text(spark, tmp_path, texts):
    folder()
    write_tables(spark, tmp_path, texts, [], [])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Empty texts are equal, so one of them stays beside the row without a doc_id.
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["doc_id"] or 0)] == ([None, 1] if texts else [])
    assert all(r["token_ids"] == [] for r in rows)
