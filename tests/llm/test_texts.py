"""Operators on documents, on small texts made up for the tests."""

import base64
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsemetrics.llm import byte_bpe, decontamination, language, line_dedup, near_dedup, personal_data, token_counts, toxicity

ODD_TEXTS = [None, "", "\n", " ", "!?", "a" * 20_000, "word " * 3_000, "日本語 ñandú l'été 😀́", "don't 12,5 <|endoftext|> x"]
TEXT_SCHEMA = "doc_id long, text string"


def folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def table(spark, texts, schema=TEXT_SCHEMA):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], schema)


def prose(seed, n, words=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(words)}" for _ in range(n)]


def test_lines_of_many_documents_stay_in_the_last(spark):
    shared = "This line is Shared and has over forty characters."
    texts = [f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nend" for i in range(6)]
    docs = table(spark, [*texts, None, f"{shared[:39]}\nx"]).withColumn("n_lines", F.lit("replaced"))
    rows = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert [rows[i]["text"] for i in range(5)] == [f"own {i}\nend" for i in range(5)]
    assert rows[5]["text"] == texts[5]
    assert [(rows[i]["n_lines"], rows[i]["n_dropped"]) for i in (0, 5, 6, 7)] == [(3, 1), (3, 0), (1, 0), (2, 0)]
    assert rows[6]["text"] == ""


def test_line_keys_lower_only_ascii(spark):
    line = spark.createDataFrame([("\x0b ÄB c\r",), ("AB ",)], "line string")
    assert [r[0] for r in line.select(line_dedup.line_key(F.col("line"))).collect()] == ["Äb c", "ab "]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(table(spark, [*ODD_TEXTS, "the same", "the same"]), path, limit=2).collect()
    texts = [*(t or "" for t in ODD_TEXTS), "the same", "the same"]
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [tuple(r) for r in sorted(rows)] == [(i, len(t.encode()), n, n > 2) for i, (t, n) in enumerate(zip(texts, want))]


def test_rare_pieces_are_joined(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT_PIECES", 1)
    test_token_counts_equal_the_library(spark)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    path = os.path.join(folder(), "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    texts = ODD_TEXTS + ["".join(pick.choices("ab é'=-\n\t中0", k=40)) for _ in range(200)]
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, texts), path, with_offsets=True), path).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        for token, a, b in zip(row["token_ids"], row["token_starts"], row["token_ends"]):
            assert library.decode_single_token_bytes(token) in text[a:b].encode()


def test_near_copies_share_a_class(spark):
    base = prose(1, 200)
    edited = [*base[:50], "new", *base[51:]]
    other = [*base[:60], *prose(2, 140)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(other), " ".join(base), None, "", "!", "?", "one two"]
    docs = table(spark, texts).union(spark.createDataFrame([(None, "x")], TEXT_SCHEMA))
    rows = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert rows == {0: 0, 1: 0, 2: 0, 3: 3, 4: 0, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, None: None}


def plain_classes(texts):
    """The class of each text of more than five words, by comparing all pairs."""
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    classes = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len(x & y) >= 0.8 * len(x | y) and classes[i] != classes[j]:
                old, new = sorted((classes[i], classes[j]), reverse=True)
                classes = [new if c == old else c for c in classes]
    return dict(enumerate(classes))


def test_large_groups_of_edited_copies(spark):
    base, pick = prose(1, 150), random.Random(2)
    texts = []
    for _ in range(150):
        words = list(base)
        for at in pick.sample(range(150), pick.randint(1, 9)):
            words[at] = f"new{pick.randrange(10**9)}"
        texts.append(" ".join(words))
    rows = near_dedup.near_duplicates(table(spark, texts)).collect()
    expected = plain_classes(texts)
    assert 1 < len(set(expected.values())) < 150
    assert {r["doc_id"]: r["class_id"] for r in rows} == expected


def test_similar_pages_among_many_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(160))
    # Pages 2k and 2k + 1 share 12 more words for k < 80; all others share the template only.
    texts = []
    for i in range(3000):
        shared = i // 2 if i < 160 else f"{i}x"
        texts.append(" ".join([template, *(f"s{shared}y{k}" for k in range(12)), *(f"o{i}y{k}" for k in range(14))]))
    rows = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 if i < 160 else i for i in range(3000)}


def test_empty_table_of_documents(spark):
    docs = table(spark, [])
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_dedup.drop_shared_lines(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    field = language.fit_field(docs.withColumn("lang", F.lit("en")))
    assert language.label_documents(table(spark, ["some text", None]), field).collect()[0]["lang_pred"] == "und"


def test_rewritten_questions_are_found(spark):
    item = "Yesterday the farmer sold Anna 12 apples and then gave Anna 3 more apples for 5 euros at the old market."
    rewritten = item.replace("Anna", "Boris").replace("12", "40").replace("3 more", "7 more")
    mixed = item.replace("Anna", "Boris", 1)
    docs = table(spark, ["Some words first. " + item, "so, " + rewritten, mixed, "nothing of the kind " * 5, None])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    rows = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["rewritten"]) for r in rows) == [(0, 7, False), (1, 7, True)]


def leaks_of(spark, item, texts):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r["doc_id"] for r in decontamination.find_leaks(table(spark, texts), benchmark).collect())


def test_questions_with_other_names_or_in_lower_case(spark):
    item = "Tom has 12 red apples in a basket. Tom gives 5 of the apples to Anna. Tom then eats 2 more. How many apples are left?"
    named = "Then Anna met Boris near Paris and Clara saw David with Emil in Rome while Frida took Georg to Hanna."
    assert leaks_of(spark, item, [item.replace("Tom", "Ben"), item.lower(), "Tom has 12 red apples in a basket."]) == [0, 1]
    assert leaks_of(spark, named, [named.lower(), named.upper()]) == [0, 1]


def test_questions_with_a_word_more_or_less(spark):
    words = prose(3, 30)
    more, less = [*words[:15], "really", *words[15:]], words[:14] + words[15:]
    assert leaks_of(spark, " ".join(words), [" ".join(more), " ".join(less), " ".join(words[:15])]) == [0, 1]


def test_questions_in_which_values_became_equal_or_one_disagrees(spark):
    item = "a box holds 12 pens and 3 cups, so after we add 4 pens to the box and take 3 cups out of it, how many of the 3 cups and all the pens are still there"
    equal = item.replace("12", "5").replace("3", "5")
    one_differs = item.replace("3 cups", "7 cups", 1)
    assert leaks_of(spark, item, [equal, one_differs]) == [0, 1]


def test_toxicity_of_new_documents(spark):
    # Made-up documents: plain words, and an insult in every fourth.
    insults = ["idiot", "scum", "moron", "trash"]
    texts = [" ".join(prose(i, 30) + ([insults[i // 4 % 4]] if i % 4 == 0 else [])) for i in range(800)]
    docs = table(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(docs, toxicity.category_labels(docs, labels), ["insult", "contempt", "abuse"])
    rows = toxicity.classify(docs, chain).where("doc_id >= 600").collect()
    assert [r["doc_id"] for r in rows if r["toxic"]] == [*range(600, 800, 4)]
    none = toxicity.fit_chain(docs, toxicity.category_labels(docs, labels.limit(0)), ["insult", "contempt", "abuse"])
    assert toxicity.classify(docs, none).count() == 801


def test_languages_within_a_text(spark):
    words = {"en": ["the", "thing", "with", "other", "wish"], "es": ["ción", "que", "llama", "ñoño", "mente"]}
    pick = random.Random(4)

    def text(lang, n=60):
        return " ".join(pick.choices(words[lang], k=n))

    docs = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(40)], "text string, lang string")
    field = language.fit_field(docs)
    mixed = table(spark, [text("en"), text("es"), f"{text('en', 40)} {text('es', 10)}", None, "12 34", "x" * 5000])
    rows = language.label_documents(mixed, field).collect()
    assert [r["lang_pred"] for r in rows][:5] == ["en", "es", "en", "und", "und"]
    assert 0.7 < rows[2]["score"] < 0.9


def test_rare_language_at_the_end_of_a_table_is_learned(spark):
    rows = [(f"{lang} {' '.join(prose(i, 5))}", lang) for lang in ("en", "es") for i in range(4000)]
    docs = spark.createDataFrame([*rows, ("der einzige deutsche Text", "de")], "text string, lang string")
    assert language.fit_field(docs).languages == ["de", "en", "es"]


def test_personal_data_in_strict_formats(spark):
    # Made-up data: no address, card or number here belongs to anyone.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    pick = random.Random(9)
    texts = ["".join(pick.choices("a1.@-+ 2", k=60)) for _ in range(500)]
    texts += ["4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (555) 010-9999 x", "1" * 30_000, "a" * 30_000, None]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text or "")]
            if kind == "ip":
                want = [(a, b) for a, b in want if all(int(p) <= 255 for p in text[a:b].split("."))]
            assert [(s["start"], s["end"]) for s in row["spans"] if s["strict"] and s["kind"] == kind] == want
    strict = [[(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in rows[500:]]
    assert strict == [[("card", 0, 19)], [("phone", 0, 17)], [], [], []]


def test_short_and_arithmetic_questions_are_found_word_for_word(spark):
    short, sums = "What is the capital of France?", "12 + 7 - 3 + 45 - 8 + 16 - 2 + 9 + 31 = ?"
    before, after = " ".join(prose(1, 30)), " ".join(prose(2, 30))
    others = [short.replace("France", "Spain"), sums.replace("45", "46"), "what is the capital", None, ""]
    assert leaks_of(spark, short, [f"{before} {short} {after}", f"{before}\n{short.upper()}", *others]) == [0, 1]
    assert leaks_of(spark, sums, [f"{before} {sums} {after}", sums, *others]) == [0, 1]
    assert leaks_of(spark, "Yes, it is", ["Yes, it is", before]) == []


def test_field_states_equal_enumeration():
    """Three languages, seven words in two texts: all paths can be listed."""
    pick = np.random.default_rng(2)
    scores, moves = pick.normal(size=(7, 3)), np.exp(pick.normal(size=(3, 3)))
    first = np.array([True, False, False, False, True, False, False])
    posteriors, expected, total = np.zeros((7, 3)), np.zeros((3, 3)), 0
    for path in itertools.product(range(3), repeat=7):
        weight = np.exp(scores[range(7), path].sum()) * np.prod([moves[path[t - 1], path[t]] for t in range(7) if not first[t]])
        total += weight
        posteriors[range(7), path] += weight
        for t in np.flatnonzero(~first):
            expected[path[t - 1], path[t]] += weight
    states = language._states(scores, moves, first)
    assert np.allclose(states.posteriors, posteriors / total)
    assert np.allclose(states.expected_moves(moves, np.flatnonzero(~first)), expected / total)


def test_a_language_of_long_texts_only_is_learned(spark):
    texts = [(" ".join(prose(i, 300)), "en") for i in range(6)] + [(" ".join(f"x{w}" for w in prose(i, 9000)), "xx") for i in range(2)]
    field = language.fit_field(spark.createDataFrame(texts, "text string, lang string"))
    assert field.languages == ["en", "xx"]
    found = language.label_documents(table(spark, ["xw1 xw2 xw3 xw4", "w1 w2 w3 w4"]), field).orderBy("doc_id")
    assert [r["lang_pred"] for r in found.collect()] == ["xx", "en"]


def test_sketches_keep_all_pairs_of_short_similar_texts(spark):
    """Pairs with 4 of 5 shingles in common, among them some whose shingles share a part."""
    pick = np.random.default_rng(6)
    n = 3000
    elements = pick.integers(0, 2**63, (n, 5)).astype(np.uint64)
    whole = near_dedup.sketches(np.repeat(np.arange(n), 5), elements.ravel(), n)
    less = near_dedup.sketches(np.repeat(np.arange(n), 4), elements[:, :4].ravel(), n)
    pairs = spark.createDataFrame([(a, b) for a, b in zip(whole.tolist(), less.tolist())], "a array<long>, b array<long>")
    assert pairs.where(near_dedup._may_be_similar("a", "b")).count() == n
    assert pairs.select("a", F.lead("b").over(Window.orderBy("a")).alias("b")).where(near_dedup._may_be_similar("a", "b")).count() == 0
